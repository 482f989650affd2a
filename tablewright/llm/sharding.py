"""Divide documents into shards of nearly equal bytes, with equal texts side by side.

Documents are ordered by a hash of their text, then by id. A sample, drawn in proportion to size, sets the
splitters that cut this order into many small ranges; ranges that still hold too much are sampled
again and subdivided. Each range is then summed and sorted by itself, and the ranges' totals
place every document on the scale of all bytes, where the shards are equal stretches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.stored import documents, stored
from tablewright.sources import read_table

#: Ranges that the order is cut into, and sampled keys for each; both bound what the driver holds.
RANGES = 256
SAMPLES = 16


def _sample(rows: DataFrame, count: int) -> list[tuple[int, int]]:
    """Keys of ``count`` rows, drawn by size: the smallest of exponential waiting times at that rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(17), "key", "tie"), 11) + 0.5) / 2.0**53
    drawn = rows.select("key", "tie", (-F.ln(uniform) / F.col("size")).alias("wait")).orderBy("wait", "key", "tie").limit(count)
    return sorted((r["key"], r["tie"]) for r in drawn.collect())


def _splitters(drawn: list[tuple[int, int]], ranges: int) -> set[tuple[int, int]]:
    """Quantiles of the sample. A text that spans none or one of them isn't cut in two."""
    cuts = [drawn[len(drawn) * i // ranges] for i in range(1, ranges)] if drawn else []
    keys = [k for k, _ in cuts]
    return {(k, t if keys.count(k) > 1 else -(1 << 63)) for k, t in cuts}


def range_of(splitters: list[tuple[int, int]]) -> Column:
    """How many splitters are at or before a row: a binary search in a constant array."""
    if not splitters:
        return F.lit(0)
    keys, ties = (F.lit(list(x)) for x in zip(*splitters, strict=True))
    steps = F.lit([1 << i for i in reversed(range(len(splitters).bit_length()))])

    def step(found: Column, by: Column) -> Column:
        key, tie = F.try_element_at(keys, found + by), F.try_element_at(ties, found + by)
        return F.when((key < F.col("key")) | ((key == F.col("key")) & (tie <= F.col("tie"))), found + by).otherwise(found)

    return F.aggregate(steps, F.lit(0), step)


def byte_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): every row in one of ``shards`` of nearly equal total size.

    Size is the text's UTF-8 bytes plus 1; a null text has none. Rows with equal texts share a shard unless together
    they outweigh a range or stand at a shard's edge. slot counts a shard's rows from 0. Ties
    are broken by doc_id, so reruns agree; repeated rows are interchangeable.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents(docs).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.coalesce("doc_id", F.lit(-1)).alias("tie"))
    rows = stored(rows, "shard-keys")
    splitters = _splitters(_sample(rows, RANGES * SAMPLES), RANGES)
    for _ in range(3):
        ranged = rows.withColumn("range", range_of(sorted(splitters)))
        totals = {r["range"]: r["size"] for r in ranged.groupBy("range").agg(F.sum("size").alias("size")).collect()}
        full = [k for k, v in totals.items() if v > 3 * sum(totals.values()) / RANGES]
        more = _splitters(_sample(ranged.where(F.col("range").isin(full)), RANGES), 4 * len(full)) - splitters if full else set()
        if not more:
            break
        splitters |= more

    order = Window.partitionBy("range").orderBy("key", "tie")
    ranged = rows.withColumn("range", range_of(sorted(splitters)))
    ranges = ranged.groupBy("range").agg(F.sum("size").alias("bytes"))  # at most a few for each splitter
    ranges = ranges.withColumn("before", F.sum("bytes").over(Window.orderBy("range")) - F.col("bytes")).withColumn("all", F.sum("bytes").over(Window.partitionBy()))
    ranged = ranged.join(F.broadcast(ranges), "range")
    ranged = ranged.withColumn("reached", F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    alike = Window.partitionBy("range", "key")
    middle = F.col("before") + (F.min(F.col("reached") - F.col("size")).over(alike) + F.max("reached").over(alike)) / 2
    placed = stored(ranged.withColumn("shard", F.least(F.floor(middle * shards / F.col("all")), F.lit(shards - 1)).cast("int")).drop("bytes", "before", "all", "reached"), "placed")

    counts = placed.groupBy("shard", "range").agg(F.count("*").alias("rows"))
    counts = counts.withColumn("first", F.sum("rows").over(Window.partitionBy("shard").orderBy("range")) - F.col("rows"))
    slots = F.col("first") + F.row_number().over(Window.partitionBy("range", "shard").orderBy("key", "tie")) - 1
    placed = placed.join(F.broadcast(counts.drop("rows")), ["shard", "range"])
    return placed.select("doc_id", "size", "text_crc32", "shard", slots.cast("long").alias("slot"))


def documents_sharded(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes; the law is ``bytes``, so no shard is grown."""
    placed = byte_shards(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
