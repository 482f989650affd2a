"""Draw the documents that look most like a target collection, by importance resampling.

Words are hashed into buckets. A bucket gains where the target uses it more than the documents do, and a document's weight is the
mean gain of its words. Seeded Gumbel noise turns the best weights into a random draw in proportion to them. How high a document
must score is found exactly without sorting all: every partition names the median of the scores that may still be
the limit, the median of these medians, weighted by how many each stands for, splits them, and one side is ruled out.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.positions import numbered
from tablewright.llm.rolling import chunks
from tablewright.llm.stored import documents, stored
from tablewright.sources import read_table

BUCKETS = 10_000
#: Bytes from which a word's checksum is taken by itself, not together with the others'.
LONG = 64
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: CRC-32 step for every byte.
_STEP = np.array([zlib.crc32(bytes([i ^ 255])) ^ 0xFF000000 for i in range(256)], np.uint32)
_ALL = np.uint32(0xFFFFFFFF)


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of every stretch of ``data``, going on from the checksums ``before`` it."""
    size, found = end - start, before ^ _ALL
    some = np.flatnonzero((size > 0) & (size < LONG))
    for k in range(LONG):
        if not len(some):
            break
        found[some] = _STEP[(found[some] ^ data[start[some] + k]) & np.uint32(255)] ^ (found[some] >> np.uint32(8))
        some = some[size[some] > k + 1]
    found ^= _ALL
    for i in np.flatnonzero(size >= LONG).tolist():
        found[i] = zlib.crc32(data[start[i] : end[i]], int(before[i]))
    return found


def features(texts: pa.Array, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, bucket, words) of neighbouring texts: a text's number and a bucket for each run of up to ``longest`` words, and words by text."""
    for _, data, offsets in chunks(texts):
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = _WORD[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        words = np.diff(np.searchsorted(start, offsets))
        text = np.repeat(np.arange(len(words)), words)
        data = np.append(_LOWER[data], np.uint8(32))
        runs = checksums(data, start, end, np.zeros(len(start), np.uint32))
        out = [(text, runs)]
        for more in range(1, longest):
            runs = runs[: max(0, len(start) - more)]
            space = np.full(len(runs), len(data) - 1)
            runs = checksums(data, start[more:], end[more:], checksums(data, space, space + 1, runs))
            same = text[: len(runs)] == text[more:]
            out.append((text[: len(runs)][same], runs[same]))
        yield np.concatenate([t for t, _ in out]), np.concatenate([r for _, r in out]) % np.uint32(BUCKETS), words


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """Features in each bucket, over all rows of a table with one column of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in features(batch.column(0), longest):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total), pa.int64()), pa.array(total[total > 0])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature in each bucket adds: the logarithm of how much more common it is in the target, in thousandths."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target))) for s, t in zip(documents.tolist(), target.tolist(), strict=True)], np.int64)


def weighted(docs: DataFrame, target: DataFrame, longest: int = 1) -> DataFrame:
    """(doc_id, n_words, n_features, weight) for every row of ``docs``; ``target`` has a column text."""
    docs = documents(docs).select("doc_id", "text")
    gain = gains(bucket_counts(docs.select("text"), longest), bucket_counts(target.select("text"), longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for text, buckets, words in features(batch.column(1), longest):
                count = np.bincount(text, minlength=len(words))
                total = np.bincount(text, gain[buckets], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(words)), pa.array(words.astype(np.int64)), pa.array(count), pa.array(total // np.maximum(count, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])
                first += len(words)

    return docs.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _middle(a: np.ndarray, b: np.ndarray, weights: np.ndarray) -> tuple[int, int]:
    """The weighted median of pairs."""
    order = np.lexsort((b, a))
    at = order[np.searchsorted(np.cumsum(weights[order]), weights.sum() / 2)]
    return int(a[at]), int(b[at])


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each side of the pivot (-1, 0, 1): how many keys of the partition lie there, and their median."""
    columns = [[c.to_numpy() for c in batch.columns] for batch in batches]
    side, a, b = (np.concatenate([np.empty(0, np.int64), *(c[i] for c in columns)]) for i in range(3))
    for s in np.unique(side).tolist():
        here = side == s
        yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (s, here.sum(), *_middle(a[here], b[here], np.ones(here.sum())))], ["side", "n", "a", "b"])


def _key(pair: tuple[int, int]) -> Column:
    return F.struct(*[F.lit(value).cast("long").alias(name) for name, value in zip("ab", pair, strict=True)])


def cutoff(keys: DataFrame, count: int) -> tuple[int, int]:
    """The ``count``-th smallest, from 1, of all pairs of longs in ``keys`` (a, b), which has that many rows.

    Every round rules out a quarter of the remaining pairs at least, half as a rule, and the driver sees one median for each partition and side.
    Once few are left of those last stored, they are stored anew, so all rounds together read a small multiple of the table.
    """
    rest = stored(keys.select("a", "b"), "keys")
    key, pivot, held = F.struct("a", "b"), None, None
    while True:
        at = _key(pivot) if pivot else None
        side = F.when(key < at, -1).when(key > at, 1).otherwise(0) if pivot else F.lit(1)
        found = rest.select(side.cast("long").alias("side"), "a", "b").mapInArrow(_medians, "side long, n long, a long, b long").toArrow()
        sides, n, a, b = (c.to_numpy() for c in found.columns)
        before, equal = int(n[sides == -1].sum()), int(n[sides == 0].sum())
        if before < count <= before + equal:
            return pivot
        after = count > before
        count -= (before + equal) * after
        left = sides == (1 if after else -1)
        if pivot:
            rest = rest.where(key > at if after else key < at)
        pivot, remaining = _middle(a[left], b[left], n[left]), int(n[left].sum())
        held = held or remaining
        if remaining * 4 < held:
            rest, held = stored(rest, "keys"), remaining


def resampled(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs``: rank counts the drawn ones from 1, best first, and is null for the rest.

    Of the documents with ``least_words`` words, ``percent`` are drawn. Features are runs of up to ``longest`` words: letters, digits and everything
    outside ASCII, A-Z lower-cased. Null and empty texts have none and weigh 0. Ties go to the smaller doc_id, null last; among rows with one
    doc_id and score, which are drawn is left open. Reruns with one seed agree.
    """
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary")
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = weighted(docs, target, longest).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
    scored = scored.withColumn("a", -F.col("score")).withColumn("b", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    scored = stored(scored, "scored")
    fit = F.col("n_words") >= least_words
    count = scored.where(fit).count() * percent // 100
    drawn = fit & (F.struct("a", "b") <= _key(cutoff(scored.where(fit), count))) if count else F.lit(False)
    columns = ["doc_id", "n_features", "weight", "score"]
    ranked = numbered(scored.where(drawn).withColumn("group", F.lit("")), ["a", "b"]).withColumn("rank", F.col("number") + 1)
    ranked = ranked.select(*columns, F.when(F.col("rank") <= count, F.col("rank")).alias("rank"))
    return ranked.union(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_resampled(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that a draw towards the benchmark texts picks."""
    return resampled(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
