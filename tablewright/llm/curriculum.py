"""Mix sources to target weights that change over training.

A source's share of all words follows its weight; no source is repeated more than a few times, and what it can't
take goes to the others. Its weight over time is a schedule of equal phases. The integral of the
schedule is the source's cumulative demand for words, and the document that meets a given demand is trained on at the
time when that demand is reached. Sorting by that time gives the order of training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.positions import numbered
from tablewright.llm.stored import COLUMNS, documents, row_key, stored
from tablewright.sources import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Groups that a source's documents are dealt into, so that no task sums a whole source.
GROUPS = 256
WEIGHTS = (5, 2, 1)
#: Relative weight in equal phases of the training, repeating over the sources like the weights.
SCHEDULES = ((3.0, 2.0, 1.0, 1.0), (1.0, 2.0, 2.0, 1.0), (1.0, 1.0, 2.0, 3.0))


def source_targets(sizes: DataFrame, weights: Sequence[float], repeats: int) -> DataFrame:
    """``sizes`` (source, source_size) with target and number: shares by weight of all words.

    Sources in order of code points, null last, take ``weights`` in turn. No target exceeds ``repeats``
    times its source's size; the excess is shared by weight among the others. With the sources sorted by size for
    weight, those that stop are the first few, so running sums find the level of the rest.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("number") % len(weights) + 1).cast("int"))
    sizes = sizes.withColumn("number", number).withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(repeats)))
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rest = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sizes = sizes.withColumn("level", rest / F.sum("weight").over(after))
    level = F.max(F.when(F.col("most") >= F.col("level") * F.col("weight"), F.col("level"))).over(Window.partitionBy())
    target = F.least("most", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return sizes.select("source", "source_size", "number", target.alias("target"))


def _time(demand: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """When a source has asked for this part (0 to 1) of its words: the integrated schedule inverted."""

    def inverse(phases: Sequence[float]) -> Column:
        total, reached, out = sum(phases), 0.0, F.lit(1.0)
        cuts = []
        for i, weight in enumerate(phases):
            cuts.append((reached, (i + (demand - reached) * total / weight) / len(phases)))
            reached += weight / total
        for at, time in cuts:
            out = time if at == 0.0 else F.when(demand >= at, time).otherwise(out)
        return out

    kind, out = F.col("number") % len(schedules), inverse(schedules[0])
    for i, phases in enumerate(schedules[1:], 1):
        out = F.when(kind == i, inverse(phases)).otherwise(out)
    return out


def training_times(docs: DataFrame, weights: Sequence[float] = WEIGHTS, repeats: int = 3, schedules: Sequence[Sequence[float]] = SCHEDULES) -> DataFrame:
    """(row, doc_id, size, source_size, target, taken, last, times) for every row of ``docs``.

    size is the number of words. A source is passed over as often as its target needs, in an order that hashes fix;
    the last pass ends within a document, of which only the first words are taken. taken counts a row's words
    over all passes, last those of its last pass, and times says when each pass is due, from 0 to 1. Phases' weights are positive. Texts
    without words take nothing and have no times. Repeated rows are interchangeable.
    """
    docs = documents(docs).select(
        row_key().alias("row"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(5), "doc_id", "text").alias("order"))
    keys = stored(docs.withColumn("group", F.pmod("order", F.lit(GROUPS)).cast("int")), "mixed-sizes")
    groups = keys.groupBy("source", "group").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("group")) - F.col("words")
    groups = groups.select(F.col("source").alias("s"), F.col("group").alias("g"), before.alias("before"))
    targets = source_targets(keys.groupBy("source").agg(F.sum("size").alias("source_size")), weights, repeats).withColumnRenamed("source", "t")
    groups = groups.join(targets, F.col("s").eqNullSafe(F.col("t"))).drop("t")
    keys = keys.join(groups, F.col("source").eqNullSafe(F.col("s")) & (F.col("group") == F.col("g"))).drop("s", "g")
    reached = F.sum("size").over(Window.partitionBy("source", "group").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    keys = keys.withColumn("start", F.col("before") + reached - F.col("size"))
    wanted = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    keys = keys.withColumn("whole", whole).withColumn("part", F.greatest(F.lit(0), F.least("size", wanted - whole * F.col("source_size") - F.col("start"))))
    passes = F.when(F.col("size") > 0, F.col("whole") + (F.col("part") > 0).cast("long")).otherwise(0)
    due = F.transform(F.sequence(F.lit(0), passes - 1), lambda i: _time((i * F.col("source_size") + F.col("start")) / F.col("target"), schedules))
    return keys.select(
        "row", "doc_id", "size", "source_size", "target", (F.col("whole") * F.col("size") + F.col("part")).alias("taken"),
        F.when(F.col("part") > 0, F.col("part")).otherwise(F.col("size")).alias("last"), F.when(passes > 0, due).otherwise(F.array().cast("array<double>")).alias("times"))


def training_order(docs: DataFrame, numbered: bool = False, **settings) -> DataFrame:
    """The documents in order of training: one row for each pass over a document, the last cut to the words taken.

    Settings are those of ``training_times``. Texts without words are left out. If ``numbered``, a column pass counts the passes from 0.
    """
    plan = training_times(docs, **settings).where(F.size("times") > 0).dropDuplicates(["row"])
    plan = plan.select("row", "size", "last", F.size("times").alias("passes"), F.posexplode("times").alias("pass", "time"))
    rows = documents(docs).withColumn("row", row_key()).join(plan, "row")
    words = F.slice(F.regexp_extract_all("text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)")), F.lit(1), F.col("last").cast("int"))
    ends = (F.col("pass") == F.col("passes") - 1) & (F.col("last") < F.col("size"))
    rows = rows.withColumn("text", F.when(ends, F.array_join(words, "")).otherwise(F.col("text")))
    rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
    return rows.repartitionByRange("time", "row").sortWithinPartitions("time", "row").select(*COLUMNS, *["pass"] * numbered)


def training_places(docs: DataFrame, **settings) -> DataFrame:
    """``training_times`` with places: where each pass over a row stands in the order of training, counted from 0.

    All passes are sorted by the time when they are due. Settings are those of ``training_times``.
    """
    plan = stored(training_times(docs, **settings).withColumn("at", F.monotonically_increasing_id()), "mix-plan")
    passes = numbered(plan.select(F.lit(0).alias("group"), F.explode("times").alias("time"), "row", F.col("at").alias("id")), ["time", "row"])
    places = passes.groupBy(F.col("id").alias("at")).agg(F.sort_array(F.collect_list("number")).alias("places"))
    return plan.join(places, "at", "left").withColumn("places", F.coalesce("places", F.array().cast("array<long>"))).drop("at")


def sources_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, when each pass over it is due, and its place in the order of training."""
    return training_places(read_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "times", "places")
