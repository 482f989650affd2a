"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node; the component is its smallest node.

    ``links`` has two columns of longs; their order, repeats and self-links don't matter. Each round
    hangs every node's larger neighbours, then its smaller ones, on the smallest it knows, until all
    hang on their component's smallest node. The rounds grow with the logarithm of the longest path.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(smaller.where("a > b").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


#: Members of a component that are compared in one task at a time: twice this.
BLOCK = 500


def each_pair(members: DataFrame, compare: Callable[[list[tuple]], Iterable[tuple]], schema: str, wide: DataFrame | None = None) -> DataFrame:
    """What ``compare`` returns for groups of members that bring every two of a component together.

    ``members`` has node and component among its columns; ``compare`` gets rows without the component, but with the number of
    the member's block and of all blocks at the end. A large component is dealt into blocks, and every two blocks meet in a task
    of their own, so two members of one block meet once less than there are blocks. Large columns can stand in ``wide``, one row for
    each node, and are joined once the blocks are known.
    """
    columns = [c for c in members.columns if c != "component"]
    parts = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    own, other = F.pmod(F.xxhash64("node"), "parts").cast("int"), F.col("other")
    members = members.join(parts, "component").withColumn("own", own).withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).where("other != own or parts = 1")
    if wide is not None:
        members = members.join(wide, "node")
        columns += [c for c in wide.columns if c != "node"]
    members = members.select("component", F.least("own", other).alias("i"), F.greatest("own", other).alias("j"), *columns, "own", "parts")
    kinds = StructType.fromDDL(schema)

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out = []
        for _, group in itertools.groupby(rows, lambda row: row[:3]):
            out += compare([row[3:] for row in group])
            if len(out) > 10_000:
                yield packed(out)
                out = []
        yield packed(out)

    arrow = to_arrow_schema(kinds)

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)], schema=arrow)

    return members.repartition("component", "i", "j").sortWithinPartitions("component", "i", "j").mapInArrow(groups, schema)


def hang(nodes: np.ndarray, linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """(node, smallest node it reaches) of those that reach a smaller one, from a matrix of links."""
    low = nodes
    while True:
        now = np.minimum(low, np.where(linked, low, np.iinfo(np.int64).max).min(1))
        if (now == low).all():
            break
        low = now
    yield from zip(nodes[low < nodes].tolist(), low[low < nodes].tolist(), strict=True)
