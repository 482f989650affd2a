"""Link near-equal vectors by comparing those that fall into one cell of the space.

Random planes through the origin cut the space into cells, several times over, and all vectors of a cell are compared. A plane
parts two vectors with a chance that depends on their angle only, so the number of cuts follows from the threshold: linked vectors
share a cell in one of them at least, in a table of any size and kind. Whatever hangs together by the links found is then
compared in full, so links between vectors that never shared a cell count too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.components import components, each_pair, hang
from tablewright.llm.stored import stored
from tablewright.sources import read_table

#: Chance that two linked vectors share no cell, at most.
MISSED = 1e-6
#: Planes of a cut, at most.
MOST_BITS = 40
#: Comparisons that take as long as bringing a vector to its cell.
MOVE = 300
#: Vectors whose angles tell how full cells get.
SAMPLE = 300
#: Cells hold vectors rounded to 16 bits a number, which moves a cosine by less than this.
ROUNDING = 0.002


def _unit(rows: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of rows that begin with both."""
    return np.array([r[0] for r in rows], np.int64), np.frombuffer(b"".join(r[1] for r in rows), np.float64).reshape(len(rows), -1)


def cuts(sample: np.ndarray, rows: int, threshold: float) -> tuple[int, int]:
    """Number of cuts and planes of each: the cheapest that keep to ``MISSED``, from some of the unit vectors and the number of all."""
    cosine = (sample @ sample.T)[np.triu_indices(len(sample), 1)]
    linked = 1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi
    apart = 1 - np.arccos(np.clip(cosine[cosine < threshold], -1, 1)) / np.pi

    def cost(bits: int) -> tuple[float, int, int]:
        chance = linked**bits
        count = 1 if chance > 1 - MISSED else int(np.ceil(np.log(MISSED) / np.log1p(-chance))) if chance > 1e-12 else 1 << 40
        return count * (MOVE + rows * (apart**bits).sum() / max(1, len(cosine))), count, bits

    return min(map(cost, range(MOST_BITS + 1)))[1:]


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    Vectors link when their cosine is at least ``threshold``. Only vectors of one length do. Null or zero vectors, and those
    with null or non-finite components link with nothing; so do rows without vec_id. component_id is the smallest vec_id reachable, and only that
    row is kept. Rows with one vec_id count as one, with the greatest of their vectors.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("node"), F.col("embedding").cast("array<double>").alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("node").isNotNull() & (F.size("v") > 0) & finite).withColumn("norm", norm).where((F.col("norm") > 0) & (F.col("norm") < float("inf")))
    usable = usable.groupBy("node").agg(F.max(F.transform("v", lambda x: x / F.col("norm"))).alias("v"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([np.array(v, np.float64).tobytes() for v in batch.column(1).to_pylist()], pa.binary())], ["node", "unit"])

    units = stored(usable.select("node", "v").mapInArrow(pack, "node long, unit binary"), "units")

    sized = units.withColumn("size", F.length("unit"))
    place = F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64(F.lit(1), "node")))
    some = sized.withColumn("place", place).where(F.col("place") <= SAMPLE).select("node", "unit", "size").collect()
    plans, first = {}, 0  # cuts, planes and first cell of each size
    for size, rows in sorted(sized.groupBy("size").count().collect()):
        count_cuts, bits = cuts(_unit([r for r in some if r["size"] == size])[1], rows, threshold)
        plans[size] = count_cuts, bits, first
        first += count_cuts << bits

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = {size: np.random.default_rng(8).standard_normal((n, size // 8, bits)) for size, (n, bits, _) in plans.items()}
        for batch in batches:
            rows = list(zip(*(c.to_pylist() for c in batch.columns), strict=True))
            for size in {len(r[1]) for r in rows}:
                ids, unit = _unit([r for r in rows if len(r[1]) == size])
                rounded = pa.array([v.tobytes() for v in unit.astype(np.float16)], pa.binary())
                count_cuts, bits, first = plans[size]
                for cut in range(count_cuts):
                    cell = first + ((unit @ planes[size][cut] > 0) @ (1 << np.arange(bits))) * count_cuts + cut
                    yield pa.RecordBatch.from_arrays([pa.array(ids), rounded, pa.array(cell.astype(np.int64))], ["node", "rounded", "component"])

    def meet(rows: list[tuple]) -> Iterator[tuple[int, int]]:
        if len(rows) > 1:
            rounded = np.frombuffer(b"".join(r[1] for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
            yield from hang(np.array([r[0] for r in rows], np.int64), rounded @ rounded.T >= threshold - ROUNDING)

    def count(rows: list[tuple]) -> Iterator[tuple[int, int, float]]:
        ids, unit = _unit(rows)
        block, parts = np.array([r[-2] for r in rows]), rows[0][-1]
        close = unit @ unit.T >= threshold
        np.fill_diagonal(close, False)
        once = np.where(block[:, None] == block, 1 / max(1, parts - 1), 1.0)
        low = dict(hang(ids, close))
        yield from ((i, low.get(i, i), n) for i, n in zip(ids.tolist(), (close * once).sum(1).tolist(), strict=True) if n)

    cells = units.mapInArrow(cells, "node long, rounded binary, component long")
    alike = components(stored(each_pair(cells, meet, "node long, low long").distinct(), "near"))
    links = stored(each_pair(alike, count, "node long, low long, links double", units), "vector-links")
    counts = links.groupBy("node").agg(F.round(F.sum("links")).cast("long").alias("links"))
    found = counts.join(components(links.select("node", "low")), "node", "left")
    rows = vectors.select("vec_id").join(found, F.col("vec_id") == F.col("node"), "left")
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return rows.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def vectors_linked(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding."""
    return near_vectors(read_table(spark, folder, "embeddings"))
