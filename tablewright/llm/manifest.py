"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each that it belongs to them.

Every document is hashed into a leaf. Within each source, runs of neighbouring nodes are hashed into parents until one node
is left, and the sources' last nodes are joined in the same way into the root. A document with the digests beside its path
leads to the root again; a changed one doesn't.

All nodes of a level are found at once. A node stands on the row of its first leaf, so its siblings are at fixed distances before
and after it. Rows are worked on in blocks of a few hundred, whose top nodes are the next table's rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.positions import numbered
from tablewright.llm.stored import COLUMNS, documents, stored
from tablewright.sources import read_table

#: Nodes that are hashed into one.
RUN = 3
#: Levels that are found within a block of RUN ** LEVELS rows.
LEVELS = 6
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts one after another, as hexadecimal text."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(**changed: Column) -> Column:
    """Digest of a document's fields, each with its length before it, so that no two documents are written alike."""

    def field(value: Column) -> Column:
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(*[field(changed.get(name, F.col(name)).cast("string")) for name in FIELDS])


def _down(value: Column, by: int) -> Column:
    return F.floor(value / by)


def _levels(nodes: DataFrame) -> DataFrame:
    """``nodes`` (group, number, size, node) with path, the siblings on every level within the block, and top, the block's node on its first row."""
    order = Window.partitionBy("group", "block").orderBy("number")
    names = [f"beside{i}" for i in range(LEVELS)]
    rows = nodes.withColumn("block", _down(F.col("number"), RUN**LEVELS)).withColumn("top", F.col("node"))
    for level, name in enumerate(names):
        apart, node = RUN**level, F.col("top")
        count = _down(F.col("size") + apart - 1, apart)
        index = _down(F.col("number"), apart)
        slot = index % RUN
        before = [F.when(slot >= k, F.lag(node, k * apart).over(order)) for k in range(RUN - 1, 0, -1)]
        after = [F.when((slot + k < RUN) & (index + k < count), F.lead(node, k * apart).over(order)) for k in range(1, RUN)]
        beside = F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))
        rows = rows.withColumn(name, F.when((F.col("number") % apart == 0) & (count > 1), beside))
        parent = F.when(count > 1, digest(node, F.col(name)["right"])).otherwise(node)
        rows = rows.withColumn("top", F.when(F.col("number") % (apart * RUN) == 0, parent))
    above = [F.last(name, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)) for name in names]
    return rows.withColumn("path", F.filter(F.array(*above), lambda x: x.isNotNull())).drop(*names)


def _proofs(nodes: DataFrame, largest: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` with path up to the root, subroot and root. ``largest`` is the greatest size; ``finish`` gives each group's last node these columns."""
    rows, block = stored(_levels(nodes), "manifest"), RUN**LEVELS
    tops = rows.where(F.col("number") % block == 0).select(
        "group", F.col("block").alias("number"), _down(F.col("size") + block - 1, block).alias("size"), F.col("top").alias("node"))
    above = finish(tops) if largest <= block else _proofs(tops, -(-largest // block), finish)
    above = above.select("group", F.col("number").alias("block"), F.col("path").alias("higher"), "subroot", "root")
    return rows.join(above, ["group", "block"]).withColumn("path", F.concat("path", "higher")).drop("higher", "block", "top")


def _largest(rows: DataFrame) -> int:
    return rows.agg(F.max("size")).first()[0] or 0


def _join_groups(tops: DataFrame) -> DataFrame:
    """The tree over the groups, in order of their names."""
    groups = numbered(tops.select(F.lit("").alias("group"), F.col("group").alias("name"), "node"), ["name"])
    root = _proofs(groups, _largest(groups), lambda top: top.select("*", F.lit("").alias("subroot"), F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path")))
    return root.select(F.col("name").alias("group"), F.lit(0).cast("long").alias("number"), "path", F.col("node").alias("subroot"), "root")


def manifest(docs: DataFrame) -> DataFrame:
    """(doc_id, leaf, changed, path, subroot, root) for every row of ``docs``.

    path has the digests beside the document's path to the root, level by level: left and right are those before and after it, joined.
    Documents of a source are in order of doc_id, null first, then of their digests; sources in order of UTF-8, null first. Repeated rows are
    leaves of their own. Where ``docs`` isn't given by ``documents``, a missing column counts as null. A column changed, if there is
    one, is kept: the digest of a changed document that is to be checked.
    """
    changed = F.col("changed") if "changed" in docs.columns else F.lit(None).cast("string")
    source = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = stored(docs.select(source.alias("group"), "doc_id", leaf().alias("node"), changed.alias("changed")), "leaves")
    nodes = numbered(leaves, ["doc_id", "node"])
    return _proofs(nodes, _largest(nodes), _join_groups).select("doc_id", F.col("node").alias("leaf"), "changed", "path", "subroot", "root")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path."""
    return F.aggregate(path, leaf, lambda node, beside: digest(beside["left"], node, beside["right"]))


def tampering_found(spark: SparkSession, folder: str) -> DataFrame:
    """Check every document against the manifest, after line breaks were deleted from the texts of about half of them."""
    docs = documents(read_table(spark, folder, "documents"))
    hit = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    unbroken = F.when(hit, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = manifest(docs.select(*COLUMNS, leaf(text=unbroken).alias("changed")))
    found = found.withColumn("folded_root", folded(F.col("changed"), F.col("path")))
    beside = F.array_join(F.transform("path", lambda x: F.concat(x["left"], x["right"])), "")
    return found.select("doc_id", "leaf", "subroot", "root", digest(beside).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
