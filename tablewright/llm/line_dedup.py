"""Remove lines that many documents share.

Lines are compared by a key: white space stripped at both ends, A-Z lower-cased. A first pass over
all lines fills Bloom filters of keys seen once and seen twice. A second pass sends only keys that
look repeated through a shuffle, as 128-bit digests, where they are confirmed and the document that
keeps each is chosen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.llm.rolling import chunks, line_keys
from tablewright.llm.seen import Seen, join_few
from tablewright.llm.stored import documents, row_key, stored
from tablewright.sources import read_table


@F.pandas_udf(StringType())
def _without(text: pd.Series, dropped: pd.Series) -> pd.Series:
    def kept(line_numbers, lines):
        gone = set(line_numbers)
        return "\n".join(x for i, x in enumerate(lines) if i not in gone)

    return pd.Series([None if t is None else kept(d, t.split("\n")) for t, d in zip(text, dropped, strict=True)], dtype=object)


def drop_repeated_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """The documents without lines found in ``min_docs`` documents or more, and n_lines, n_dropped.

    Only keys of at least ``min_chars`` code points count. The largest doc_id that holds a key keeps
    its lines. A text that loses nothing is returned as it was; a null or empty one has one
    empty line. Rows with the same doc_id count as one document, and so do all without doc_id,
    which never keep a key that another document holds. Repeated rows lose the same lines.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                _, _, letters, keys, _ = line_keys(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(keys[letters >= min_chars].view(np.int64))], ["key"])

    docs = documents(docs).withColumn("row", row_key())
    seen = Seen(docs.select("text").mapInArrow(hashes, "key long"))

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in chunks(batch.column(2)):
                start, end, letters, keys, before = line_keys(data, offsets)
                found = np.flatnonzero(letters >= min_chars)
                found = found[seen[keys[found]]]
                text = np.searchsorted(before, found, "right") - 1
                digests = [hashlib.blake2b(data[start[i] : end[i]].tobytes().lower(), digest_size=16).digest() for i in found]
                rows = pa.array(first + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array((found - before[text]).astype(np.int32)), pa.array(digests, pa.binary())],
                    ["row", "doc_id", "line", "key"])

    repeated = docs.select("row", "doc_id", "text").mapInArrow(repeats, "row long, doc_id long, line int, key binary")
    repeated = stored(repeated, "repeated-lines")
    shared = repeated.select("key", "doc_id").distinct().groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
    gone = repeated.join(shared.where((F.col("docs") >= min_docs) & F.col("keeper").isNotNull()), "key")
    gone = gone.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy("row").agg(F.collect_set("line").alias("gone"))
    docs = join_few(docs, stored(gone, "gone-lines"), "row")
    shorter = _without(F.when(F.col("gone").isNotNull(), F.col("text")), "gone")
    breaks = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit("")))
    return docs.select(
        "doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(shorter).alias("text"), "lang", "source", "n_chars",
        (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """What line dedup leaves of each document: line counts and the digest of the remaining text."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
