"""The columns of documents, and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.session import new_store

COLUMNS = {"doc_id": "long", "text": "string", "lang": "string", "source": "string", "n_chars": "long"}


def documents(docs: DataFrame) -> DataFrame:
    """Only the columns of documents, so that extra columns can't clash with an operator's own."""
    return docs.select(*[F.col(c).cast(t).alias(c) if c in docs.columns else F.lit(None).cast(t).alias(c) for c, t in COLUMNS.items()])


def row_key() -> F.Column:
    """Tells rows apart by id and text; repeated rows share it, and so do their results."""
    return F.xxhash64("doc_id", "text")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once and read it back: later steps neither recompute it nor lose it with an executor."""
    path = new_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
