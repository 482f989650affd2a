"""Keep one row per key.

Two ways, for two situations:

- ``drop_copies``: when rows sharing a key are exact copies, any one will do;
  the dedup combines copies map-side before the shuffle.
- ``first_per_key``: when rows sharing a key may differ, an explicit total
  order decides the survivor, so the result does not depend on task timing.
  Spark runs the top-1 filter before and after the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key where the rows of a key are identical copies."""
    return df.dropDuplicates(list(key))


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]) -> DataFrame:
    """The first row of each key under ``order_by`` (required: no arbitrary survivor)."""
    if not order_by:
        raise ValueError("first_per_key needs an ordering to choose the surviving row")
    w = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
