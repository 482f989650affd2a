"""Data checks that tables without declared constraints need: keys and domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per key value: ``n_rows`` and ``n_distinct`` (distinct full rows).

    Exact copies are collapsed first by a map-side combined aggregate over
    all columns, so a key repeated a million times shuffles few rows.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return copies.groupBy(*key).agg(
        F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows, NULL-containing keys included."""
    return key_groups(df, key).where(F.col("n_rows") > 1)


def key_summary(df: DataFrame, key: Sequence[str], table_name: str) -> DataFrame:
    """One row summarising a table's natural key: NULL keys, repeats, surplus, differing."""
    groups = key_groups(df, key)
    null_key = _any_null(key)
    repeated = ~null_key & (F.col("n_rows") > 1)
    return groups.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(null_key, F.col("n_rows"))), F.lit(0)).cast("long").alias("null_key_rows"),
        F.count_if(repeated).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(repeated, F.col("n_rows") - 1)), F.lit(0)).cast("long").alias("surplus_rows"),
        F.count_if(repeated & (F.col("n_distinct") > 1)).alias("differing_keys"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that break a primary key: repeated, or with a NULL part."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("n_rows") > 1) | _any_null(key))


def assert_primary_key(df: DataFrame, key: Sequence[str], table_name: str) -> None:
    """Raise when ``key`` is not a primary key of ``df`` (shows a few offenders).

    Hashes of the keys are counted first, as they take much less memory than keys of many texts. The keys
    themselves are only compared if a hash repeats or a key has a NULL part.
    """
    hashes = df.select(F.when(~_any_null(key), F.xxhash64(*key)).alias("hash")).repartition("hash")
    counts = hashes.groupBy("hash").agg(F.count(F.lit(1)).alias("n_rows"))
    if counts.where("n_rows > 1 or hash is null").isEmpty():
        return
    sample = primary_key_violations(df, key).limit(5).collect()
    if sample:
        raise ValueError(f"{table_name}: key {tuple(key)} violated, e.g. {sample}")


def domain_violations(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``allowed``, with their row counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def assert_domain(df: DataFrame, column: str, allowed: Sequence[str], table_name: str) -> None:
    """Raise when ``column`` holds a value outside ``allowed``."""
    sample = domain_violations(df, column, allowed).limit(5).collect()
    if sample:
        raise ValueError(f"{table_name}: {column} outside {tuple(allowed)}, e.g. {sample}")
