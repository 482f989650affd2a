"""Number the rows of large groups in order, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.llm.stored import stored


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with number, counted from 0 within group, and size, the group's rows.

    ``rows`` has a column group without nulls, and none named part or at. They are range-partitioned by group and ``order`` and stored, so that
    partitions can be counted on; the rows before each partition then give every row its number. Equal rows are in any order.
    """
    spread = rows.repartitionByRange("group", *order).sortWithinPartitions("group", *order).withColumn("at", F.monotonically_increasing_id())
    spread = stored(spread, "ordered").withColumn("part", F.shiftright("at", 33))
    parts = spread.groupBy("group", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("group").orderBy("part")) - F.col("rows")
    size = F.sum("rows").over(Window.partitionBy("group"))
    parts = parts.select("group", "part", (before - F.col("first")).alias("shift"), size.alias("size"))
    return spread.join(parts, ["group", "part"]).select(*rows.columns, (F.col("at") + F.col("shift")).alias("number"), "size")
