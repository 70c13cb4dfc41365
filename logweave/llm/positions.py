"""Positions of rows in a global order, without a window over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.storage import stored

# monotonically_increasing_id holds the partition above this bit and the row below it.
PARTITION_BIT = 33


def numbered(df: DataFrame, order: list, name: str) -> DataFrame:
    """df with part and position: position counts the rows 0, 1, 2 and so on in the given order.

    The rows are dealt by ranges of the order, so a value that many rows share
    is split wherever a later column of the order differs.  Only one total per
    range is summed up in one place.  Rows equal in the whole order may take
    each other's positions.
    """
    rows = stored(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()), name)
    rows = rows.withColumn("part", F.shiftright("_row", PARTITION_BIT))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.count(F.lit(1)).alias("_n")).select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    # One row per partition of the sorted table.
    return rows.join(F.broadcast(totals), "part").withColumn(
        "position", F.col("_earlier") + F.col("_row").bitwiseAND((1 << PARTITION_BIT) - 1)).drop("_row", "_earlier")
