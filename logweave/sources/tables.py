"""Batch readers for the stored tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import schemas


def table_path(tables_dir: str, name: str) -> str:
    """A table is a Parquet file or folder named <name>.parquet inside tables_dir."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table by name with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a stored table's files."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def path_is_missing(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table_or_empty(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """As read_table, but a table that does not exist has no rows."""
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException as error:
        if not path_is_missing(error):
            raise
        return spark.createDataFrame([], schemas.TABLES[name])


# Most rows, on average, in a partition that a costly per-row step works on.
SPREAD_ROWS = 50_000


def spread(df: DataFrame) -> DataFrame:
    """Give a costly per-row step at least one partition per core, and one per SPREAD_ROWS rows.

    An input with fewer partitions is redistributed.  Parsing or decoding then
    does not run in a few tasks, also where a file's rows lie in one row group
    that cannot be split, and partitions grow in number, not in size, with the
    input.
    """
    if df.isStreaming:
        return df
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // SPREAD_ROWS))
    return df if df.rdd.getNumPartitions() >= parts else df.repartition(parts)


def read_archive(spark: SparkSession, tables_dir: str, first_hour: str | None = None,
                 last_hour: str | None = None) -> DataFrame:
    """Scan the hourly archive as one table, optionally pruned to [first_hour, last_hour].

    Hour names sort as text, so the range is a plain string comparison that
    Parquet row-group statistics (or folder pruning, for hour=... folders)
    can use.
    """
    df = read_table(spark, tables_dir, "archive_logs")
    return df.filter(hour_range(F.col("hour"), first_hour, last_hour))


def hour_range(hour: Column, first_hour: str | None, last_hour: str | None) -> Column:
    cond = F.lit(True)
    if first_hour is not None:
        cond = cond & (hour >= F.lit(first_hour))
    if last_hour is not None:
        cond = cond & (hour <= F.lit(last_hour))
    return cond


def read_metrics(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Scan stored metric emissions, optionally limited to window_start in [start, end]."""
    df = read_table(spark, tables_dir, "metric_emissions")
    return df.filter(time_range(F.col("window_start"), start, end))


def time_range(c: Column, start=None, end=None) -> Column:
    """Inclusive range on a timestamp column; either end may be None (unbounded)."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("timestamp"))
    return cond
