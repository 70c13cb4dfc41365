"""An index from requests to the archive folders that hold their logs.

The archive is filed by the hour of processing, so one request's late logs may
lie far from the others.  The index is filed by the same hours and sorted by
correlation id.  Finding a request reads little of it, and tracing the request
then opens only the folders it names.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.logstore import trace_archive
from logweave.sinks.stores import exists, lookup_by

INDEX = "correlation_id string, logs bigint, first_event_ms bigint, last_event_ms bigint, hour string"


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Rows (correlation_id, hour, logs, first_event_ms, last_event_ms); none if nothing is indexed yet."""
    rows = spark.read.schema(INDEX).parquet(path) if exists(spark, path) else spark.createDataFrame([], INDEX)
    return rows.select("correlation_id", "hour", "logs", "first_event_ms", "last_event_ms")


def index_requests(archive: DataFrame, path: str, again: Iterable[str] = ()) -> DataFrame:
    """Index the hours of the archive that the index at path lacks, and those named in `again`; return the whole index.

    Each hour's entries depend on that hour alone and replace what was there,
    so the order of calls does not matter.  Logs outside of requests (id '-' or
    null) are left out.
    """
    spark = archive.sparkSession
    # One name per hour folder.
    known = {r.hour for r in read_index(spark, path).select("hour").distinct().toLocalIterator()} - set(again)
    rows = archive.filter((F.col("correlation_id") != "-") & ~F.col("hour").isin(sorted(known)))
    found = rows.groupBy("correlation_id", "hour").agg(
        F.count(F.lit(1)).alias("logs"), F.min("event_time_ms").alias("first_event_ms"), F.max("event_time_ms").alias("last_event_ms"))
    (found.repartitionByRange("hour", "correlation_id").sortWithinPartitions("hour", "correlation_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("hour").options(**lookup_by("correlation_id")).parquet(path))
    return read_index(spark, path)


def trace_indexed(archive: DataFrame, index: DataFrame, correlation_id: str) -> DataFrame:
    """trace_archive of one request, reading only the hours in which the index has it."""
    hours = [r.hour for r in index.filter(F.col("correlation_id") == correlation_id).select("hour").collect()]
    return trace_archive(archive.filter(F.col("hour").isin(hours)), correlation_id)
