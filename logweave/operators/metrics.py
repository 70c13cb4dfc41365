"""Per-service window metrics: totals, merging, finalizing, tumbling and sliding windows.

Totals are built so they can be merged: count, error count, warning count and
latency sum add up, the maximum takes the maximum.  Sliding windows reuse this:
rows are first totalled per 10-second slice (one partial aggregation, map-side
combined before the shuffle), and only those slice totals are expanded into
the six windows that contain them, so the expansion grows with the number of
slices rather than with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions import columns as C

MINUTE_MS = 60_000
SLICE_MS = 10_000
TUMBLING = "tumbling_1m"
SLIDING = "sliding_1m_10s"

TOTAL_COLUMNS = ("count", "error_count", "warn_count", "latency_sum", "max_latency_ms")
METRIC_COLUMNS = ("window_start", "window_end", "service_name", "window_type", "count",
                  "error_count", "warn_count", "error_rate", "avg_latency_ms", "max_latency_ms")


def total_aggs(level: str = "level", latency: str = "latency_ms") -> list[Column]:
    """Aggregates of one group of log rows; errors and warnings are decided by level."""
    lat = F.coalesce(F.col(latency), F.lit(0.0))
    return [
        F.count(F.lit(1)).alias("count"),
        F.count_if(C.is_error(level)).alias("error_count"),
        F.count_if(C.is_warn(level)).alias("warn_count"),
        F.sum(lat).alias("latency_sum"),
        F.greatest(F.max(lat), F.lit(0.0)).alias("max_latency_ms"),
    ]


def merge_aggs() -> list[Column]:
    """Aggregates that combine partial totals; any grouping or order gives the same result."""
    return [
        F.sum("count").alias("count"),
        F.sum("error_count").alias("error_count"),
        F.sum("warn_count").alias("warn_count"),
        F.sum("latency_sum").alias("latency_sum"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    ]


def service_totals(logs: DataFrame) -> DataFrame:
    """Per service: rows, errors, warnings, latency sum and maximum latency (at least 0.0)."""
    return logs.groupBy("service_name").agg(*total_aggs())


def slice_totals(logs: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Partial totals per service and epoch-aligned slice of event time (slice_start in ms)."""
    return (logs.withColumn("slice_start", C.floor_ms("event_time_ms", slice_ms))
            .groupBy("service_name", "slice_start").agg(*total_aggs()))


def merge_totals(partials: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    """Combine slice totals into totals per service and tumbling window [start, start + window_ms)."""
    return (partials.withColumn("window_ms", C.floor_ms("slice_start", window_ms))
            .groupBy("service_name", "window_ms").agg(*merge_aggs())
            .select("service_name", C.ms_to_ts("window_ms").alias("window_start"),
                    *TOTAL_COLUMNS))


def finalize_metrics(totals: DataFrame, window_type: str = TUMBLING,
                     window_ms: int = MINUTE_MS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Metric rows from window totals: bounds, type, error rate (a fraction) and mean latency."""
    count = F.col("count")
    return totals.select(
        "window_start",
        (F.col("window_start") + F.expr(f"INTERVAL {window_ms // 1000} SECONDS")).alias("window_end"),
        "service_name",
        F.lit(window_type).alias("window_type"),
        "count", "error_count", "warn_count",
        F.coalesce(F.try_divide(F.col("error_count").cast("double"), count), F.lit(0.0))
        .alias("error_rate"),
        F.coalesce(F.try_divide(F.col("latency_sum"), count), F.lit(0.0)).alias("avg_latency_ms"),
        "max_latency_ms",
        *extra,
    )


def tumbling_totals(logs: DataFrame, window_ms: int = MINUTE_MS) -> DataFrame:
    return (logs.withColumn("window_ms", C.floor_ms("event_time_ms", window_ms))
            .groupBy("service_name", "window_ms").agg(*total_aggs())
            .select("service_name", C.ms_to_ts("window_ms").alias("window_start"),
                    *TOTAL_COLUMNS))


def tumbling_metrics(logs: DataFrame) -> DataFrame:
    """Metrics per service and 1-minute tumbling event-time window, lateness ignored."""
    return finalize_metrics(tumbling_totals(logs), TUMBLING)


def expand_to_windows(partials: DataFrame, first_index: Column | None = None,
                      slice_ms: int = SLICE_MS, window_ms: int = MINUTE_MS) -> DataFrame:
    """Spread slice totals over the sliding windows that contain the slice.

    A slice starting at s lies in the windows starting at s - k * slice_ms for
    k in 0..(window_ms / slice_ms - 1).  With `first_index` j, only the windows
    from the j-th earliest on receive the slice (windows are listed by end).
    """
    per = window_ms // slice_ms
    j0 = first_index if first_index is not None else F.lit(0)
    kept = partials.withColumn("_j0", j0.cast("int")).filter(F.col("_j0") < per)
    exploded = kept.withColumn("_j", F.explode(F.sequence(F.col("_j0"), F.lit(per - 1))))
    start = F.col("slice_start") - (F.lit(per - 1) - F.col("_j")) * slice_ms
    return exploded.withColumn("window_ms", start).drop("_j0", "_j")


def sliding_totals(partials: DataFrame) -> DataFrame:
    """Totals per service and sliding window from slice totals."""
    return (expand_to_windows(partials).groupBy("service_name", "window_ms").agg(*merge_aggs())
            .select("service_name", C.ms_to_ts("window_ms").alias("window_start"),
                    *TOTAL_COLUMNS))


def sliding_metrics(logs: DataFrame) -> DataFrame:
    """Metrics per service over 1-minute windows sliding every 10 seconds, lateness ignored."""
    return finalize_metrics(sliding_totals(slice_totals(logs)), SLIDING)


def all_service_metrics(partials: DataFrame) -> DataFrame:
    """Tumbling and sliding rows in one table, told apart by window_type, both from the same slice totals."""
    return (finalize_metrics(merge_totals(partials), TUMBLING)
            .unionByName(finalize_metrics(sliding_totals(partials), SLIDING)))
