"""The metrics table: upserted window emissions, dashboard series and the latest values.

Emissions of one window key replace each other (the newest emission wins),
so the table is the newest emission per (service, window type, window start).
Resolving it is a per-key ``row_number() == 1``, which Spark runs as a
partial group-limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.metrics import METRIC_COLUMNS, SLIDING, TUMBLING
from logweave.sources.tables import time_range

METRIC_KEY = ("service_name", "window_type", "window_start")


def upsert_metrics(emissions: DataFrame) -> DataFrame:
    """One row per metric key, taken from the emission with the greatest emitted_at."""
    newest = Window.partitionBy(*METRIC_KEY).orderBy(F.col("emitted_at").desc())
    return (emissions.withColumn("_rn", F.row_number().over(newest))
            .filter(F.col("_rn") == 1).select(*METRIC_COLUMNS))


def _series(metrics: DataFrame, window_type: str, value: Column, start, end) -> DataFrame:
    rows = metrics.filter((F.col("window_type") == window_type)
                          & time_range(F.col("window_start"), start, end))
    return (rows.select(F.col("window_start").alias("time"), F.col("service_name").alias("metric"),
                        value.cast("double").alias("value"))
            .orderBy("time"))


def error_rate_series(metrics: DataFrame, start=None, end=None) -> DataFrame:
    """Per-service error percentage from tumbling windows, by time."""
    return _series(metrics, TUMBLING, F.col("error_rate") * 100, start, end)


def latency_series(metrics: DataFrame, start=None, end=None) -> DataFrame:
    """Per-service mean latency from tumbling windows, by time."""
    return _series(metrics, TUMBLING, F.col("avg_latency_ms"), start, end)


def request_count_series(metrics: DataFrame, start=None, end=None) -> DataFrame:
    """Per-service log-line counts from tumbling windows, by time."""
    return _series(metrics, TUMBLING, F.col("count"), start, end)


def moving_error_rate_series(metrics: DataFrame, start=None, end=None) -> DataFrame:
    """Per-service error percentage from sliding windows, by time."""
    return _series(metrics, SLIDING, F.col("error_rate") * 100, start, end)


PANELS = (
    ("error_rate", error_rate_series),
    ("latency", latency_series),
    ("request_count", request_count_series),
    ("moving_error_rate", moving_error_rate_series),
)


def dashboard_panels(metrics: DataFrame, start=None, end=None) -> DataFrame:
    """All four panels for a time range as one long (panel, time, metric, value) table."""
    parts = [fn(metrics, start, end).select(F.lit(name).alias("panel"), "time", "metric", "value")
             for name, fn in PANELS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_service_metrics(metrics: DataFrame) -> DataFrame:
    """Newest sliding row per service, rate to 4 decimals and latency to 1, with no age limit."""
    newest = (metrics.filter(F.col("window_type") == SLIDING)
              .groupBy("service_name")
              .agg(F.max_by(F.struct("window_start", "error_rate", "avg_latency_ms"),
                            F.col("window_start")).alias("n")))
    return newest.select("service_name", F.col("n.window_start").alias("window_start"),
                         F.round("n.error_rate", 4).alias("error_rate"),
                         F.round("n.avg_latency_ms", 1).alias("avg_latency_ms"))


# Reference SQL (DuckDB, tables registered as views by name) for the metrics table and panels.
UPSERT_METRICS_SQL = """
SELECT window_start, window_end, service_name, window_type, count, error_count, warn_count,
       error_rate, avg_latency_ms, max_latency_ms
FROM (SELECT *, row_number() OVER (PARTITION BY service_name, window_type, window_start
                                   ORDER BY emitted_at DESC) AS rn
      FROM metric_emissions) WHERE rn = 1
"""

READ_METRICS_SQL = "SELECT * FROM metric_emissions"

LATEST_SERVICE_METRICS_SQL = f"""
SELECT service_name, window_start, round(error_rate, 4) AS error_rate,
       round(avg_latency_ms, 1) AS avg_latency_ms
FROM (SELECT *, row_number() OVER (PARTITION BY service_name ORDER BY window_start DESC) AS r
      FROM ({UPSERT_METRICS_SQL}) WHERE window_type = 'sliding_1m_10s') WHERE r = 1
"""


def _series_sql(window_type: str, value: str) -> str:
    return (f"SELECT window_start AS time, service_name AS metric, CAST({value} AS DOUBLE) AS value "
            f"FROM ({UPSERT_METRICS_SQL}) WHERE window_type = '{window_type}' ORDER BY time")


ERROR_RATE_SERIES_SQL = _series_sql("tumbling_1m", "error_rate * 100")
LATENCY_SERIES_SQL = _series_sql("tumbling_1m", "avg_latency_ms")
REQUEST_COUNT_SERIES_SQL = _series_sql("tumbling_1m", "count")
MOVING_ERROR_RATE_SERIES_SQL = _series_sql("sliding_1m_10s", "error_rate * 100")
DASHBOARD_PANELS_SQL = " UNION ALL ".join(
    f"SELECT '{panel}' AS panel, time, metric, value FROM ({sql})"
    for panel, sql in (("error_rate", ERROR_RATE_SERIES_SQL), ("latency", LATENCY_SERIES_SQL),
                       ("request_count", REQUEST_COUNT_SERIES_SQL),
                       ("moving_error_rate", MOVING_ERROR_RATE_SERIES_SQL)))
