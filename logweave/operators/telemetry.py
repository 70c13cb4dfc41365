"""Pipeline health from polled telemetry: consumer lag, ingest and processing rates, snapshots.

Samples are polled every few seconds, so each series is ordered per topic or
per job (a window over one series, never over the whole table).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consumer_lag(end_offsets: DataFrame, commits: DataFrame) -> DataFrame:
    """Per poll and topic: unconsumed messages over partitions and the total end offset.

    A missing or negative commit (such as -1001 before the first commit) counts
    as 0, and a commit beyond the end offset adds nothing.
    """
    joined = end_offsets.join(commits, ["sample_ms", "topic", "partition"], "left")
    committed = F.when(F.col("committed") >= 0, F.col("committed")).otherwise(F.lit(0))
    lag = F.greatest(F.lit(0), F.col("end_offset") - committed)
    return joined.groupBy("sample_ms", "topic").agg(
        F.sum(lag).cast("bigint").alias("consumer_lag"),
        F.sum("end_offset").cast("bigint").alias("total_messages"))


def rate_per_second(total: str, series: str, time_ms: str = "sample_ms") -> Column:
    """max(0, change of `total` per second) against the previous sample of the series, to 1 decimal.

    Null on the first sample and when time does not advance.  Guarded with
    `when`, since greatest() would turn a null rate into 0.
    """
    w = Window.partitionBy(series).orderBy(time_ms)
    d_total = F.col(total) - F.lag(total).over(w)
    d_sec = (F.col(time_ms) - F.lag(time_ms).over(w)) / 1000.0
    rate = F.greatest(F.lit(0.0), d_total / d_sec)
    return F.when(d_sec.isNotNull() & (d_sec > 0), F.round(rate, 1))


def ingest_rate(lag: DataFrame) -> DataFrame:
    """Messages per second arriving on each topic, from successive end-offset totals."""
    return lag.select("sample_ms", "topic",
                      rate_per_second("total_messages", "topic").alias("ingest_rate"))


def processing_rate(counters: DataFrame) -> DataFrame:
    """Records per second read by each job, summed over its stages, from successive polls."""
    per_sample = counters.groupBy("job", "sample_ms").agg(
        F.sum("records_read").cast("bigint").alias("records_processed"))
    return per_sample.select("job", "sample_ms", "records_processed",
                             rate_per_second("records_processed", "job").alias("processing_rate"))


def _latest(df: DataFrame, key: str, as_of: int | None, cols: list[str]) -> DataFrame:
    rows = df if as_of is None else df.filter(F.col("sample_ms") <= as_of)
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*cols), F.col("sample_ms")).alias("_l"))
    return picked.select(key, *[F.col(f"_l.{c}").alias(c) for c in cols])


def job_of_topic(topic: Column) -> Column:
    """Stream job reading a cell's topic: logs.cellN is read by log-job-N."""
    cell = F.regexp_extract(topic, r"^logs\.cell(.+)$", 1)
    return F.when(cell != "", F.concat(F.lit("log-job-"), cell))


def health_snapshot(end_offsets: DataFrame, commits: DataFrame, counters: DataFrame,
                    latest_metrics: DataFrame, lag_row: DataFrame,
                    as_of: int | None = None) -> DataFrame:
    """One row per topic: newest lag, ingest and processing rates, per-service metrics and log delay.

    Each source contributes through a left join, so a source with no sample
    at or before `as_of` leaves its fields null.  The per-service list and the
    log delay are one row each (bounded by the number of services), attached
    to every topic.
    """
    lag = consumer_lag(end_offsets, commits)
    lag_rates = lag.join(ingest_rate(lag), ["sample_ms", "topic"])
    topics = end_offsets.select("topic").distinct()
    latest_lag = _latest(lag_rates, "topic", as_of,
                         ["consumer_lag", "total_messages", "ingest_rate"])
    latest_proc = _latest(processing_rate(counters), "job", as_of,
                          ["processing_rate", "records_processed"])
    listed = F.array_sort(F.collect_list(F.struct("service_name", "error_rate", "avg_latency_ms")))
    per_service = latest_metrics.agg(F.when(F.size(listed) > 0, listed).alias("per_service"))
    one_row = (per_service.withColumn("_k", F.lit(1))
               .join(lag_row.select("processing_lag_ms").withColumn("_k", F.lit(1)), "_k", "left"))
    out = (topics.withColumn("job", job_of_topic(F.col("topic")))
           .join(latest_lag, "topic", "left")
           .join(latest_proc, "job", "left")
           .withColumn("_k", F.lit(1))
           .join(F.broadcast(one_row), "_k", "left"))
    return out.select("topic", "consumer_lag", "total_messages", "ingest_rate", "processing_rate",
                      "records_processed", "per_service", "processing_lag_ms")


# Reference SQL (DuckDB, tables registered as views by name) for lag and rates.
CONSUMER_LAG_SQL = """
SELECT e.sample_ms, e.topic,
       sum(greatest(0, e.end_offset - CASE WHEN c.committed >= 0 THEN c.committed ELSE 0 END))::BIGINT
         AS consumer_lag,
       sum(e.end_offset)::BIGINT AS total_messages
FROM end_offsets e LEFT JOIN group_commits c
  ON e.sample_ms = c.sample_ms AND e.topic = c.topic AND e.partition = c.partition
GROUP BY e.sample_ms, e.topic
"""

INGEST_RATE_SQL = f"""
SELECT sample_ms, topic,
       CASE WHEN dsec IS NULL OR dsec <= 0 THEN NULL
            ELSE CAST(round(greatest(0.0, dtotal / dsec), 1) AS DOUBLE) END AS ingest_rate
FROM (SELECT sample_ms, topic,
             total_messages - lag(total_messages) OVER w AS dtotal,
             (sample_ms - lag(sample_ms) OVER w) / 1000.0 AS dsec
      FROM ({CONSUMER_LAG_SQL}) WINDOW w AS (PARTITION BY topic ORDER BY sample_ms))
"""

PROCESSING_RATE_SQL = """
SELECT job, sample_ms, records_processed,
       CASE WHEN dsec IS NULL OR dsec <= 0 THEN NULL
            ELSE CAST(round(greatest(0.0, dtotal / dsec), 1) AS DOUBLE) END AS processing_rate
FROM (SELECT job, sample_ms, records_processed,
             records_processed - lag(records_processed) OVER w AS dtotal,
             (sample_ms - lag(sample_ms) OVER w) / 1000.0 AS dsec
      FROM (SELECT job, sample_ms, sum(records_read)::BIGINT AS records_processed
            FROM stage_counters GROUP BY job, sample_ms)
      WINDOW w AS (PARTITION BY job ORDER BY sample_ms))
"""


def _health_snapshot_sql() -> str:
    from logweave.operators.logstore import PROCESSING_LAG_SQL
    from logweave.operators.metrics_store import LATEST_SERVICE_METRICS_SQL
    return f"""
WITH cutoff AS (SELECT max(sample_ms) AS t FROM end_offsets),
lag AS ({CONSUMER_LAG_SQL}),
rate AS ({INGEST_RATE_SQL}),
pr AS ({PROCESSING_RATE_SQL}),
l AS (SELECT lag.topic,
             arg_max({{'lag': lag.consumer_lag, 'total': lag.total_messages,
                       'rate': rate.ingest_rate}}, lag.sample_ms) AS s
      FROM lag JOIN rate ON lag.sample_ms = rate.sample_ms AND lag.topic = rate.topic, cutoff
      WHERE lag.sample_ms <= cutoff.t GROUP BY lag.topic),
p AS (SELECT job, arg_max({{'rate': processing_rate, 'n': records_processed}}, sample_ms) AS s
      FROM pr, cutoff WHERE sample_ms <= cutoff.t GROUP BY job),
svc AS (SELECT list({{'service_name': service_name, 'error_rate': error_rate,
                      'avg_latency_ms': avg_latency_ms}} ORDER BY service_name) AS per_service
        FROM ({LATEST_SERVICE_METRICS_SQL})),
lagrow AS ({PROCESSING_LAG_SQL})
SELECT t.topic, l.s.lag AS consumer_lag, l.s.total AS total_messages, l.s.rate AS ingest_rate,
       p.s.rate AS processing_rate, p.s.n AS records_processed, svc.per_service,
       lagrow.processing_lag_ms
FROM (SELECT DISTINCT topic FROM end_offsets) t
LEFT JOIN l ON l.topic = t.topic
LEFT JOIN p ON p.job = 'log-job-' || regexp_extract(t.topic, '^logs\\.cell(.+)$', 1), svc, lagrow
"""


# Reference SQL (DuckDB) for the snapshot at the latest poll, as the registry runs it.
HEALTH_SNAPSHOT_SQL = _health_snapshot_sql()
