"""Statistics of the load generators' requests and of benchmark runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.functions import columns as C

RECENT_DEFAULT = 5000  # latencies each generator keeps
PERCENTILES = (50, 95, 99)
TRAILING_WINDOW_S = 2.0
DRAIN_SLACK = 50  # a burst has drained when the final lag is within this of the first


def newest_per_group(rows: DataFrame, group: str, time_ms: str, tie: str, k: int,
                     slice_ms: int = 1000) -> DataFrame:
    """The k rows with the greatest (time_ms, tie) of each group, exactly.

    Rows are first counted per group and time slice (a mergeable aggregate);
    a running count over each group's slices, newest first, finds the oldest
    slice still needed.  Only rows from that slice on (k plus at most one
    slice) reach the exact ranking, so a group with billions of rows never
    sorts them all in one task.
    """
    sliced = rows.withColumn("_slice", C.floor_ms(time_ms, slice_ms))
    counts = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_c"))
    newest_first = (Window.partitionBy(group).orderBy(F.col("_slice").desc())
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    needed = (counts.withColumn("_before", F.sum("_c").over(newest_first) - F.col("_c"))
              .filter(F.col("_before") < k)
              .groupBy(group).agg(F.min("_slice").alias("_cut")))
    candidates = sliced.join(needed, group).filter(F.col("_slice") >= F.col("_cut"))
    order = Window.partitionBy(group).orderBy(F.col(time_ms).desc(), F.col(tie).desc())
    return (candidates.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= k)
            .drop("_slice", "_cut", "_r"))


def latency_percentiles(requests: DataFrame, recent: int = RECENT_DEFAULT) -> DataFrame:
    """p50, p95 and p99 of each generator's `recent` newest completed latencies (rank rule, no interpolation)."""
    done = requests.filter(F.col("completed_ms").isNotNull()).withColumn(
        "lat", F.coalesce(F.col("latency_ms"),
                          (F.col("completed_ms") - F.col("sent_ms")).cast("double")))
    kept = newest_per_group(done, "generator", "completed_ms", "request_id", recent)
    by_lat = Window.partitionBy("generator").orderBy("lat")
    ranked = (kept.withColumn("_i", F.row_number().over(by_lat) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("generator"))))
    picks = [F.max(F.when(F.col("_i") == C.round_half_even_index(p / 100.0, F.col("_n")),
                          F.col("lat"))).alias(f"_p{p}") for p in PERCENTILES]
    stats = ranked.groupBy("generator").agg(F.count(F.lit(1)).alias("n"), *picks)
    generators = requests.select("generator").distinct()
    out = generators.join(stats, "generator", "left")
    return out.select(
        "generator", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        *[F.coalesce(F.round(f"_p{p}", 1), F.lit(0.0)).alias(f"p{p}") for p in PERCENTILES])


def status_buckets(requests: DataFrame) -> DataFrame:
    """Completed requests per generator and status class; no response counts as 'error'."""
    done = requests.filter(F.col("completed_ms").isNotNull())
    bucket = F.when(F.col("status_code").isNull(), F.lit("error")).otherwise(
        F.concat(F.floor(F.col("status_code") / 100).cast("bigint").cast("string"), F.lit("xx")))
    return done.groupBy("generator", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("requests"))


def trailing_throughput(requests: DataFrame, as_of: int,
                        window_s: float = TRAILING_WINDOW_S) -> DataFrame:
    """Per generator at `as_of`: completions per second over the trailing window, sent, completed, in flight."""
    since = as_of - window_s * 1000.0
    completed_in_window = (F.col("completed_ms") >= F.lit(since)) & (F.col("completed_ms") <= as_of)
    sent = F.col("sent_ms") <= as_of
    g = requests.groupBy("generator").agg(
        F.count_if(completed_in_window).alias("_recent"),
        F.count_if(sent).alias("sent"),
        F.count_if(sent & (F.col("completed_ms") <= as_of)).alias("completed"))
    return g.select("generator", F.round(F.col("_recent") / F.lit(window_s), 1).alias("achieved_rps"),
                    "sent", "completed", (F.col("sent") - F.col("completed")).alias("in_flight"))


def _nonzero(c: str):
    return F.when(F.col(c) != 0, F.col(c))


def load_step_summary(samples: DataFrame) -> DataFrame:
    """Per run and ramp step: mean ingest and processing rates, peak lag, mean processing lag.

    Means skip nulls and zeros (a zero is "no reading"); the peak lag keeps zeros.
    """
    ramp = samples.filter(F.col("phase") == "ramp")
    return ramp.groupBy("run_id", "target_rps").agg(
        F.round(F.avg(_nonzero("ingest_rate")), 1).alias("ingest_rate_avg"),
        F.round(F.avg(_nonzero("processing_rate")), 1).alias("processing_rate_avg"),
        F.max("consumer_lag").alias("consumer_lag_max"),
        F.bround(F.avg(_nonzero("processing_lag_ms")), 0).cast("bigint")
        .alias("processing_lag_ms_avg"))


def burst_recovery(samples: DataFrame, slack: int = DRAIN_SLACK) -> DataFrame:
    """Per run: peak and final consumer lag during the burst, and whether the backlog drained."""
    burst = samples.filter(F.col("phase") == "burst")
    point = F.when(F.col("consumer_lag").isNotNull(), F.struct("sample_ms", "consumer_lag"))
    g = burst.groupBy("run_id").agg(
        F.max("consumer_lag").alias("lag_peak"),
        F.max(point).alias("_last"), F.min(point).alias("_first"))
    final = F.col("_last.consumer_lag")
    drained = F.coalesce(final <= F.col("_first.consumer_lag") + slack, F.lit(False))
    return g.select("run_id", "lag_peak", final.alias("lag_final"), drained.alias("drained"))


STEP_TYPE = ("array<struct<target_rps:double,ingest_rate_avg:double,processing_rate_avg:double,"
             "consumer_lag_max:bigint,processing_lag_ms_avg:bigint>>")


def benchmark_report(samples: DataFrame) -> DataFrame:
    """Per run: its ramp step summaries (ascending target) and its burst result in one record."""
    steps = load_step_summary(samples).groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "target_rps", "ingest_rate_avg", "processing_rate_avg", "consumer_lag_max",
            "processing_lag_ms_avg"))).alias("steps"))
    runs = samples.select("run_id").distinct()
    out = (runs.join(steps, "run_id", "left")
           .join(burst_recovery(samples), "run_id", "left"))
    return out.select("run_id", F.coalesce("steps", F.array().cast(STEP_TYPE)).alias("steps"),
                      "lag_peak", "lag_final",
                      F.coalesce("drained", F.lit(False)).alias("drained"))


# Reference SQL (DuckDB, tables registered as views by name) for the request and run statistics.
LATENCY_PERCENTILES_SQL = """
WITH done AS (
  SELECT generator, coalesce(latency_ms, CAST(completed_ms - sent_ms AS DOUBLE)) AS lat,
         row_number() OVER (PARTITION BY generator ORDER BY completed_ms DESC, request_id DESC) AS r
  FROM load_requests WHERE completed_ms IS NOT NULL
), kept AS (
  SELECT generator, list_sort(list(lat)) AS v FROM done WHERE r <= 5000 GROUP BY generator
), gens AS (SELECT DISTINCT generator FROM load_requests)
SELECT g.generator, coalesce(len(v), 0)::BIGINT AS n,
       CAST(coalesce(round(v[least(len(v) - 1, round_even(0.50 * (len(v) - 1), 0)::BIGINT) + 1], 1), 0.0) AS DOUBLE) AS p50,
       CAST(coalesce(round(v[least(len(v) - 1, round_even(0.95 * (len(v) - 1), 0)::BIGINT) + 1], 1), 0.0) AS DOUBLE) AS p95,
       CAST(coalesce(round(v[least(len(v) - 1, round_even(0.99 * (len(v) - 1), 0)::BIGINT) + 1], 1), 0.0) AS DOUBLE) AS p99
FROM gens g LEFT JOIN kept k ON g.generator = k.generator
"""

STATUS_BUCKETS_SQL = """
SELECT generator,
       CASE WHEN status_code IS NULL THEN 'error'
            ELSE CAST(floor(status_code / 100) AS BIGINT)::VARCHAR || 'xx' END AS bucket,
       count(*)::BIGINT AS requests
FROM load_requests WHERE completed_ms IS NOT NULL GROUP BY ALL
"""

LOAD_STEP_SUMMARY_SQL = """
SELECT run_id, target_rps,
       round(avg(ingest_rate) FILTER (WHERE ingest_rate <> 0), 1) AS ingest_rate_avg,
       round(avg(processing_rate) FILTER (WHERE processing_rate <> 0), 1) AS processing_rate_avg,
       max(consumer_lag) AS consumer_lag_max,
       round_even(avg(processing_lag_ms) FILTER (WHERE processing_lag_ms <> 0), 0)::BIGINT
         AS processing_lag_ms_avg
FROM bench_samples WHERE phase = 'ramp' GROUP BY run_id, target_rps
"""

BURST_RECOVERY_SQL = """
SELECT run_id, max(consumer_lag) AS lag_peak,
       arg_max(consumer_lag, sample_ms) FILTER (WHERE consumer_lag IS NOT NULL) AS lag_final,
       coalesce(arg_max(consumer_lag, sample_ms) FILTER (WHERE consumer_lag IS NOT NULL)
                <= arg_min(consumer_lag, sample_ms) FILTER (WHERE consumer_lag IS NOT NULL) + 50,
                false) AS drained
FROM bench_samples WHERE phase = 'burst' GROUP BY run_id
"""

BENCHMARK_REPORT_SQL = f"""
WITH steps AS (
  SELECT run_id, list_sort(list({{'target_rps': target_rps, 'ingest_rate_avg': ingest_rate_avg,
                                  'processing_rate_avg': processing_rate_avg,
                                  'consumer_lag_max': consumer_lag_max,
                                  'processing_lag_ms_avg': processing_lag_ms_avg}})) AS steps
  FROM ({LOAD_STEP_SUMMARY_SQL}) GROUP BY run_id
), burst AS ({BURST_RECOVERY_SQL})
SELECT r.run_id, coalesce(s.steps, []) AS steps, b.lag_peak, b.lag_final,
       coalesce(b.drained, false) AS drained
FROM (SELECT DISTINCT run_id FROM bench_samples) r
LEFT JOIN steps s ON r.run_id = s.run_id LEFT JOIN burst b ON r.run_id = b.run_id
"""

# At the latest completion, as the registry runs it.
TRAILING_THROUGHPUT_SQL = """
WITH cutoff AS (SELECT coalesce(max(completed_ms), 0) AS t FROM load_requests)
SELECT generator,
       CAST(round(count(*) FILTER (WHERE completed_ms >= cutoff.t - 2000.0
                                   AND completed_ms <= cutoff.t) / 2.0, 1) AS DOUBLE) AS achieved_rps,
       count(*) FILTER (WHERE sent_ms <= cutoff.t)::BIGINT AS sent,
       count(*) FILTER (WHERE sent_ms <= cutoff.t AND completed_ms <= cutoff.t)::BIGINT AS completed,
       (count(*) FILTER (WHERE sent_ms <= cutoff.t)
        - count(*) FILTER (WHERE sent_ms <= cutoff.t AND completed_ms <= cutoff.t))::BIGINT
         AS in_flight
FROM load_requests, cutoff GROUP BY generator
"""
