"""Telemetry, load-generator, benchmark and alert rules on small made-up inputs."""

from __future__ import annotations

import datetime as dt

from tests.tables import tables_of
from logweave.operators import loadgen, telemetry, topic_health


def test_consumer_lag_example(spark):
    ends = spark.createDataFrame([(0, "t", 0, 100), (0, "t", 1, 50), (0, "t", 2, 10)],
                                 "sample_ms bigint, topic string, partition int, end_offset bigint")
    commits = spark.createDataFrame([(0, "t", 0, 90), (0, "t", 1, -1001), (0, "t", 2, 12)],
                                    "sample_ms bigint, topic string, partition int, committed bigint")
    row = telemetry.consumer_lag(ends, commits).first()
    assert (row.consumer_lag, row.total_messages) == (60, 160)


def test_rates_from_totals(spark):
    lag = spark.createDataFrame([(0, "t", 0, 160), (2000, "t", 0, 460), (4000, "t", 0, 400)],
                                "sample_ms bigint, topic string, consumer_lag bigint, "
                                "total_messages bigint")
    rates = [r.ingest_rate for r in telemetry.ingest_rate(lag).orderBy("sample_ms").collect()]
    assert rates == [None, 150.0, 0.0]


def test_processing_rate_resets_to_zero(spark):
    counters = spark.createDataFrame(
        [(0, "j", "a", 100), (0, "j", "b", 100), (1000, "j", "a", 300), (1000, "j", "b", 300),
         (2000, "j", "a", 0), (2000, "j", "b", 10)],
        "sample_ms bigint, job string, stage string, records_read bigint")
    rows = telemetry.processing_rate(counters).orderBy("sample_ms").collect()
    assert [r.records_processed for r in rows] == [200, 600, 10]
    assert [r.processing_rate for r in rows] == [None, 400.0, 0.0]


def test_latency_percentile_rank_rule(spark):
    req = spark.createDataFrame(
        [(i, "g", 0, 10 + i, 200, float(v)) for i, v in enumerate([10, 20, 30, 40])]
        + [(9, "idle", 0, None, None, None)],
        "request_id bigint, generator string, sent_ms bigint, completed_ms bigint, "
        "status_code int, latency_ms double")
    out = {r.generator: r for r in loadgen.latency_percentiles(req).collect()}
    assert (out["g"].p50, out["g"].p95, out["g"].p99) == (30.0, 40.0, 40.0)
    assert out["idle"].n == 0 and out["idle"].p50 == 0.0


def test_step_means_skip_zero_and_null(spark):
    rows = [(1, "ramp", 500.0, i, r, r, 5, lag)
            for i, (r, lag) in enumerate([(None, None), (0.0, 0), (100.0, 10), (200.0, 21)])]
    samples = spark.createDataFrame(
        rows, "run_id bigint, phase string, target_rps double, sample_ms bigint, "
              "ingest_rate double, processing_rate double, consumer_lag bigint, "
              "processing_lag_ms bigint")
    row = loadgen.load_step_summary(samples).first()
    assert row.ingest_rate_avg == 150.0 and row.processing_lag_ms_avg == 16


def test_burst_recovery(spark):
    ddl = ("run_id bigint, phase string, target_rps double, sample_ms bigint, ingest_rate double, "
           "processing_rate double, consumer_lag bigint, processing_lag_ms bigint")
    lags = [10, 500, 900, None, 200, 60]
    drained = spark.createDataFrame([(1, "burst", 1.0, i, None, None, v, None)
                                     for i, v in enumerate(lags)], ddl)
    row = loadgen.burst_recovery(drained).first()
    assert (row.lag_peak, row.lag_final, row.drained) == (900, 60, True)
    stuck = spark.createDataFrame([(1, "burst", 1.0, i, None, None, v, None)
                                   for i, v in enumerate(lags[:-1] + [61])], ddl)
    assert loadgen.burst_recovery(stuck).first().drained is False


def _tumbling(spark, percents):
    base = dt.datetime(2026, 3, 14, 23, 50, tzinfo=dt.timezone.utc)
    rows = []
    for i, p in enumerate(percents):
        start = base + dt.timedelta(minutes=i)
        rows.append((start, start + dt.timedelta(minutes=1), "payments", "tumbling_1m", 100,
                     int(p), 0, p / 100.0, 1.0, 1.0))
    return spark.createDataFrame(
        rows, "window_start timestamp, window_end timestamp, service_name string, "
              "window_type string, count bigint, error_count bigint, warn_count bigint, "
              "error_rate double, avg_latency_ms double, max_latency_ms double"), base


def test_split_ids(spark):
    decoded = spark.createDataFrame(
        [("t", 0, "a", True), ("t", 1, "a", True), ("t", 2, "b", True), ("t", 2, "b", True)],
        "topic string, partition int, correlation_id string, parse_ok boolean")
    rows = topic_health.split_correlation_ids(decoded).collect()
    assert [(r.correlation_id, r.partitions) for r in rows] == [("a", [0, 1])]


def test_verify_topic_counts(spark):
    decoded = spark.createDataFrame(
        [("t", 0, "a", "auth", True), ("t", 1, "a", "auth", True), ("t", 2, "b", "", True),
         ("t", 2, None, None, False), ("u", 0, "c", "trip", True)],
        "topic string, partition int, correlation_id string, service_name string, parse_ok boolean")
    rows = {r.topic: r for r in topic_health.verify_topic(decoded).collect()}
    t = rows["t"]
    assert (t.messages, t.decoded, t.undecodable, t.partitions, t.services, t.split_ids) == \
        (4, 3, 1, 3, 2, 1)
    assert rows["u"].split_ids == 0


def test_newest_per_group_is_exact(spark):
    import random
    rng = random.Random(7)
    rows = [(i, "g" if i % 3 else "h", rng.randrange(0, 50_000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "request_id bigint, generator string, completed_ms bigint")
    got = {(r.generator, r.request_id) for r in
           loadgen.newest_per_group(df, "generator", "completed_ms", "request_id", 250).collect()}
    want = set()
    for g in ("g", "h"):
        mine = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]), reverse=True)
        want |= {(g, r[0]) for r in mine[:250]}
    assert got == want


def test_trailing_throughput(spark):
    req = spark.createDataFrame(
        [(1, "g", 0, 1000, 200, 1.0), (2, "g", 500, 2500, 200, 1.0), (3, "g", 900, 3100, 200, 1.0),
         (4, "g", 2900, None, None, None), (5, "quiet", 5000, 6000, 200, 1.0)],
        "request_id bigint, generator string, sent_ms bigint, completed_ms bigint, "
        "status_code int, latency_ms double")
    out = {r.generator: r for r in loadgen.trailing_throughput(req, as_of=3000).collect()}
    g = out["g"]
    assert (g.achieved_rps, g.sent, g.completed, g.in_flight) == (1.0, 4, 2, 2)
    q = out["quiet"]
    assert (q.achieved_rps, q.sent, q.completed, q.in_flight) == (0.0, 0, 0, 0)


def test_health_snapshot_tolerates_missing_samples(spark):
    ends = spark.createDataFrame(
        [(1000, "logs.cell7", 0, 100), (3000, "logs.cell7", 0, 300), (1000, "logs.cell8", 0, 5)],
        "sample_ms bigint, topic string, partition int, end_offset bigint")
    commits = spark.createDataFrame([(3000, "logs.cell7", 0, 250)],
                                    "sample_ms bigint, topic string, partition int, committed bigint")
    counters = spark.createDataFrame([(1000, "log-job-7", "src", 10), (3000, "log-job-7", "src", 50)],
                                     "sample_ms bigint, job string, stage string, records_read bigint")
    latest = spark.createDataFrame([("trip", 0.0, 1.5), ("auth", 0.1, 2.0)],
                                   "service_name string, error_rate double, avg_latency_ms double")
    lag = spark.createDataFrame([(5, 40)], "event_time_ms bigint, processing_lag_ms bigint")
    out = {r.topic: r for r in telemetry.health_snapshot(ends, commits, counters, latest, lag,
                                                         as_of=3000).collect()}
    cell7 = out["logs.cell7"]
    assert (cell7.consumer_lag, cell7.total_messages, cell7.ingest_rate) == (50, 300, 100.0)
    assert (cell7.processing_rate, cell7.records_processed) == (20.0, 50)
    assert [s.service_name for s in cell7.per_service] == ["auth", "trip"]
    assert cell7.processing_lag_ms == 40
    cell8 = out["logs.cell8"]
    assert cell8.processing_rate is None and cell8.records_processed is None
    early = {r.topic: r for r in telemetry.health_snapshot(ends, commits, counters, latest, lag,
                                                           as_of=0).collect()}
    assert early["logs.cell7"].consumer_lag is None and early["logs.cell7"].ingest_rate is None
    silent = telemetry.health_snapshot(ends, commits, counters, latest.limit(0), lag.limit(0)).collect()
    assert {(r.per_service, r.processing_lag_ms) for r in silent} == {(None, None)}


def test_snapshot_without_some_tables(spark, data_root, scratch):
    import os

    from logweave import catalog

    tables = tables_of(data_root, "sf0.001")
    os.symlink(f"{tables}/end_offsets.parquet", f"{scratch}/end_offsets.parquet")
    rows = catalog.health_snapshot(spark, scratch).collect()
    assert len(rows) == len({r.topic for r in rows}) > 0
