"""Window metrics and event-time lateness on small made-up sequences, and against brute force."""

from __future__ import annotations

import datetime as dt

from logweave.operators import logs, metrics
from logweave.sources.tables import read_table
from tests.tables import tables_of

MINUTE0 = 1_784_010_780_000  # a whole minute


def _logs(spark, rows):
    """rows: (seconds past MINUTE0, level, latency) -> sampled-log-shaped rows, made up for the test."""
    data = []
    for i, (sec, level, lat) in enumerate(rows):
        ms = MINUTE0 + int(round(sec * 1000))
        data.append(("logs", 0, i, dt.datetime.fromtimestamp(i, dt.timezone.utc), ms, "auth",
                     "req-1", level, lat if lat is not None else 0.0, b""))
    return spark.createDataFrame(
        data, "topic string, partition int, offset bigint, arrival_ts timestamp, "
              "event_time_ms bigint, service_name string, correlation_id string, level string, "
              "latency_ms double, "
              "raw binary")


def test_tumbling_windows_half_open_with_latency_rules(spark):
    rows = [(1, "INFO", 10.0), (2, "ERROR", 30.0), (3, "WARN", 20.0), (4, "WARNING", None),
            (59.999, "INFO", 40.0), (60, "INFO", -5.0)]
    out = {r.window_start.timestamp(): r for r in metrics.tumbling_metrics(_logs(spark, rows))
           .collect()}
    first, second = out[MINUTE0 / 1000], out[MINUTE0 / 1000 + 60]
    assert (first["count"], first.error_count, first.warn_count) == (5, 1, 2)
    assert first.error_rate == 0.2 and first.avg_latency_ms == 20.0
    assert first.max_latency_ms == 40.0
    assert (second["count"], second.error_count, second.warn_count) == (1, 0, 0)
    assert second.avg_latency_ms == -5.0 and second.max_latency_ms == 0.0
    assert first.window_type == "tumbling_1m"


def test_sliding_windows_count_each_row_six_times(spark):
    rows = [(1, "INFO", 10.0), (2, "ERROR", 30.0), (3, "WARN", 20.0), (4, "WARNING", None),
            (59.999, "INFO", 40.0), (60, "INFO", -5.0)]
    out = metrics.sliding_metrics(_logs(spark, rows)).collect()
    assert len(out) == 12
    assert sum(r["count"] for r in out) == 36
    starts = sorted(r.window_start.timestamp() - MINUTE0 / 1000 for r in out)
    assert starts[0] == -50 and starts[-1] == 60


def test_merge_totals_equals_direct_totals(spark, data_root):
    sampled = logs.sampled_logs(read_table(spark, tables_of(data_root, "sf0.001"), "log_topic"))
    merged = metrics.finalize_metrics(metrics.merge_totals(metrics.slice_totals(sampled)))
    direct = metrics.tumbling_metrics(sampled)
    cols = ["service_name", "window_start", "count", "error_count", "warn_count"]
    assert sorted(merged.select(*cols).collect()) == sorted(direct.select(*cols).collect())
