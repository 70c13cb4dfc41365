"""Declared schemas (as DDL) of every table the jobs read or write.  Nothing is inferred."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql.types import StructType

LOG_TOPIC = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")

LOG_LINES = ("path string, line_no bigint, host string, read_ts timestamp, line string")

INGEST_BATCHES = ("batch_id bigint, received_ts timestamp, collector_host string, body string")

ARCHIVE = ("timestamp string, event_time_ms bigint, service_name string, level string, "
    "correlation_id string, message string, status_code int, status_class string, "
    "latency_ms double, region string, endpoint string, user_id string, host string, "
    "processing_ts_ms bigint, extra_json string, hour string")

METRIC_COLUMNS = ("window_start timestamp, window_end timestamp, service_name string, "
                  "window_type string, count bigint, error_count bigint, warn_count bigint, "
                  "error_rate double, avg_latency_ms double, max_latency_ms double")
METRICS = METRIC_COLUMNS
METRIC_EMISSIONS = METRIC_COLUMNS + ", emitted_at timestamp"

END_OFFSETS = ("sample_ms bigint, topic string, partition int, end_offset bigint")
GROUP_COMMITS = ("sample_ms bigint, topic string, partition int, committed bigint")
STAGE_COUNTERS = ("sample_ms bigint, job string, stage string, records_read bigint")
LOAD_REQUESTS = ("request_id bigint, generator string, sent_ms bigint, completed_ms bigint, "
    "status_code int, latency_ms double")
BENCH_SAMPLES = ("run_id bigint, phase string, target_rps double, sample_ms bigint, ingest_rate double, "
    "processing_rate double, consumer_lag bigint, processing_lag_ms bigint")

# The decoded wire event, fields 1-14 of LogEvent in tag order.
WIRE_EVENT_DDL = ("timestamp string, service_name string, level string, correlation_id string, "
                  "message string, status_code int, latency_ms double, region string, "
                  "endpoint string, user_id string, host string, collector string, "
                  "ingest_ts_ms bigint, extra map<string,string>")
WIRE_FIELDS = ("timestamp", "service_name", "level", "correlation_id", "message",
               "status_code", "latency_ms", "region", "endpoint", "user_id", "host",
               "collector", "ingest_ts_ms", "extra")

DECODED = ("topic string, partition int, offset bigint, parse_ok boolean, " + WIRE_EVENT_DDL)

DEAD_LETTER = ("topic string, partition int, offset bigint, reason string, raw_len int, detail string, "
    "service string, cid string, event_time_ms bigint, raw binary")

TABLES = {
    "log_topic": LOG_TOPIC,
    "log_lines": LOG_LINES,
    "ingest_batches": INGEST_BATCHES,
    "archive_logs": ARCHIVE,
    "metric_emissions": METRIC_EMISSIONS,
    "end_offsets": END_OFFSETS,
    "group_commits": GROUP_COMMITS,
    "stage_counters": STAGE_COUNTERS,
    "load_requests": LOAD_REQUESTS,
    "bench_samples": BENCH_SAMPLES,
}


@lru_cache(maxsize=None)
def struct(ddl: str) -> StructType:
    """The StructType of a DDL string (needs an active session)."""
    return StructType.fromDDL(ddl)


def names(ddl: str) -> tuple[str, ...]:
    return tuple(f.name for f in struct(ddl).fields)
