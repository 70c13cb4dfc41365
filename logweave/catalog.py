"""Every job of the library, run over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``<name>.parquet`` for log_topic, log_lines, ingest_batches, archive_logs,
metric_emissions, end_offsets, group_commits, stage_counters, load_requests,
bench_samples) and returns a DataFrame.  Jobs that write (streams, stores,
the topic) write under a fresh folder inside the session's checkpoint folder
and return what they wrote, read back.

Where a job needs a parameter the caller did not give (a request to trace, a
moment to snapshot), it is taken from the data: one small aggregate, never a
scan on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import (alerts, archive_reports, codec, ingest, lateness, loadgen, logs,
                                logstore, metrics, metrics_store, telemetry, topic_health, traces, triage)
from logweave.plans import jobs, repair, request_index
from logweave.session import materialize, run_folder
from logweave.sources.tables import read_archive as _read_archive
from logweave.sources.tables import read_metrics as _read_metrics
from logweave.sources.tables import read_table, read_table_or_empty, table_path
from logweave.streaming import alert_stream, collector, log_job, native


def _topic(spark, d):
    return read_table(spark, d, "log_topic")


def _validated(spark, d):
    return logs.validate(logs.decode_topic(_topic(spark, d)))


def _sampled(spark, d, carry=()):
    return logs.sampled_logs(_topic(spark, d), carry=carry)


def _judged(spark, d):
    # The watermark reads the sampled rows twice (bucket maxima, then rows), so
    # they are checkpointed once rather than decoded twice.
    return lateness.with_max_seen_before(materialize(_sampled(spark, d, carry=("arrival_ts", "raw"))))


def _archive(spark, d):
    return read_table(spark, d, "archive_logs")


def _store(spark, d):
    return logstore.log_store(_archive(spark, d))


def _metrics_table(spark, d):
    return metrics_store.upsert_metrics(read_table(spark, d, "metric_emissions"))


def _busiest_request(spark, d) -> str:
    """The correlation id with the most archived lines (other than '-'), ties to the smallest id."""
    row = (_archive(spark, d).filter(F.col("correlation_id") != "-")
           .groupBy("correlation_id").count()
           .orderBy(F.col("count").desc(), F.col("correlation_id")).first())
    return row[0] if row else "-"


# -- the wire topic and the log path -----------------------------------------

def read_log_topic(spark: SparkSession, d: str) -> DataFrame:
    """Stream the topic from its earliest offsets into a batch-keyed copy; every record once."""
    return native.read_log_topic(spark, table_path(d, "log_topic"), run_folder(spark, "topic-copy"))


def decode_log_events(spark, d):
    """Decode every topic record into the 14 LogEvent fields; corrupt values give parse_ok false."""
    return codec.decode_log_events(_topic(spark, d))


def validate_logs(spark, d):
    """Validity, first failed rule and event time of every topic record."""
    return logs.validate_logs(_topic(spark, d))


def dead_letters(spark, d):
    """Dead-letter rows (reason, size, cleaned detail, raw bytes) for rejected topic records."""
    return logs.dead_letters(_validated(spark, d))


def to_log_rows(spark, d):
    """Canonical log rows of the valid topic records: upper-cased level, event time."""
    return logs.to_log_rows(_validated(spark, d))


def enrich_logs(spark, d):
    """Canonical log rows with status class, processing time and default region."""
    return logs.enrich_logs(logs.to_log_rows(_validated(spark, d)))


def sample_debug(spark, d):
    """Logs after DEBUG sampling (all others kept), with their document id."""
    return _sampled(spark, d)


def sample_traces(spark, d):
    """Logs sampled by whole request: every failed request, and a stable tenth of the others."""
    return logs.sample_traces(materialize(enrich_logs(spark, d)))


def encode_log_events(spark, d):
    """Re-encode every decodable record as LogEvent bytes keyed by correlation id."""
    return codec.encode_log_events(codec.decode_log_events(_topic(spark, d)).filter("parse_ok"))


# -- window metrics -----------------------------------------------------------

def service_totals(spark, d):
    """Per-service counts, errors, warnings, latency sum and maximum over sampled logs."""
    return metrics.service_totals(_sampled(spark, d))


def merge_totals(spark, d):
    """Per-service minute totals merged from 10-second slice totals."""
    return metrics.merge_totals(metrics.slice_totals(_sampled(spark, d)))


def finalize_metrics(spark, d):
    """Tumbling metric rows built from merged minute totals."""
    return metrics.finalize_metrics(metrics.merge_totals(metrics.slice_totals(_sampled(spark, d))))


def tumbling_metrics(spark, d):
    """Error rate and latency per service and minute (lateness ignored)."""
    return metrics.tumbling_metrics(_sampled(spark, d))


def sliding_metrics(spark, d):
    """Error rate and latency per service over 1-minute windows every 10 seconds."""
    return metrics.sliding_metrics(_sampled(spark, d))


def all_service_metrics(spark, d):
    """Tumbling and sliding metric rows in one table."""
    # The slice totals are small; keeping them runs the decoder once for both window types.
    return metrics.all_service_metrics(materialize(metrics.slice_totals(_sampled(spark, d))))


# -- lateness -----------------------------------------------------------------

def track_watermark(spark, d):
    """Greatest earlier event time and watermark for every sampled log, in arrival order."""
    return lateness.track_watermark(materialize(_sampled(spark, d, carry=("arrival_ts",)).select(*lateness.ARRIVAL_ORDER[1:], "arrival_ts", "event_time_ms")))


def late_events(spark, d):
    """Sampled logs too late for their tumbling window, as late-event dead letters."""
    return lateness.late_events(_judged(spark, d))


def metrics_with_lateness(spark, d):
    """Final tumbling metrics with 30 seconds of allowed lateness, and corrections."""
    return lateness.metrics_with_lateness(_judged(spark, d))


def sliding_metrics_with_lateness(spark, d):
    """Final sliding metrics, each window closing 5 seconds after its end."""
    return lateness.sliding_metrics_with_lateness(_judged(spark, d))


def arrival_delay_profile(spark, d):
    """Per topic: arrival delay quantiles and the share of logs beyond the lateness settings."""
    return lateness.arrival_delay_profile(_sampled(spark, d, carry=("arrival_ts",)))


def _dead_and_judged(spark, d):
    """All dead letters, and the sampled logs with their lateness input, from one decoding."""
    carry = ("arrival_ts", "raw")
    validated = materialize(_validated(spark, d))
    judged = lateness.with_max_seen_before(logs.sample_debug(
        logs.enrich_logs(logs.to_log_rows(validated, carry=carry), carry=carry), carry=carry))
    dead = logs.dead_letters(validated).unionByName(lateness.late_events(judged), allowMissingColumns=True)
    return dead.select(*logs.DEAD_LETTER_COLUMNS), judged


def all_dead_letters(spark, d):
    """Rejected and late records in one dead-letter table."""
    return _dead_and_judged(spark, d)[0]


def replay_dead_letters(spark, d):
    """Reprocess all dead letters with CRITICAL and FATAL taken for ERROR; return each one's outcome."""
    dead, judged = _dead_and_judged(spark, d)
    return repair.replay_dead_letters(materialize(dead), judged, run_folder(spark, "replay"))


def count_logs(spark, d):
    """Documents in the log store after repeated ids overwrite each other."""
    return logstore.count_logs(_sampled(spark, d))


def upsert_log_store(spark, d):
    """The log store after indexing every sampled log, written by event day and read back."""
    docs = logstore.upsert_log_store(logstore.to_search_docs(_sampled(spark, d, carry=("arrival_ts",)), spark))
    folder = run_folder(spark, "log-store")
    docs.write.partitionBy("day").parquet(folder)
    # With its schema declared, a store without any document reads as an empty table.
    return spark.read.schema(docs.schema).parquet(folder)


def to_archive_rows(spark, d):
    """Archive rows (15 columns and the hour folder) of the sampled logs."""
    return archive_reports.to_archive_rows(_sampled(spark, d), spark)


# -- the stream job -----------------------------------------------------------

def _job(spark, name, **flags) -> log_job.LogJobConfig:
    return log_job.LogJobConfig(root=run_folder(spark, name), **flags)


def run_log_job(spark, d):
    """Run the stream job over the topic; return the metrics table it maintains."""
    cfg = _job(spark, "log-job")
    log_job.run_log_job(spark, table_path(d, "log_topic"), cfg)
    return log_job.metrics_table(spark, cfg)


def resume_log_job(spark, d):
    """Run the stream job, stop it inside a batch, resume from the checkpoint; return its metrics."""
    cfg = _job(spark, "log-job-resumed")
    log_job.run_with_restarts(spark, table_path(d, "log_topic"), cfg, stop_in_batches=(0,))
    return log_job.metrics_table(spark, cfg)


def write_archive(spark, d):
    """Run the stream job with only the archive on; return the archive it wrote."""
    cfg = _job(spark, "archive-job", search=False, metrics=False)
    log_job.run_log_job(spark, table_path(d, "log_topic"), cfg)
    return log_job.archive_table(spark, cfg)


def write_dead_letters(spark, d):
    """Run the stream job with only dead letters; return the dead-letter table."""
    cfg = _job(spark, "dead-letter-job", search=False, archive=False, metrics=False)
    log_job.run_log_job(spark, table_path(d, "log_topic"), cfg)
    return log_job.dead_letter_table(spark, cfg)


def stream_metrics_native(spark, d):
    """Tumbling metrics with Spark's own watermark in update mode, and rows it dropped."""
    return native.stream_metrics_native(spark, table_path(d, "log_topic"),
                                        run_folder(spark, "native-metrics"))


# -- the archive and the log store --------------------------------------------

def read_archive(spark, d):
    """Every archived row with its declared schema."""
    return _read_archive(spark, d)


def archive_error_rate(spark, d):
    """Error share per service over the whole archive, highest first."""
    return archive_reports.archive_error_rate(_archive(spark, d))


def region_error_rates(spark, d):
    """Error share per region and service over the archive."""
    return archive_reports.region_error_rates(_archive(spark, d))


def hourly_service_report(spark, d):
    """Per service and hour: volume, error and warning shares, mean and p95 latency."""
    return archive_reports.hourly_service_report(_archive(spark, d))


def approx_latency_quantiles(spark, d):
    """Approximate p50, p95 and p99 latency per service and minute."""
    return archive_reports.approx_latency_quantiles(_archive(spark, d))


def error_patterns(spark, d):
    """ERROR messages that differ only in their numbers, per service."""
    return triage.error_patterns(_archive(spark, d))


def failure_factors(spark, d):
    """Regions, hosts, endpoints and context values that failing requests have in common."""
    return triage.failure_factors(_archive(spark, d))


def compact_archive(spark, d):
    """Rewrite the archive with few large files per hour folder and read it back."""
    return repair.compact_archive(spark, table_path(d, "archive_logs"), run_folder(spark, "compacted-archive"))


def to_ndjson_logs(spark, d):
    """Archived logs exported as JSON lines in the services' own format."""
    return archive_reports.to_ndjson_logs(_archive(spark, d), spark)


def filter_logs(spark, d):
    """Log-store documents of payments errors with a 5xx status (a keyword filter)."""
    return logstore.filter_archive(_archive(spark, d),
                                   equal={"service_name": ["payments"], "level": ["ERROR"]},
                                   status_code=(500, 599))


def search_messages(spark, d):
    """Log-store documents whose message has the word 'timeout' or 'declined'."""
    return logstore.search_archive(_archive(spark, d), words=["timeout", "declined"], mode="any")


def trace_request(spark, d):
    """The first 200 documents of the busiest request, in event-time order."""
    return logstore.trace_request(_archive(spark, d), _busiest_request(spark, d))


def trace_archive(spark, d):
    """Every archived line of the busiest request, in event-time order."""
    return logstore.trace_archive(_archive(spark, d), _busiest_request(spark, d))


def index_requests(spark, d):
    """Index which hour folders of the archive hold each request's logs, and return the index."""
    return request_index.index_requests(_archive(spark, d), run_folder(spark, "request-index"))


def tail_logs(spark, d):
    """The 30 newest documents of the log store."""
    return logstore.tail_archive(_archive(spark, d))


def trace_summary(spark, d):
    """Per request: span count, services and ordered events of its first 200 documents."""
    return logstore.trace_summary(_store(spark, d))


def processing_lag(spark, d):
    """Processing delay of the single newest archived log."""
    return logstore.processing_lag(_archive(spark, d))


def error_traces(spark, d):
    """Requests with an error: the first failing service, counts and services involved."""
    return traces.error_traces(_store(spark, d))


def request_durations(spark, d):
    """Per request: first and last event time, duration, documents and services."""
    return traces.request_durations(_store(spark, d))


def service_call_edges(spark, d):
    """How often each service hands a request to another."""
    return traces.service_call_edges(_store(spark, d))


def slow_requests(spark, d):
    """The 100 slowest requests by the gateway's closing latency."""
    return traces.slow_requests(_store(spark, d))


def latency_breakdown(spark, d):
    """Each downstream service's share of request latency, for the slowest requests and the rest."""
    return traces.latency_breakdown(_store(spark, d))


def unusual_requests(spark, d):
    """Every request scored by how rarely its sequence of log messages occurs."""
    return traces.unusual_requests(_store(spark, d))


# -- the metrics table, dashboards and alerts ---------------------------------

def read_metrics(spark, d):
    """Every stored metric emission with its declared schema."""
    return _read_metrics(spark, d)


def upsert_metrics(spark, d):
    """Write the metrics table, the newest emission per service, window type and start, and read it back."""
    table = _metrics_table(spark, d)
    folder = run_folder(spark, "metrics-table")
    table.write.parquet(folder)
    return spark.read.schema(table.schema).parquet(folder)


def backfill_metrics(spark, d):
    """The metrics table with every window the archive covers rebuilt from it."""
    return repair.backfill_metrics(_archive(spark, d), read_table(spark, d, "metric_emissions"), run_folder(spark, "backfilled-metrics"))


def reconcile_metrics(spark, d):
    """Stored one-minute metrics compared with the archive: missing, extra, matching and differing windows."""
    return repair.reconcile_metrics(_archive(spark, d), read_table(spark, d, "metric_emissions"))


def latest_service_metrics(spark, d):
    """Newest sliding error rate and mean latency per service."""
    return metrics_store.latest_service_metrics(_metrics_table(spark, d))


def error_rate_series(spark, d):
    """Dashboard series of tumbling error percentage per service."""
    return metrics_store.error_rate_series(_metrics_table(spark, d))


def latency_series(spark, d):
    """Dashboard series of tumbling mean latency per service."""
    return metrics_store.latency_series(_metrics_table(spark, d))


def request_count_series(spark, d):
    """Dashboard series of tumbling log-line counts per service."""
    return metrics_store.request_count_series(_metrics_table(spark, d))


def moving_error_rate_series(spark, d):
    """Dashboard series of sliding error percentage per service."""
    return metrics_store.moving_error_rate_series(_metrics_table(spark, d))


def dashboard_panels(spark, d):
    """All four dashboard panels as one long table."""
    return metrics_store.dashboard_panels(_metrics_table(spark, d))


def error_rate_breaches(spark, d):
    """Per service and evaluation minute: the visible error percentage and breach flag."""
    return alerts.error_rate_breaches(_metrics_table(spark, d))


def alert_states(spark, d):
    """Alert state per service and minute (Normal, Pending, Alerting, NoData)."""
    return alerts.alert_states(alerts.error_rate_breaches(_metrics_table(spark, d)))


def watch_alerts(spark, d):
    """Every change of a service's alert state, judged each minute by the metrics known by then."""
    return alert_stream.watch_alerts(spark, table_path(d, "metric_emissions"), run_folder(spark, "alert-changes"))


def alert_evaluation(spark, d):
    """The minutes where each service's alert fires or resolves."""
    return jobs.alert_evaluation(read_table(spark, d, "metric_emissions"))


def incident_windows(spark, d):
    """Runs of breaching minutes per service, their peak and whether they fired."""
    return alerts.incident_windows(alerts.alert_states(
        alerts.error_rate_breaches(_metrics_table(spark, d))))


# -- the topic and pipeline health --------------------------------------------

def count_by_partition(spark, d):
    """Records per topic partition, all and decodable."""
    return topic_health.count_by_partition(codec.decode_log_events(_topic(spark, d), ()))


def count_by_service(spark, d):
    """Decoded records per service name."""
    return topic_health.count_by_service(codec.decode_log_events(_topic(spark, d), ("service_name",)))


def split_correlation_ids(spark, d):
    """Correlation ids found in more than one partition of a topic."""
    return topic_health.split_correlation_ids(codec.decode_log_events(_topic(spark, d), ("correlation_id",)))


def verify_topic(spark, d):
    """Per topic: records, decoded, undecodable, partitions, services and split ids."""
    return topic_health.verify_topic(materialize(codec.decode_log_events(_topic(spark, d), ("service_name", "correlation_id"))))


def duplicate_deliveries(spark, d):
    """Per topic: repeated (partition, key, value) payloads left by producer retries."""
    return topic_health.duplicate_deliveries(_topic(spark, d))


def reject_reason_counts(spark, d):
    """Rejected records and bytes per topic and rejection kind."""
    return topic_health.reject_reason_counts(_validated(spark, d))


def unmasked_user_ids(spark, d):
    """Per topic and host: valid records whose user id still carries digits."""
    return topic_health.unmasked_user_ids(logs.to_log_rows(_validated(spark, d)))


def consumer_lag(spark, d):
    """Unconsumed messages and total end offset per poll and topic."""
    return telemetry.consumer_lag(read_table(spark, d, "end_offsets"),
                                  read_table(spark, d, "group_commits"))


def ingest_rate(spark, d):
    """Messages per second arriving on each topic."""
    return telemetry.ingest_rate(consumer_lag(spark, d))


def processing_rate(spark, d):
    """Records per second read by each stream job over its stages."""
    return telemetry.processing_rate(read_table(spark, d, "stage_counters"))


def health_snapshot(spark, d, as_of: int | None = None):
    """One operator snapshot per topic at the latest poll."""
    def present(name: str) -> DataFrame:
        return read_table_or_empty(spark, d, name)

    ends = present("end_offsets")
    if as_of is None:
        as_of = ends.agg(F.max("sample_ms")).first()[0] or 0
    return telemetry.health_snapshot(
        ends, present("group_commits"), present("stage_counters"),
        metrics_store.latest_service_metrics(metrics_store.upsert_metrics(present("metric_emissions"))),
        logstore.processing_lag(present("archive_logs")), as_of)


# -- load generators and benchmarks -------------------------------------------

def latency_percentiles(spark, d):
    """p50, p95 and p99 of each load generator's 5,000 newest latencies."""
    return loadgen.latency_percentiles(read_table(spark, d, "load_requests"))


def status_buckets(spark, d):
    """Completed requests per load generator and status class."""
    return loadgen.status_buckets(read_table(spark, d, "load_requests"))


def trailing_throughput(spark, d, as_of: int | None = None):
    """Per load generator at the last completion: trailing rate, sent, completed, in flight."""
    requests = read_table(spark, d, "load_requests")
    if as_of is None:
        as_of = requests.agg(F.max("completed_ms")).first()[0] or 0
    return loadgen.trailing_throughput(requests, int(as_of))


def load_step_summary(spark, d):
    """Per benchmark run and ramp step: mean rates, peak lag, mean processing lag."""
    return loadgen.load_step_summary(read_table(spark, d, "bench_samples"))


def burst_recovery(spark, d):
    """Per benchmark run: peak and final lag of the burst and whether it drained."""
    return loadgen.burst_recovery(read_table(spark, d, "bench_samples"))


def benchmark_report(spark, d):
    """One record per benchmark run (steps and burst result), written as a table."""
    return jobs.benchmark_report(spark, read_table(spark, d, "bench_samples"),
                                 run_folder(spark, "benchmark-report"))


# -- collector and shipper ----------------------------------------------------

def _lines(spark, d):
    return read_table(spark, d, "log_lines")


def read_ndjson_logs(spark, d):
    """Service log lines within the length cap, with their parsed JSON objects."""
    return ingest.read_ndjson_logs(_lines(spark, d))


def add_collector_metadata(spark, d):
    """Collected records with the collector's host and name attached."""
    return ingest.add_collector_metadata(ingest.read_ndjson_logs(_lines(spark, d), carry=("host",)))


def mask_user_id(spark, d):
    """Raw and digit-masked user id of every JSON log line that has one."""
    return ingest.mask_user_id(_lines(spark, d))


def collect_log_files(spark, d):
    """Collector output: each line once, stamped and with user ids masked."""
    return ingest.collect_log_files(_lines(spark, d))


def approx_distinct_users(spark, d):
    """Approximate distinct raw user ids per service and hour."""
    return ingest.approx_distinct_users(_lines(spark, d))


def _batches(spark, d):
    return read_table(spark, d, "ingest_batches")


def read_json_batches(spark, d):
    """One row per record of every shipper batch body."""
    return ingest.read_json_batches(_batches(spark, d))


def normalize_records(spark, d):
    """Shipper records promoted to typed wire fields with defaults and coercions."""
    return ingest.normalize_records(ingest.batch_records(_batches(spark, d)))


def collect_extra(spark, d):
    """The extra string map of every shipper record."""
    return ingest.collect_extra(ingest.batch_records(_batches(spark, d)))


def shipper_rejects(spark, d):
    """Shipper records with a status outside 32 bits, kept with reason 'ingest_error'."""
    return ingest.shipper_rejects(_batches(spark, d))


def ingest_counts(spark, d):
    """Accepted and failed records per shipper batch, with running totals."""
    return jobs.ingest_counts(_batches(spark, d))


def ship_log_batches(spark, d):
    """Shipper output, written as a topic-shaped table next to the counts of accepted and failed records."""
    return jobs.produce_log_batches(_batches(spark, d), run_folder(spark, "shipped-batches")).select(
        "key", "value", "partition", "batch_id", "position")


def write_log_topic(spark, d):
    """Shipper output written as a topic-shaped table and read back."""
    return jobs.write_log_topic(_batches(spark, d), run_folder(spark, "shipped-topic"))


def collect_log_files_stream(spark, d):
    """The collector as a stream over the stored log lines: each line shipped once, across restarts."""
    return collector.collect_lines_stream(spark, table_path(d, "log_lines"), run_folder(spark, "collector"))
