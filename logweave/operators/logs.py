"""The log path of the stream job, as batch-or-stream DataFrame steps.

decode -> validate -> (dead letters | canonical rows) -> enrich -> sample.

Every step is a plain projection or filter, so Catalyst fuses them into one
whole-stage-codegen span after the decoder; the same functions serve the
batch jobs and each micro-batch of the streaming job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave import schemas
from logweave.functions import columns as C
from logweave.operators import codec

DEFAULT_KEEP = 0.1

# The wire fields that the validation rules read.
RULE_FIELDS = ("timestamp", "service_name", "level", "correlation_id")

LOG_ROW_COLUMNS = (
    "topic", "partition", "offset", "timestamp", "event_time_ms", "event_time", "service_name",
    "level", "correlation_id", "message", "status_code", "latency_ms", "region", "endpoint",
    "user_id", "host", "collector", "ingest_ts_ms", "extra")

ENRICHED_COLUMNS = (
    "topic", "partition", "offset", "timestamp", "event_time_ms", "event_time", "service_name",
    "level", "correlation_id", "message", "status_code", "status_class", "latency_ms", "region",
    "endpoint", "user_id", "host", "collector", "ingest_ts_ms", "processing_ts_ms", "extra")

SAMPLED_COLUMNS = ENRICHED_COLUMNS + ("doc_id",)

DEAD_LETTER_COLUMNS = ("topic", "partition", "offset", "reason", "raw_len", "detail", "service",
                       "cid", "event_time_ms", "raw")


def decode_topic(topic: DataFrame) -> DataFrame:
    """Decode the topic keeping the raw value (as `raw`) and broker time (as `arrival_ts`).

    The wire event has its own `timestamp` field, so the broker timestamp is
    renamed before decoding; both are carried past the decoder by a join-free
    pass-through inside the same Arrow batch.
    """
    carried = topic.select(
        "topic", "partition", "offset", "value", F.col("timestamp").alias("arrival_ts"))
    decoded = codec.decode_with(carried, carry=("value", "arrival_ts"))
    return decoded.withColumnRenamed("value", "raw")


def rejection_reason() -> Column:
    """First failed validation rule, or null for a valid record."""
    level = F.col("level")
    ts = F.col("timestamp")
    return (F.when(~F.col("parse_ok"), F.lit("protobuf_parse_error"))
            .when(C.is_blank("correlation_id"), F.lit("missing_correlation_id"))
            .when(C.is_blank("service_name"), F.lit("missing_service_name"))
            .when(~F.upper(level).isin(*C.VALID_LEVELS), F.concat(F.lit("invalid_level:"), level))
            .when(C.event_time_ms(ts).isNull(), F.concat(F.lit("bad_timestamp:"), ts)))


def validate(decoded: DataFrame) -> DataFrame:
    """Add `reason`, `valid` and `event_time_ms` (for valid rows) to decoded records."""
    return (decoded
            .withColumn("reason", rejection_reason())
            .withColumn("valid", F.col("reason").isNull())
            .withColumn("event_time_ms",
                        F.when(F.col("valid"), C.event_time_ms("timestamp"))))


def validate_logs(topic: DataFrame) -> DataFrame:
    """Per topic record: whether it is valid, the first failed rule, and its event time."""
    v = validate(codec.decode_log_events(topic, RULE_FIELDS))
    return v.select("topic", "partition", "offset", "valid", "reason", "event_time_ms")


def _detail() -> Column:
    record = F.to_json(F.struct(*[F.col(c) for c in schemas.WIRE_FIELDS]))
    text = F.when(~F.col("parse_ok"),
                  F.concat(F.lit("LogEvent does not parse: "),
                           F.octet_length("raw").cast("string"), F.lit(" bytes")))
    return C.clean_detail(F.coalesce(text, F.concat(F.col("reason"), F.lit(" in "), record)))


def dead_letters(validated: DataFrame) -> DataFrame:
    """Dead-letter rows for rejected records: reason, size, a cleaned detail and the raw bytes."""
    return (validated.filter(~F.col("valid"))
            .select("topic", "partition", "offset", "reason",
                    F.octet_length("raw").cast("int").alias("raw_len"),
                    _detail().alias("detail"),
                    F.lit(None).cast("string").alias("service"),
                    F.lit(None).cast("string").alias("cid"),
                    F.lit(None).cast("bigint").alias("event_time_ms"),
                    "raw"))


def to_log_rows(validated: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Canonical log rows from valid records: level upper-cased, event time added."""
    rows = (validated.filter(F.col("valid"))
            .withColumn("level", F.upper("level"))
            .withColumn("event_time", C.ms_to_ts("event_time_ms")))
    return rows.select(*LOG_ROW_COLUMNS, *carry)


def enrich_logs(rows: DataFrame, clock_ms: Column | int | None = None,
                carry: tuple[str, ...] = ()) -> DataFrame:
    """Add status class and processing time; an empty region becomes 'unknown'.

    clock_ms is the run's clock in epoch milliseconds (a Column or a number);
    by default the query's current time.
    """
    if clock_ms is None:
        clock = F.unix_millis(F.current_timestamp())
    elif isinstance(clock_ms, Column):
        clock = clock_ms
    else:
        clock = F.lit(int(clock_ms))
    out = (rows
           .withColumn("status_class", C.status_class("status_code"))
           .withColumn("region", F.when(F.col("region") == "", F.lit("unknown"))
                       .otherwise(F.col("region")))
           .withColumn("processing_ts_ms", clock.cast("bigint")))
    return out.select(*ENRICHED_COLUMNS, *carry)


def sample_debug(enriched: DataFrame, keep: float = DEFAULT_KEEP,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Keep all non-DEBUG rows and a stable `keep` fraction of DEBUG rows, keyed by document id.

    The decision hashes the document id, so retries and replays of the same
    log decide alike and identical logs share the decision.
    """
    with_id = enriched.withColumn("doc_id", C.doc_id())
    kept = with_id.filter((F.col("level") != "DEBUG") | C.keep_sample(F.col("doc_id"), keep))
    return kept.select(*SAMPLED_COLUMNS, *carry)


def sample_traces(enriched: DataFrame, keep: float = DEFAULT_KEEP) -> DataFrame:
    """Sample by whole request: all logs of failed requests, and of a stable `keep` share of the others.

    A request is a correlation id other than '-'; it failed if any of its logs
    has level ERROR, on whatever topic or service.  Logs outside a request are
    kept one by one as sample_debug keeps them.  kept_for says why a row is kept:
    error, sample or no_request.  The input is read twice, once for the failed ids.
    """
    request = F.col("correlation_id")
    failed = (enriched.filter((F.col("level") == "ERROR") & (request != "-"))
              .select("correlation_id").distinct().withColumn("_failed", F.lit(True)))
    alone = (F.col("level") != "DEBUG") | C.keep_sample(C.doc_id(), keep)
    why = (F.when(request == "-", F.when(alone, "no_request"))
           .when(F.col("_failed"), "error")
           .when(C.keep_sample(request, keep), "sample"))
    return (enriched.join(failed, "correlation_id", "left").withColumn("kept_for", why)
            .filter(F.col("kept_for").isNotNull()).select(*ENRICHED_COLUMNS, "kept_for"))


def sampled_logs(topic: DataFrame, keep: float = DEFAULT_KEEP,
                 clock_ms: Column | int | None = None,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """The whole write path up to sampling: what every store and metric sees."""
    validated = validate(decode_topic(topic))
    rows = to_log_rows(validated, carry=carry)
    return sample_debug(enrich_logs(rows, clock_ms, carry=carry), keep, carry=carry)
