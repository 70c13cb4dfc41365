"""Jobs that check, mend or tidy the stores: metric audit and backfill, archive compaction, dead-letter replay.

Each writes its result to a new folder and never touches what it read, so a
run that is cut short leaves the old table whole and can simply be started
again; the caller switches to the new folder once the job has returned.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave import schemas
from logweave.operators import archive_reports, codec, logs, logstore, metrics, metrics_store
from logweave.operators.lateness import counted_tumbling_totals
from logweave.session import materialize
from logweave.sinks.stores import lookup_by
from logweave.sources.tables import stored_bytes

KEY = ["service_name", "window_type", "window_start"]
FILE_BYTES = 512 << 20
# The fix that a replay applies by default: upper-case levels and what they are taken for.
LEVEL_ALIASES = {"CRITICAL": "ERROR", "FATAL": "ERROR"}


def backfill_metrics(archive: DataFrame, emissions: DataFrame, path: str, start=None, end=None) -> DataFrame:
    """The metrics table with the windows of [start, end] rebuilt from the archive, written to path.

    Rebuilt rows replace stored ones of the same key or are added; all other
    stored rows stay.  source tells 'archive' rows from 'stored' ones.
    """
    inside = F.lit(True)
    if start is not None:
        inside = inside & (F.col("window_start") >= F.lit(start))
    if end is not None:
        inside = inside & (F.col("window_end") <= F.lit(end))
    # The archive is scanned once, for its slice totals.
    rebuilt = metrics.all_service_metrics(materialize(metrics.slice_totals(archive))).filter(inside)
    stored = metrics_store.upsert_metrics(emissions).select(*metrics.METRIC_COLUMNS)
    table = (rebuilt.withColumn("source", F.lit("archive"))
             .unionByName(stored.join(rebuilt.select(*KEY), KEY, "left_anti").withColumn("source", F.lit("stored"))))
    table.write.parquet(path)
    return archive.sparkSession.read.schema(table.schema).parquet(path)


def reconcile_metrics(archive: DataFrame, emissions: DataFrame) -> DataFrame:
    """Stored one-minute metrics against those the archive gives, per service and window found in either.

    status is missing without a stored row, extra without archived logs, match
    if counts, errors and warnings agree, else differs.  Logs too late for their
    window are in the archive only and show as differences.
    """
    key = ["service_name", "window_start"]
    numbers = {"count": "count", "error_count": "errors", "warn_count": "warnings"}

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(*key, F.lit(True).alias(f"_{name}"), *[F.col(c).alias(f"{name}_{n}") for c, n in numbers.items()])

    stored = metrics_store.upsert_metrics(emissions.filter(F.col("window_type") == metrics.TUMBLING))
    both = side(stored, "stored").join(side(metrics.tumbling_metrics(archive), "archive"), key, "full")
    agree = reduce(and_, [F.col(f"stored_{n}").eqNullSafe(F.col(f"archive_{n}")) for n in numbers.values()])
    status = (F.when(F.col("_stored").isNull(), "missing").when(F.col("_archive").isNull(), "extra")
              .when(agree, "match").otherwise("differs"))
    return both.select(*key, status.alias("status"), *[f"{s}_{n}" for n in numbers.values() for s in ("stored", "archive")])


def compact_archive(spark: SparkSession, archive_path: str, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Copy the archive to path with one file per hour folder, or one per file_bytes of a larger hour.

    An hour's size is its share of the archive's rows times the archive's size
    on storage.  Every row keeps its values and its hour.  Files are sorted by
    correlation id, so that a lookup skips most row groups.
    """
    archive = spark.read.schema(schemas.TABLES["archive_logs"]).parquet(archive_path)
    files = F.greatest(F.floor(F.col("_rows") * F.lit(stored_bytes(spark, archive_path) / max(archive.count(), 1) / file_bytes)), F.lit(1))
    hours = materialize(archive.groupBy("hour").agg(F.count(F.lit(1)).alias("_rows")).select("hour", files.alias("_files")))
    # A fixed number of tasks, one for each file, keeps adaptive execution from merging them.
    tasks = hours.agg(F.sum("_files")).first()[0] or 1
    # The slice depends on the row alone, so a task that runs again writes the same rows.
    part = F.pmod(F.xxhash64("event_time_ms", "processing_ts_ms", "correlation_id", "message"), F.col("_files"))
    (archive.join(hours, "hour").withColumn("_part", part)
     .repartition(tasks, "hour", "_part").sortWithinPartitions("hour", "correlation_id").select(*archive.columns)
     .write.partitionBy("hour").options(**lookup_by("correlation_id")).parquet(path))
    return spark.read.schema(archive.schema).parquet(path)


def replay_dead_letters(dead: DataFrame, judged: DataFrame, path: str, level_aliases: dict[str, str] | None = None,
                        clock_ms: int | None = None) -> DataFrame:
    """Run dead letters through the rules again after a fix; one row per dead letter with its outcome.

    Under path it writes what the stores are to take over: archive and
    log_store hold the rejects that now pass, metrics the corrected tumbling
    rows of every minute concerned, and dead_letters those that still fail.
    judged holds the sampled logs that the metrics counted so far, with their
    lateness input.  A second run over the same input writes the same rows.
    """
    spark = dead.sparkSession
    aliases = LEVEL_ALIASES if level_aliases is None else level_aliases
    again = codec.decode_with(dead.select("topic", "partition", "offset", F.col("raw").alias("value"), F.col("reason").alias("first_reason")),
                              carry=("value", "first_reason")).withColumnRenamed("value", "raw")
    # Each level is looked up once, as it was: a replacement is never replaced again.
    level = F.coalesce(*[F.when(F.upper("level") == wrong, F.lit(right)) for wrong, right in aliases.items()], F.col("level"))
    checked = materialize(logs.validate(again.withColumn("level", level)))
    carry = ("first_reason",)
    passed = logs.sample_debug(logs.enrich_logs(logs.to_log_rows(checked, carry), clock_ms, carry), carry=carry)
    rejects = passed.filter(F.col("first_reason") != "late_event")
    archive_reports.to_archive_rows(rejects, spark).write.partitionBy("hour").parquet(path + "/archive")
    logstore.upsert_log_store(logstore.to_search_docs(rejects, spark)).write.partitionBy("day").parquet(path + "/log_store")
    more = metrics.tumbling_totals(passed)
    minutes = ["service_name", "window_start"]
    before = counted_tumbling_totals(judged).select(*more.columns).join(more.select(*minutes), minutes, "left_semi")
    corrected = before.unionByName(more).groupBy(*minutes).agg(*metrics.merge_aggs())
    metrics.finalize_metrics(corrected).write.parquet(path + "/metrics")
    still = checked.filter(~F.col("valid")).select("topic", "partition", "offset", "reason").distinct()
    dead.drop("reason").join(still, ["topic", "partition", "offset"]).select(*dead.columns).write.parquet(path + "/dead_letters")
    valid = F.col("valid")
    return checked.select(
        "topic", "partition", "offset", F.col("first_reason").alias("reason"),
        F.when(valid, "replayed").otherwise("rejected").alias("status"), F.col("reason").alias("still_failing"),
        F.when(valid, F.col("service_name")).alias("service_name"), F.when(valid, F.upper("level")).alias("level"),
        F.when(valid, F.col("correlation_id")).alias("correlation_id"), "event_time_ms")
