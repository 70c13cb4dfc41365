"""Questions asked of the archive while an incident is being looked into."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.operators.ingest import json_object


def message_pattern() -> Column:
    """A message's first line with every run of digits as '#'."""
    first_line = F.substring_index(F.coalesce("message", F.lit("")), "\n", 1)
    return F.regexp_replace(first_line, "[0-9]+", "#")


def error_patterns(archive: DataFrame) -> DataFrame:
    """ERROR messages that differ only in their numbers, per service: volume, requests hit, first and last time.

    Patterns are those of message_pattern.
    """
    return (archive.filter(F.col("level") == "ERROR")
            .withColumn("pattern", message_pattern())
            .groupBy("service_name", "pattern")
            .agg(F.count(F.lit(1)).alias("logs"),
                 F.count_distinct(F.when(F.col("correlation_id") != "-", F.col("correlation_id"))).alias("requests"),
                 F.min("event_time_ms").alias("first_seen_ms"), F.max("event_time_ms").alias("last_seen_ms")))


def failure_factors(archive: DataFrame, from_ms: int | None = None, to_ms: int | None = None,
                    min_requests: int = 20) -> DataFrame:
    """What failing requests have in common: failure share with a field value against that without it.

    Logs count from from_ms up to, but without, to_ms.  Fields are region, host,
    endpoint and every entry of the extra map; null and '' are no value.  A
    request failed if any service logged an ERROR for it.  Each step first
    reduces rows to distinct requests, so repeats change nothing and a busy
    service or value is combined before it is shuffled.
    """
    rows = archive.filter(F.col("correlation_id") != "-")
    if from_ms is not None:
        rows = rows.filter(F.col("event_time_ms") >= from_ms)
    if to_ms is not None:
        rows = rows.filter(F.col("event_time_ms") < to_ms)
    failed = rows.groupBy("correlation_id").agg(F.max((F.col("level") == "ERROR").cast("int")).alias("failed"))
    extra = F.coalesce(F.map_entries(json_object(F.col("extra_json"))),
                       F.array().cast("array<struct<key:string,value:string>>"))
    fields = F.concat(
        F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).alias("value")) for c in ("region", "host", "endpoint")]),
        F.transform(extra, lambda e: F.struct(F.concat(F.lit("extra."), e["key"]).alias("key"), e["value"].alias("value"))))
    carried = (rows.select("correlation_id", "service_name", F.explode(fields).alias("f"))
               .select("correlation_id", "service_name", F.col("f.key").alias("field"), F.col("f.value").alias("value"))
               .filter(F.col("value") != "").distinct())
    counts = [F.count(F.lit(1)).alias("requests"), F.sum("failed").alias("failed")]
    values = carried.join(failed, "correlation_id").groupBy("service_name", "field", "value").agg(*counts)
    services = (rows.select("correlation_id", "service_name").distinct().join(failed, "correlation_id")
                .groupBy("service_name").agg(*counts).toDF("service_name", "all_requests", "all_failed"))
    rest = F.col("all_requests") - F.col("requests")
    return (values.filter(F.col("requests") >= min_requests).join(services, "service_name")
            .select("service_name", "field", "value", "requests", "failed",
                    (F.lit(100.0) * F.col("failed") / F.col("requests")).alias("failed_pct"),
                    F.try_divide(F.lit(100.0) * (F.col("all_failed") - F.col("failed")), rest).alias("rest_failed_pct")))


# Reference SQL (DuckDB, tables registered as views by name) used to test these reports.
ERROR_PATTERNS_SQL = """
SELECT service_name, regexp_replace(split_part(coalesce(message, ''), chr(10), 1), '[0-9]+', '#', 'g') AS pattern,
       count(*)::BIGINT AS logs, count(DISTINCT correlation_id) FILTER (WHERE correlation_id <> '-')::BIGINT AS requests,
       min(event_time_ms) AS first_seen_ms, max(event_time_ms) AS last_seen_ms
FROM archive_logs WHERE level = 'ERROR' GROUP BY 1, 2
"""

FAILURE_FACTORS_SQL = """
WITH r AS (SELECT * FROM archive_logs WHERE correlation_id <> '-'),
failed AS (SELECT correlation_id, bool_or(level = 'ERROR')::INT AS failed FROM r GROUP BY 1),
entries AS (
  SELECT correlation_id, service_name, unnest(json_keys(extra_json)) AS k, extra_json
  FROM r WHERE json_valid(extra_json) AND json_type(extra_json) = 'OBJECT'),
carried AS (
  SELECT correlation_id, service_name, 'region' AS field, region AS value FROM r
  UNION SELECT correlation_id, service_name, 'host', host FROM r
  UNION SELECT correlation_id, service_name, 'endpoint', endpoint FROM r
  UNION SELECT correlation_id, service_name, 'extra.' || k, json_extract_string(extra_json, '$."' || k || '"') FROM entries),
v AS (
  SELECT service_name, field, value, count(*)::BIGINT AS requests, sum(failed)::BIGINT AS failed
  FROM carried JOIN failed USING (correlation_id) WHERE value <> '' GROUP BY ALL),
s AS (
  SELECT service_name, count(*) AS n, sum(failed) AS bad
  FROM (SELECT DISTINCT correlation_id, service_name FROM r) JOIN failed USING (correlation_id) GROUP BY 1)
SELECT service_name, field, value, requests, failed, 100.0::DOUBLE * failed / requests AS failed_pct,
       CASE WHEN n > requests THEN 100.0::DOUBLE * (bad - failed)::DOUBLE / (n - requests) END AS rest_failed_pct
FROM v JOIN s USING (service_name) WHERE requests >= 20
"""
