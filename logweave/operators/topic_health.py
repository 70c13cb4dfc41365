"""Checks over the log topic itself: counts, keying, retries, rejects and privacy.

Sets that could grow with the data (distinct ids, distinct reasons) are
counted with two-level aggregations, so every group stays mergeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by_partition(decoded: DataFrame) -> DataFrame:
    """Records per topic partition, all of them and those that decode."""
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("parse_ok").alias("decoded"))


def count_by_service(decoded: DataFrame) -> DataFrame:
    """Decoded records per service name as written (the empty name is its own row)."""
    return (decoded.filter(F.col("parse_ok")).groupBy("service_name")
            .agg(F.count(F.lit(1)).alias("messages")))


def split_correlation_ids(decoded: DataFrame) -> DataFrame:
    """Correlation ids seen in more than one partition of a topic, with those partitions.

    The set of partitions per id is bounded by the topic's partition count, so
    even the shared '-' id aggregates in bounded memory.
    """
    g = (decoded.filter(F.col("parse_ok"))
         .groupBy("topic", "correlation_id")
         .agg(F.array_sort(F.collect_set("partition")).alias("partitions")))
    return g.filter(F.size("partitions") > 1)


def verify_topic(decoded: DataFrame) -> DataFrame:
    """Per topic: records, decoded and undecodable counts, partitions, services and split ids.

    Distinct partitions, services and split ids are counted with two-level
    aggregations (distinct pairs first, then a count per topic), so no group
    collects more than a bounded set.  The input is read four times; pass a
    checkpointed decode when decoding is costly.
    """
    counts = decoded.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("parse_ok").alias("decoded"))
    partitions = (decoded.select("topic", "partition").distinct()
                  .groupBy("topic").agg(F.count(F.lit(1)).alias("partitions")))
    services = (decoded.filter(F.col("parse_ok")).select("topic", "service_name").distinct()
                .groupBy("topic").agg(F.count(F.lit(1)).alias("services")))
    split = (split_correlation_ids(decoded).groupBy("topic")
             .agg(F.count(F.lit(1)).alias("split_ids")))
    out = (counts.join(partitions, "topic", "left").join(services, "topic", "left")
           .join(split, "topic", "left"))
    return out.select("topic", "messages", "decoded",
                      (F.col("messages") - F.col("decoded")).alias("undecodable"),
                      F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
                      F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
                      F.coalesce("split_ids", F.lit(0)).cast("bigint").alias("split_ids"))


def duplicate_deliveries(topic: DataFrame) -> DataFrame:
    """Per topic: records, distinct (partition, key, value) payloads and the repeats among them."""
    payloads = topic.groupBy("topic", "partition", "key", "value").agg(
        F.count(F.lit(1)).alias("_n"))
    g = payloads.groupBy("topic").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.count_if(F.col("_n") > 1).alias("duplicated_payloads"))
    return g.select("topic", "records", "distinct_payloads",
                    (F.col("records") - F.col("distinct_payloads")).alias("duplicates"),
                    "duplicated_payloads")


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """Rejected records per topic and reason kind (text before the first ':'), with bytes."""
    rejected = validated.filter(~F.col("valid")).withColumn(
        "reason_kind", F.substring_index("reason", ":", 1))
    per_reason = rejected.groupBy("topic", "reason_kind", "reason").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.octet_length("raw")).alias("_b"))
    return per_reason.groupBy("topic", "reason_kind").agg(
        F.sum("_n").cast("bigint").alias("records"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("raw_bytes"),
        F.count(F.lit(1)).alias("distinct_reasons"))


def unmasked_user_ids(log_rows: DataFrame) -> DataFrame:
    """Per topic and collector host: records with a user id, and those still carrying digits."""
    with_user = log_rows.filter(F.col("user_id") != "")
    g = with_user.groupBy("topic", "host").agg(
        F.count(F.lit(1)).alias("with_user"),
        F.count_if(F.col("user_id").rlike("[0-9]")).alias("unmasked"))
    return g.select("topic", "host", "with_user", "unmasked",
                    (F.lit(100.0) * F.col("unmasked") / F.col("with_user")).alias("unmasked_pct"))


# Reference SQL (DuckDB, tables registered as views by name): byte-exact repeats per topic.
DUPLICATE_DELIVERIES_SQL = """
SELECT topic, sum(n)::BIGINT AS records, count(*)::BIGINT AS distinct_payloads,
       (sum(n) - count(*))::BIGINT AS duplicates,
       count(*) FILTER (WHERE n > 1)::BIGINT AS duplicated_payloads
FROM (SELECT topic, partition, key, value, count(*) AS n FROM log_topic
      GROUP BY topic, partition, key, value)
GROUP BY topic
"""
