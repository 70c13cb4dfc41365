"""The log topic on Kafka, where Spark's Kafka connector is installed.

The stream job consumes any stream with the topic's columns (key, value,
topic, partition, offset, timestamp), which is exactly what Spark's Kafka
source produces; these helpers open that source from the earliest offsets,
and write encoded records or dead letters back to a topic.  The connector is
a separate package; without it the helpers stop with a clear message instead
of failing inside a query.  They are not exercised where the connector is
absent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PROVIDER = "org.apache.spark.sql.kafka010.KafkaSourceProvider"


def kafka_available(spark: SparkSession) -> bool:
    """Whether Spark's Kafka connector is on the classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName(
            _PROVIDER, False, spark.sparkContext._jvm.Thread.currentThread().getContextClassLoader())
        return True
    except Exception:
        return False


def _require(spark: SparkSession) -> None:
    if not kafka_available(spark):
        raise RuntimeError("Spark's Kafka connector (spark-sql-kafka) is not installed; "
                           "use a Parquet copy of the topic instead")


def kafka_topic_stream(spark: SparkSession, bootstrap_servers: str, subscribe_pattern: str,
                       max_offsets_per_trigger: int | None = 1_000_000) -> DataFrame:
    """The topic as a stream from its earliest offsets, never failing on undecodable values."""
    _require(spark)
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribePattern", subscribe_pattern)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select("key", "value", "topic", "partition", "offset", "timestamp")


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Produce (key, value) records to a topic; Kafka picks the partition from the key."""
    _require(records.sparkSession)
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
