"""Streaming forms that use Spark's own event-time machinery.

``stream_metrics_native`` is the engine's built-in alternative to the audited
job: a 35-second watermark (5 s disorder plus 30 s allowed lateness) and a
windowed aggregation in update mode.  Spark drops rows behind the watermark
without handing them over, so it can only report how many it dropped.

``read_log_topic`` copies the topic as a stream, checkpointing read
positions, to show the source never fails on undecodable records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators import logs as L
from logweave.operators import metrics as Mx
from logweave.sinks import stores
from logweave.streaming.log_job import topic_stream


def read_log_topic(spark: SparkSession, topic_path: str, out: str,
                   files_per_batch: int | None = 1000) -> DataFrame:
    """Copy the topic from its earliest offsets into a batch-keyed table; return the copy."""
    stream = topic_stream(spark, topic_path, files_per_batch)
    query = (stream.writeStream
             .foreachBatch(lambda df, bid: stores.write_batch(df, out + "/records", bid))
             .option("checkpointLocation", out + "/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    committed = stores.last_committed_batch(spark, out + "/_checkpoint")
    return stores.read_store(spark, out + "/records", "key binary, value binary, topic string, "
                             "partition int, offset bigint, timestamp timestamp",
                             max_batch=committed)


def stream_metrics_native(spark: SparkSession, topic_path: str, out: str,
                          watermark: str = "35 seconds", keep: float = L.DEFAULT_KEEP,
                          files_per_batch: int | None = 1000) -> DataFrame:
    """Tumbling metrics with Spark's watermark in update mode, plus the rows it dropped.

    Each update is upserted into a batch-keyed metrics folder; the result is
    the final table with `rows_dropped_by_watermark` summed over the run.
    """
    stream = topic_stream(spark, topic_path, files_per_batch)
    logs = L.sampled_logs(stream, keep=keep)
    counted = (logs.withWatermark("event_time", watermark)
               .groupBy(F.window("event_time", "1 minute").alias("w"), "service_name")
               .agg(*Mx.total_aggs()))
    totals = counted.select(F.col("w.start").alias("window_start"), "service_name",
                            *Mx.TOTAL_COLUMNS)
    rows = Mx.finalize_metrics(totals, Mx.TUMBLING)
    query = (rows.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: stores.write_batch(df, out + "/metrics", bid))
             .option("checkpointLocation", out + "/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    dropped = 0
    for progress in query.recentProgress:
        for op in progress.get("stateOperators", []) if isinstance(progress, dict) else \
                getattr(progress, "stateOperators", []):
            value = op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict) else \
                getattr(op, "numRowsDroppedByWatermark", 0)
            dropped += int(value or 0)
    table = stores.read_metric_versions(spark, out + "/metrics",
                                        stores.last_committed_batch(spark, out + "/_checkpoint"))
    return table.withColumn("rows_dropped_by_watermark", F.lit(dropped).cast("bigint"))
