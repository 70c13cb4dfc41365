"""Producing encoded events to a topic-shaped table.

A record's partition is a fixed hash of its key, so every record of a
request lands in one partition.  Offsets are dense per partition and follow
the order the records were received; they are computed with bucketed running
counts (``logweave.operators.ordered``) rather than one ordered pass over a
partition, so a hot partition is still numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.operators import ordered

DEFAULT_PARTITIONS = 6
DEFAULT_TOPIC = "logs"
RECEIVE_BUCKET_MS = 1_000


def partition_of_key(key, partitions: int = DEFAULT_PARTITIONS):
    """Topic partition of a key: a Murmur3 hash of its bytes modulo the partition count."""
    return F.pmod(F.hash(key), F.lit(partitions)).cast("int")


def assign_offsets(keyed: DataFrame, order: list, received: str = "received_ts",
                   bucket_ms: int = RECEIVE_BUCKET_MS) -> DataFrame:
    """Add `offset`: dense from 0 within each partition, in `order` (which must start with `received`)."""
    bucketed = keyed.withColumn(
        "_bucket", F.unix_millis(F.col(received)) - F.pmod(F.unix_millis(F.col(received)),
                                                            F.lit(bucket_ms)))
    with_offsets = ordered.dense_positions(bucketed, order, "_bucket", "offset",
                                           partition=("partition",))
    return with_offsets.drop("_bucket")


def write_topic(records: DataFrame, path: str) -> None:
    """Write a topic-shaped table: one folder per partition, files in offset order.

    The target must not exist yet; an existing table is never replaced.

    Range partitioning on (partition, offset) balances the write tasks even
    when one topic partition is much larger than the others.
    """
    (records.repartitionByRange("partition", "offset")
     .sortWithinPartitions("partition", "offset")
     .write.partitionBy("partition").parquet(path))
