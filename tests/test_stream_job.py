"""The stream job equals the batch definitions, and a stopped-and-resumed run equals an uninterrupted one."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from logweave.operators import metrics_store
from logweave.sources.tables import read_table
from tests.tables import tables_of

METRIC_KEY = ["service_name", "window_type", "window_start"]


def _metric_rows(df):
    return sorted((r.service_name, r.window_type, r.window_start, r["count"], r.error_count,
                   r.warn_count, r.avg_latency_ms, r.max_latency_ms) for r in df.collect())


def _same_metrics(a, b) -> bool:
    """Keys and counts equal; means equal up to summation order (1e-9 relative)."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[:6] != y[:6] or x[7] != y[7]:
            return False
        if abs(x[6] - y[6]) > 1e-9 * max(1.0, abs(x[6])):
            return False
    return True


ARRIVAL = ("timestamp", "topic", "partition", "offset")


def _split_topic(tables: str, folder: str, pieces: int, order: tuple[str, ...] = ARRIVAL) -> str:
    """Lay the topic out as files, oldest first, with its rows in the given order (a copy made for the test)."""
    table = pq.read_table(os.path.join(tables, "log_topic.parquet"))
    table = table.sort_by([(column, "ascending") for column in order])
    os.makedirs(folder)
    step = -(-table.num_rows // pieces)
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return folder


def _documents(df):
    return sorted(map(repr, df.collect()))


def test_upsert_is_idempotent(spark, data_root):
    emissions = read_table(spark, tables_of(data_root, "sf0.01"), "metric_emissions")
    once = metrics_store.upsert_metrics(emissions)
    twice = metrics_store.upsert_metrics(emissions.unionByName(emissions))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.groupBy(*METRIC_KEY).count().filter(F.col("count") > 1).count() == 0
