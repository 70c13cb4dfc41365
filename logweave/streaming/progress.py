"""Stage counters from a running streaming query's own progress reports.

Structured Streaming reports, per micro-batch, how many rows each source
read.  Turned into (sample_ms, job, stage, records_read) rows with running
totals, they have the same shape as polled stage counters, so
``logweave.operators.telemetry.processing_rate`` measures a Spark job the
same way it measures any other.  Progress reports are a few small records
per micro-batch, held by the query on the driver; no data rows pass through.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

COUNTERS_DDL = "sample_ms bigint, job string, stage string, records_read bigint"


def _epoch_ms(stamp: str) -> int:
    return int(dt.datetime.fromisoformat(stamp.replace("Z", "+00:00")).timestamp() * 1000)


def progress_counters(spark: SparkSession, progresses, job: str) -> DataFrame:
    """Cumulative rows read per source, one sample per reported micro-batch."""
    totals: dict[str, int] = {}
    rows = []
    for progress in progresses:
        p = progress if isinstance(progress, dict) else progress.jsonValue()
        sample_ms = _epoch_ms(p["timestamp"])
        for i, source in enumerate(p.get("sources", [])):
            stage = f"Source: {source.get('description', i)}"
            totals[stage] = totals.get(stage, 0) + int(source.get("numInputRows", 0) or 0)
            rows.append((sample_ms, job, stage, totals[stage]))
    return spark.createDataFrame(rows, COUNTERS_DDL)
