"""Decode topic values into typed wire events, and encode them back.

Both directions run the per-record codec of ``logweave.functions.protobuf``
inside ``mapInArrow``: Spark splits the topic into partitions and hands each
task Arrow batches, so the Python work is spread over the cluster and no row
passes through the driver.  Only the columns the codec needs are projected
before the Python boundary, since column pruning stops there.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pyspark import cloudpickle

from logweave import schemas
from logweave.functions import protobuf
from logweave.sources.tables import spread

# The functions below run on executors.  Registering the codec modules for
# pickling by value ships their code with each task, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(protobuf)
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

_decode_one = protobuf.decode
_encode_one = protobuf.encode
WIRE_FIELDS = schemas.WIRE_FIELDS
_STRING_POSITIONS = (0, 1, 2, 3, 4, 7, 8, 9, 10, 11)


def _decode_columns(batch: pa.RecordBatch, fields: tuple[str, ...]) -> dict:
    decoded = [_decode_one(v) for v in batch.column("value").to_pylist()]
    columns = {"parse_ok": pa.array([d is not None for d in decoded], pa.bool_())}
    for name in fields:
        i = WIRE_FIELDS.index(name)
        vals = [d[i] if d is not None else None for d in decoded]
        if i in _STRING_POSITIONS:
            arr = pa.array(vals, pa.string())
        elif name == "status_code":
            arr = pa.array(vals, pa.int32())
        elif name == "latency_ms":
            arr = pa.array(vals, pa.float64())
        elif name == "ingest_ts_ms":
            arr = pa.array(vals, pa.int64())
        else:
            arr = pa.array([list(v.items()) if v is not None else None for v in vals],
                           pa.map_(pa.string(), pa.string()))
        columns[name] = arr
    return columns


def decode_with(topic: DataFrame, carry: tuple[str, ...] = (), fields: tuple[str, ...] = WIRE_FIELDS) -> DataFrame:
    """Decode `value` of (topic, partition, offset, value, *carry) rows; carried columns pass through.

    Every value is checked whole, but only the columns of `fields` are built
    and handed back to Spark, which cannot prune columns beyond the decoder.
    """
    keys = ("topic", "partition", "offset")
    narrow = spread(topic.select(*keys, *dict.fromkeys(("value",) + tuple(carry))))
    left_out = set(WIRE_FIELDS) - set(fields)
    out_schema = StructType([f for f in schemas.struct(schemas.DECODED).fields if f.name not in left_out]
                            + [narrow.schema[c] for c in carry])
    fields = tuple(f for f in WIRE_FIELDS if f not in left_out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = {k: batch.column(k) for k in keys}
            cols.update(_decode_columns(batch, fields))
            for c in carry:
                cols[c] = batch.column(c)
            yield pa.RecordBatch.from_pydict(cols)

    return narrow.mapInArrow(run, out_schema)


def decode_log_events(topic: DataFrame, fields: tuple[str, ...] = WIRE_FIELDS) -> DataFrame:
    """One row per topic record with the chosen LogEvent fields (all 14 by default); parse_ok false and nulls when malformed.

    Decoding never fails a task: corrupt, truncated or empty values become
    rows of their own, so they can be dead-lettered downstream.
    """
    return decode_with(topic, fields=fields)


def encode_log_events(events: DataFrame) -> DataFrame:
    """Encode typed wire events as LogEvent bytes keyed by correlation id.

    Input needs topic, partition, offset and the 14 wire fields; decoding the
    output value gives the same 14 fields back.
    """
    return encode_records(events, ("topic", "partition", "offset"))


def encode_records(events: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Encode the 14 wire fields of each row into key and value, carrying `keep` columns along."""
    out_schema = StructType([events.schema[c] for c in keep]).add("key", "binary").add(
        "value", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [batch.column(name).to_pylist() for name in WIRE_FIELDS]
            rows = list(zip(*cols)) if batch.num_rows else []
            out = {c: batch.column(c) for c in keep}
            out["key"] = pa.array([(r[3] or "").encode("utf-8") for r in rows], pa.binary())
            out["value"] = pa.array([_encode_one(r) for r in rows], pa.binary())
            yield pa.RecordBatch.from_pydict(out)

    return events.select(*keep, *WIRE_FIELDS).mapInArrow(run, out_schema)
