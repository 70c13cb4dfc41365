"""Rows of one key from a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_keys(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold every row of their keys, with the bounds of the runs of equal keys.

    The batches must be sorted by the 64-bit integer column key.  About `rows`
    rows are gathered before a table is passed on.
    """
    held: list[pa.RecordBatch] = []
    n = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n < rows:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if whole:
            yield table.slice(0, whole), bounds(keys[:whole])
            held = table.slice(whole).to_batches()
            n -= whole
    if n:
        table = pa.Table.from_batches(held).combine_chunks()
        yield table, bounds(table[key].to_numpy())


def bounds(keys: np.ndarray) -> np.ndarray:
    """Start of each run of equal keys, and the end of the last."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))


def fixed_width(column: pa.ChunkedArray, dtype, width: int) -> np.ndarray:
    """A binary column whose values all hold `width` numbers, as a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(-1, width)
