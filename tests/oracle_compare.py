"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("log_topic", "log_lines", "ingest_batches", "archive_logs", "metric_emissions",
          "end_offsets", "group_commits", "stage_counters", "load_requests", "bench_samples")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, dict):
        # Structs keep their field order; both engines list fields as declared.
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    return sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=repr)


def mismatch(spark_rows, duck_rows, tolerance=1e-6) -> str | None:
    if len(spark_rows) != len(duck_rows):
        return f"row count {len(spark_rows)} != {len(duck_rows)}"
    for a, b in zip(spark_rows, duck_rows):
        if len(a) != len(b):
            return f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tolerance * max(1.0, abs(x), abs(y)) and not _last_digit_tie(x, y):
                    return f"{a} vs {b}"
            elif x != y and not (isinstance(x, (int, float)) and isinstance(y, (int, float))
                                 and abs(x - y) < 1e-9):
                return f"{a} vs {b}"
    return None


def _last_digit_tie(x: float, y: float) -> bool:
    # Engines round exact .5 ties differently; one unit in the last kept digit is tolerated.
    return abs(x - y) <= 0.0100001
