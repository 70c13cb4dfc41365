"""Queries without reference SQL, checked against plain-Python versions of their rules on real tables."""

from __future__ import annotations

import hashlib
import json
import math
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from logweave import catalog
from logweave.operators import logstore
from tests.tables import tables_of


def _table(data_root, scale, name):
    return pq.read_table(os.path.join(tables_of(data_root, scale), f"{name}.parquet")).to_pylist()


def _text(v):
    if isinstance(v, str):
        return v
    if v is None:
        return None
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _object(line):
    if line.startswith("\ufeff"):
        return None
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return {k: _text(x) for k, x in v.items()} if isinstance(v, dict) else None


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ndjson_lines(spark, data_root, scale):
    rows = _table(data_root, scale, "log_lines")
    want = Counter()
    for r in rows:
        if len(r["line"].encode("utf-8")) <= 32768:
            obj = _object(r["line"])
            want[(r["path"], r["line_no"], json.dumps(obj, sort_keys=True))] += 1
    got = Counter((r.path, r.line_no, json.dumps(r.fields, sort_keys=True))
                  for r in catalog.read_ndjson_logs(spark, tables_of(data_root, scale)).collect())
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_collected_records(spark, data_root, scale):
    rows = _table(data_root, scale, "log_lines")
    first = {}
    for r in rows:
        if len(r["line"].encode("utf-8")) > 32768:
            continue
        key = (r["path"], r["line_no"], r["line"])
        if key not in first or (r["read_ts"], r["host"]) < first[key]:
            first[key] = (r["read_ts"], r["host"])
    want = Counter()
    for (path, line_no, line), (_, host) in first.items():
        rec = _object(line) or {"log": line}
        rec["host"], rec["collector"] = host, "fluent-bit"
        if rec.get("user_id") is not None:
            rec["user_id"] = re.sub(r"[0-9]", "*", rec["user_id"])
        want[(path, line_no, json.dumps(rec, sort_keys=True))] += 1
    got = Counter((r.path, r.line_no, json.dumps(r.record, sort_keys=True))
                  for r in catalog.collect_log_files(spark, tables_of(data_root, scale)).collect())
    assert got == want


def _status(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v) if math.isfinite(v) else 0
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        return int(v)
    return 0


def _latency(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return 0.0
    return 0.0


PROMOTED = {"timestamp", "service_name", "level", "correlation_id", "message", "status_code",
            "latency_ms", "region", "endpoint", "user_id", "host", "collector", "date"}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_shipper_records(spark, data_root, scale):
    want = {}
    for b in _table(data_root, scale, "ingest_batches"):
        try:
            body = json.loads(b["body"])
        except ValueError:
            continue
        items = body if isinstance(body, list) else [body] if isinstance(body, dict) else []
        for pos, rec in enumerate(items):
            if not isinstance(rec, dict):
                continue
            status = _status(rec.get("status_code"))
            error = not (-2 ** 31 <= status < 2 ** 31)
            text = {k: ("" if rec.get(k) is None else _text(rec.get(k)))
                    for k in ("timestamp", "service_name", "level", "message", "region")}
            cid = rec.get("correlation_id")
            extra = {k: _text(v) for k, v in rec.items() if k not in PROMOTED and v is not None}
            want[(b["batch_id"], pos)] = (0 if error else status, _latency(rec.get("latency_ms")),
                                          error, "-" if cid is None else _text(cid), text, extra)
    tables = tables_of(data_root, scale)
    norm = {(r.batch_id, r.position): r for r in catalog.normalize_records(spark, tables).collect()}
    extra = {(r.batch_id, r.position): r.extra for r in catalog.collect_extra(spark, tables).collect()}
    assert set(norm) == set(want)
    for key, (status, latency, error, cid, text, ext) in want.items():
        r = norm[key]
        assert (r.status_code, r.ingest_error, r.correlation_id) == (status, error, cid), key
        assert r.latency_ms == pytest.approx(latency) or (math.isnan(latency) and math.isnan(r.latency_ms))
        assert {k: getattr(r, k) for k in text} == text, key
        assert extra[key] == ext, key


def _store(data_root, scale):
    rows = _table(data_root, scale, "archive_logs")
    cols = ["processing_ts_ms", "timestamp", "event_time_ms", "service_name", "level",
            "correlation_id", "message", "status_code", "status_class", "latency_ms", "region",
            "endpoint", "user_id", "host", "extra_json", "hour"]
    best = {}
    for r in rows:
        doc = "{}:{}:{}:{}".format(r["correlation_id"], r["service_name"], r["event_time_ms"],
                                   hashlib.md5((r["message"] or "").encode()).hexdigest())
        key = tuple((0, None) if r[c] is None else (1, r[c]) for c in cols)
        if doc not in best or key > best[doc][0]:
            best[doc] = (key, dict(r, doc_id=doc))
    return {d: v[1] for d, v in best.items()}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_trace_summary(spark, data_root, scale):
    store = _store(data_root, scale)
    by_id = defaultdict(list)
    for d in store.values():
        by_id[d["correlation_id"]].append(d)
    want = {}
    for cid, docs in by_id.items():
        docs = sorted(docs, key=lambda d: (d["event_time_ms"], d["doc_id"]))[:200]
        want[cid] = (len(docs), sorted({d["service_name"] for d in docs}),
                     [(d["event_time_ms"], d["service_name"], d["level"], d["message"], d["doc_id"])
                      for d in docs])
    got = {r.correlation_id: (r.span_count, list(r.services),
                              [tuple(e) for e in r.events])
           for r in catalog.trace_summary(spark, tables_of(data_root, scale)).collect()}
    assert got == want


def test_search_words(spark, data_root):
    store = _store(data_root, "odd")
    df = logstore.log_store(catalog._archive(spark, tables_of(data_root, "odd")))
    words = ["Timeout", "payment  declined!"]
    q = set(logstore.query_words(words))

    def tokens(m):
        return set(re.findall(r"[^\W_]+", (m or "").lower()))
    any_want = {d for d, r in store.items() if tokens(r["message"]) & q}
    all_want = {d for d, r in store.items() if q <= tokens(r["message"])}
    assert {r.doc_id for r in logstore.search_messages(df, words, "any").collect()} == any_want
    assert {r.doc_id for r in logstore.search_messages(df, words, "all").collect()} == all_want
    some = next(iter(store.values()))["message"]
    exact = {d for d, r in store.items() if r["message"] == some and len(some) <= 256}
    assert {r.doc_id for r in logstore.search_messages(df, exact=some).collect()} == exact


def test_ndjson_export_round_trip(spark, data_root):
    rows = _table(data_root, "odd", "archive_logs")
    got = Counter(json.dumps(json.loads(r.line), sort_keys=False)
                  for r in catalog.to_ndjson_logs(spark, tables_of(data_root, "odd")).collect())
    want = Counter()
    for r in rows:
        ms = r["event_time_ms"]
        import datetime as dt
        t = dt.datetime.fromtimestamp(ms // 1000, dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
        t += ("." + f"{ms % 1000:03d}000" if ms % 1000 else "") + "Z"
        obj = {"timestamp": t, "service_name": r["service_name"],
               "level": "WARN" if r["level"] == "WARNING" else r["level"],
               "correlation_id": r["correlation_id"], "message": r["message"] or ""}
        for k in ("endpoint", "user_id", "region"):
            if r[k]:
                obj[k] = r[k]
        if r["status_code"]:
            obj["status_code"] = r["status_code"]
        if r["latency_ms"]:
            obj["latency_ms"] = r["latency_ms"]
        if r["extra_json"]:
            obj.update(json.loads(r["extra_json"]))
        want[json.dumps(obj, sort_keys=False)] += 1
    assert got == want


def test_approximate_quantiles_and_distinct_users(spark, data_root):
    tables = tables_of(data_root, "sf0.01")
    values = defaultdict(list)
    for r in _table(data_root, "sf0.01", "archive_logs"):
        if r["latency_ms"] > 0:
            values[(r["service_name"], r["event_time_ms"] // 60000)].append(r["latency_ms"])
    for r in catalog.approx_latency_quantiles(spark, tables).collect():
        vals = values[(r.service_name, int(r.minute_start.timestamp()) // 60)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert v in vals
            assert sum(x <= v for x in vals) >= math.floor((q - 0.01) * len(vals))
            assert sum(x >= v for x in vals) >= math.floor((1 - q - 0.01) * len(vals))
    users = defaultdict(set)
    for r in _table(data_root, "sf0.01", "log_lines"):
        obj = _object(r["line"]) if len(r["line"]) < 200000 else None
        if not obj or obj.get("user_id") is None or obj.get("service_name") is None:
            continue
        raw = json.loads(r["line"])
        if not isinstance(raw.get("service_name"), str):
            continue
        m = re.fullmatch(r"(\d{4}-\d\d-\d\dT\d\d):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)",
                         obj.get("timestamp") or "", re.I)
        if not m or not m.group(3).upper() == "Z":
            continue
        users[(obj["service_name"], m.group(1).upper())].add(obj["user_id"])
    got = {(r.service_name, r.hour_start.strftime("%Y-%m-%dT%H")): r.users
           for r in catalog.approx_distinct_users(spark, tables).collect()}
    for key, ids in users.items():
        assert abs(got[key] - len(ids)) <= 0.05 * len(ids) + 1, key


def test_trace_summary_for_one_request(spark, data_root):
    tables = tables_of(data_root, "odd")
    archive = catalog._archive(spark, tables)
    unknown = logstore.trace_summary_for(spark, archive, "no-such-request").collect()
    assert [(r.span_count, list(r.services), list(r.events)) for r in unknown] == [(0, [], [])]
    busiest = catalog._busiest_request(spark, tables)
    one = logstore.trace_summary_for(spark, archive, busiest).first()
    full = {r.correlation_id: r for r in catalog.trace_summary(spark, tables).collect()}[busiest]
    assert (one.span_count, list(one.services), [tuple(e) for e in one.events]) == \
        (full.span_count, list(full.services), [tuple(e) for e in full.events])
    dash = logstore.trace_summary_for(spark, archive, "-").first()
    assert dash.span_count <= 200


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ingest_counts(spark, data_root, scale):
    rows = []
    for b in _table(data_root, scale, "ingest_batches"):
        try:
            body = json.loads(b["body"])
        except ValueError:
            continue
        if not isinstance(body, (list, dict)):
            continue
        items = [x for x in (body if isinstance(body, list) else [body]) if isinstance(x, dict)]
        failed = sum(not (-2 ** 31 <= _status(x.get("status_code")) < 2 ** 31) for x in items)
        rows.append((b["received_ts"], b["batch_id"], len(items), failed))
    rows.sort()
    want, acc, fail = {}, 0, 0
    for _, batch_id, n, failed in rows:
        acc += n - failed
        fail += failed
        want[batch_id] = (n, n - failed, failed, acc, fail)
    got = {r.batch_id: (r.records, r.accepted, r.failed, r.total_accepted, r.total_failed)
           for r in catalog.ingest_counts(spark, tables_of(data_root, scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_masking_and_metadata(spark, data_root, scale):
    rows = _table(data_root, scale, "log_lines")
    tables = tables_of(data_root, scale)
    want_mask, want_meta = Counter(), Counter()
    for r in rows:
        obj = _object(r["line"])
        if obj is not None and obj.get("user_id") is not None:
            raw = obj["user_id"]
            want_mask[(r["path"], r["line_no"], raw, re.sub(r"[0-9]", "*", raw))] += 1
        if len(r["line"].encode("utf-8")) <= 32768:
            rec = dict(obj) if obj is not None else {"log": r["line"]}
            rec["host"], rec["collector"] = r["host"], "fluent-bit"
            want_meta[(r["path"], r["line_no"], json.dumps(rec, sort_keys=True))] += 1
    got_mask = Counter((r.path, r.line_no, r.user_id_raw, r.user_id)
                       for r in catalog.mask_user_id(spark, tables).collect())
    got_meta = Counter((r.path, r.line_no, json.dumps(r.record, sort_keys=True))
                       for r in catalog.add_collector_metadata(spark, tables).collect())
    assert got_mask == want_mask
    assert got_meta == want_meta


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_batch_records(spark, data_root, scale):
    want = {}
    for b in _table(data_root, scale, "ingest_batches"):
        try:
            body = json.loads(b["body"])
        except ValueError:
            continue
        items = body if isinstance(body, list) else [body] if isinstance(body, dict) else []
        for pos, rec in enumerate(items):
            if isinstance(rec, dict):
                want[(b["batch_id"], pos)] = {k: _text(v) for k, v in rec.items()}
    got = {(r.batch_id, r.position): r.record
           for r in catalog.read_json_batches(spark, tables_of(data_root, scale)).collect()}
    assert got == want
