"""What the stores and metrics make of sampled logs, row by row against plain Python on odd tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import pytest

from logweave import catalog
from tests.tables import tables_of
from tests.test_brute_force import _table


@pytest.fixture(scope="module")
def tables(data_root):
    return tables_of(data_root, "odd")


@pytest.fixture(scope="module")
def sampled(spark, tables):
    return catalog.sample_debug(spark, tables).collect()


def totals(rows):
    return (len(rows), sum(r.level == "ERROR" for r in rows), sum(r.level in ("WARN", "WARNING") for r in rows),
            pytest.approx(sum(r.latency_ms for r in rows)), max([0.0] + [r.latency_ms for r in rows]))


def test_service_totals(spark, tables, sampled):
    by_service = defaultdict(list)
    for r in sampled:
        by_service[r.service_name].append(r)
    got = {r.service_name: (r["count"], r.error_count, r.warn_count, r.latency_sum, r.max_latency_ms)
           for r in catalog.service_totals(spark, tables).collect()}
    assert got == {k: totals(rows) for k, rows in by_service.items()}


def test_all_service_metrics(spark, tables, sampled):
    windows = defaultdict(list)
    for r in sampled:
        minute, last = r.event_time_ms // 60_000 * 60_000, r.event_time_ms // 10_000 * 10_000
        windows[r.service_name, "tumbling_1m", minute].append(r)
        for k in range(6):
            windows[r.service_name, "sliding_1m_10s", last - k * 10_000].append(r)
    got = {(r.service_name, r.window_type, r.start): (r["count"], r.error_count, r.warn_count, r.avg_latency_ms * r["count"], r.max_latency_ms)
           for r in catalog.all_service_metrics(spark, tables).selectExpr("*", "unix_millis(window_start) AS start").collect()}
    assert got == {k: totals(rows) for k, rows in windows.items()}


def test_archive_rows_and_document_count(spark, tables, sampled):
    def key(r, extra, hour):
        return (r.timestamp, r.event_time_ms, r.service_name, r.level, r.correlation_id, r.message, r.status_code, r.status_class,
                r.latency_ms, r.region, r.endpoint, r.user_id, r.host, extra, hour)

    want = Counter(key(r, json.dumps(r.extra, sort_keys=True) if r.extra else None,
                       dt.datetime.fromtimestamp(r.event_time_ms // 1000, dt.timezone.utc).strftime("%Y-%m-%d--%H")) for r in sampled)
    rows = catalog.to_archive_rows(spark, tables).collect()
    assert Counter(key(r, json.dumps(json.loads(r.extra_json), sort_keys=True) if r.extra_json else None, r.hour) for r in rows) == want
    assert catalog.count_logs(spark, tables).first()[0] == len({r.doc_id for r in sampled})


def test_reject_counts_and_unmasked_ids(spark, data_root, tables):
    size = {(r["topic"], r["partition"], r["offset"]): len(r["value"] or b"") for r in _table(data_root, "odd", "log_topic")}
    kinds = defaultdict(list)
    for r in catalog.validate_logs(spark, tables).collect():
        if not r.valid:
            kinds[r.topic, r.reason.split(":")[0]].append((r.reason, size[r.topic, r.partition, r.offset]))
    got = {(r.topic, r.reason_kind): (r.records, r.raw_bytes, r.distinct_reasons) for r in catalog.reject_reason_counts(spark, tables).collect()}
    assert got == {k: (len(v), sum(n for _, n in v), len({reason for reason, _ in v})) for k, v in kinds.items()}
    users = defaultdict(list)
    for r in catalog.to_log_rows(spark, tables).collect():
        if r.user_id:
            users[r.topic, r.host].append(bool(re.search("[0-9]", r.user_id)))
    found = {(r.topic, r.host): (r.with_user, r.unmasked) for r in catalog.unmasked_user_ids(spark, tables).collect()}
    assert found == {k: (len(v), sum(v)) for k, v in users.items()}
