"""The log store's keyword filter, extra-map entries and inclusive ranges, on made-up documents."""

from __future__ import annotations

from logweave.operators import logstore

ARCHIVE_DDL = ("timestamp string, event_time_ms bigint, service_name string, level string, "
               "correlation_id string, message string, status_code int, status_class string, "
               "latency_ms double, region string, endpoint string, user_id string, host string, "
               "processing_ts_ms bigint, extra_json string, hour string")


def _archive(spark):
    # Made-up archived logs; the third is a retried copy of the first with a later processing time.
    rows = [
        ("t", 1000, "payments", "ERROR", "r1", "card declined", 502, "5xx", 12.0, "eu", "/pay", "",
         "h1", 5, '{"processor":"acme","amount":"10"}', "x"),
        ("t", 2000, "payments", "INFO", "r2", "ok", 200, "2xx", 3.0, "eu", "/pay", "", "h1", 6,
         None, "x"),
        ("t", 1000, "payments", "ERROR", "r1", "card declined", 502, "5xx", 12.0, "eu", "/pay", "",
         "h2", 9, '{"processor":"acme","amount":"10"}', "x"),
        ("t", 3000, "auth", "WARN", "r3", "Token expired", 401, "4xx", 7.5, "us", "/auth", "",
         "h1", 7, '{"cache":"miss"}', "x"),
    ]
    return spark.createDataFrame(rows, ARCHIVE_DDL)


def test_store_keeps_newest_copy(spark):
    store = logstore.log_store(_archive(spark))
    assert store.count() == 3
    r1 = store.filter("correlation_id = 'r1'").first()
    assert r1.host == "h2" and r1.processing_ts_ms == 9


def test_keyword_extra_and_range_filters(spark):
    store = logstore.log_store(_archive(spark))

    def ids(**kw):
        return sorted(r.correlation_id for r in logstore.filter_logs(store, **kw).collect())
    assert ids(equal={"service_name": ["payments"]}) == ["r1", "r2"]
    assert ids(equal={"host": ["h1"]}) == ["r2", "r3"]
    assert ids(extra={"processor": "acme"}) == ["r1"]
    assert ids(extra={"processor": "ACME"}) == []
    assert ids(status_code=(401, 502)) == ["r1", "r3"]
    assert ids(latency_ms=(None, 7.5)) == ["r2", "r3"]
    assert ids(event_time_ms=(2000, 3000), equal={"level": ["WARN"]}) == ["r3"]


def test_word_and_exact_search(spark):
    store = logstore.log_store(_archive(spark))

    def ids(*args, **kw):
        return sorted(logstore.search_messages(store, *args, **kw).collect(), key=str)
    assert [r.message for r in ids(["TOKEN"])] == ["Token expired"]
    assert [r.message for r in ids(["card", "ok"], "any")] == ["card declined", "ok"]
    assert ids(["card", "ok"], "all") == []
    assert [r.message for r in ids(exact="ok")] == ["ok"]
    assert ids(exact="OK") == []
