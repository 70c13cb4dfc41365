"""The searchable log store and the questions asked of it.

The store holds one document per id (correlation id, service, event time and
the MD5 of the message); a repeated id overwrites the earlier document.  Over
archived rows this is a dedup that keeps, per id, the row with the greatest
processing time, then the greatest remaining values in column order.  The
dedup is a ``row_number() == 1`` filter, which Spark runs as a partial
group-limit before the shuffle, so repeated copies are dropped map-side.

Questions about part of the store filter the archive before the dedup.  Such a
filter must keep every copy of a document it keeps one of.  That holds for
conditions on what the id is made of: the event time, the message, and the
correlation id and service read as one text.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions import columns as C

ARCHIVE_COLUMNS = ("timestamp", "event_time_ms", "service_name", "level", "correlation_id",
                   "message", "status_code", "status_class", "latency_ms", "region", "endpoint",
                   "user_id", "host", "processing_ts_ms", "extra_json", "hour")

DOC_COLUMNS = ("doc_id", "event_time_ms", "timestamp", "service_name", "level", "correlation_id",
               "message", "status_code", "latency_ms", "region", "endpoint", "user_id",
               "extra_json")

TRACE_CAP = 200
TAIL_DEFAULT = 30
EXACT_MESSAGE_MAX = 256
# Words are maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"
_PY_WORD = re.compile(r"[^\W_]+")


def log_store(archive: DataFrame) -> DataFrame:
    """One row per document id: the copy with the greatest processing time, then column order."""
    with_id = archive.withColumn("doc_id", C.doc_id())
    tie_break = ["processing_ts_ms"] + [c for c in ARCHIVE_COLUMNS if c != "processing_ts_ms"]
    newest = Window.partitionBy("doc_id").orderBy(*[F.col(c).desc_nulls_last() for c in tie_break])
    return (with_id.withColumn("_rn", F.row_number().over(newest))
            .filter(F.col("_rn") == 1).drop("_rn"))


def store_for_request(archive: DataFrame, correlation_id: str) -> DataFrame:
    """The documents of one request; a filter on its id is pushed to the scan.

    Ids join correlation id and service by a colon, so a document may also come
    from a shorter correlation id that ends at a colon of this one.
    """
    shorter = [correlation_id[:k] for k, c in enumerate(correlation_id) if c == ":"]
    own = F.col("correlation_id")
    return log_store(archive.filter(own.startswith(correlation_id) | own.isin(shorter))).filter(F.col("correlation_id") == correlation_id)


def _ranged(c: str, bounds) -> Column:
    lo, hi = bounds
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(c) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(c) <= F.lit(hi))
    return cond


def filter_logs(store: DataFrame, equal: dict | None = None, extra: dict | None = None,
                event_time_ms=None, status_code=None, latency_ms=None) -> DataFrame:
    """Documents matching exact keyword values, extra-map entries and inclusive ranges.

    equal maps a keyword column to its allowed values; extra maps an extra key
    to its required value; each range is a (low, high) pair, either end None.
    """
    cond = F.lit(True)
    for column, allowed in (equal or {}).items():
        cond = cond & F.col(column).isin(list(allowed))
    if extra:
        entries = F.from_json(F.col("extra_json"), "map<string,string>")
        for key, value in extra.items():
            cond = cond & F.col("extra_json").isNotNull() & \
                F.coalesce(F.try_element_at(entries, F.lit(key)) == F.lit(value), F.lit(False))
    for column, bounds in (("event_time_ms", event_time_ms), ("status_code", status_code),
                           ("latency_ms", latency_ms)):
        if bounds is not None:
            cond = cond & _ranged(column, bounds)
    return store.filter(cond).select(*DOC_COLUMNS)


def filter_archive(archive: DataFrame, equal: dict | None = None, event_time_ms=None, **more) -> DataFrame:
    """filter_logs over the archive's log store; services and event times are looked at before the dedup."""
    rows = archive
    if event_time_ms is not None:
        rows = rows.filter(_ranged("event_time_ms", event_time_ms))
    if "service_name" in (equal or {}):
        owner = F.concat("correlation_id", F.lit(":"), "service_name")
        rows = rows.filter(reduce(or_, [owner.endswith(":" + s) for s in equal["service_name"]], F.lit(False)))
    return filter_logs(log_store(rows), equal, event_time_ms=event_time_ms, **more)


def query_words(words) -> list[str]:
    """Split query words the way messages are split: lower-cased runs of letters and digits."""
    out: list[str] = []
    for w in words:
        out.extend(_PY_WORD.findall(w.lower()))
    return list(dict.fromkeys(out))


def _message_matches(words, mode: str, exact: str | None) -> Column:
    if exact is not None:
        return (F.col("message") == F.lit(exact)) & (F.char_length("message") <= EXACT_MESSAGE_MAX)
    wanted = query_words(words or [])
    if not wanted:
        return F.lit(mode == "all")
    message_words = F.regexp_extract_all(F.lower(F.coalesce("message", F.lit(""))),
                                         F.lit(WORD_PATTERN), 0)
    query = F.array(*[F.lit(w) for w in wanted])
    if mode == "all":
        cond = F.size(F.array_except(query, message_words)) == 0
    else:
        cond = F.arrays_overlap(message_words, query)
    return F.coalesce(cond, F.lit(False))


def search_messages(store: DataFrame, words=None, mode: str = "any",
                    exact: str | None = None) -> DataFrame:
    """Documents whose message holds any or all of the words (ignoring case), or equals `exact`."""
    return store.filter(_message_matches(words, mode, exact)).select("doc_id", "message")


def search_archive(archive: DataFrame, words=None, mode: str = "any", exact: str | None = None) -> DataFrame:
    """search_messages over the archive's log store; only matching messages are deduplicated."""
    # A null message and an empty one give the same document id, so here both count as empty.
    text = archive.withColumn("_stored", F.col("message")).withColumn("message", F.coalesce("message", F.lit("")))
    matching = text.filter(_message_matches(words, mode, exact)).withColumn("message", F.col("_stored")).drop("_stored")
    return search_messages(log_store(matching), words, mode, exact)


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    # `top` holds at most a bounded number of rows (a limit), so one small window is fine.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def trace_request(archive: DataFrame, correlation_id: str, cap: int = TRACE_CAP) -> DataFrame:
    """The first `cap` documents of one request by (event time, doc id), ranked from 1."""
    order = [F.col("event_time_ms").asc(), F.col("doc_id").asc()]
    top = store_for_request(archive, correlation_id).orderBy(*order).limit(cap)
    return _ranked(top, order).select("rank", *DOC_COLUMNS)


def trace_archive(archive: DataFrame, correlation_id: str) -> DataFrame:
    """Every archived line of one request, repeats kept, in event-time order, uncapped."""
    return (archive.filter(F.col("correlation_id") == correlation_id)
            .select("event_time_ms", "timestamp", "service_name", "level", "message")
            .orderBy("event_time_ms"))


def tail_logs(store: DataFrame, n: int = TAIL_DEFAULT) -> DataFrame:
    """The newest `n` documents, newest first, ranked from 1."""
    order = [F.col("event_time_ms").desc(), F.col("doc_id").desc()]
    top = store.orderBy(*order).limit(n)
    return _ranked(top, order).select("rank", *DOC_COLUMNS)


def tail_archive(archive: DataFrame, n: int = TAIL_DEFAULT) -> DataFrame:
    """tail_logs over the archive's log store, reading in full only the newest seconds.

    Logs of different seconds are different documents, so the newest n seconds
    with any log hold at least n documents.  They are found from the event
    times alone.
    """
    seconds = archive.select(F.floor(F.col("event_time_ms") / 1000).alias("s")).filter("s IS NOT NULL").groupBy("s").count()
    newest = seconds.orderBy(F.col("s").desc()).limit(n).agg(F.count("s").alias("n"), F.min("s").alias("first")).first()
    if newest.n == n and n:
        archive = archive.filter(F.col("event_time_ms") >= newest.first * 1000)
    return tail_logs(log_store(archive), n)


_EVENT = "struct<event_time_ms:bigint,service_name:string,level:string,message:string,doc_id:string>"


def trace_summary(store: DataFrame, cap: int = TRACE_CAP) -> DataFrame:
    """Per request, over its earliest `cap` documents: count, sorted services and ordered events.

    The cap is applied before collecting, as a per-request group limit, so even
    the shared '-' id contributes at most `cap` documents to one group.
    """
    first = Window.partitionBy("correlation_id").orderBy("event_time_ms", "doc_id")
    capped = (store.withColumn("_rn", F.row_number().over(first))
              .filter(F.col("_rn") <= cap))
    event = F.struct("event_time_ms", "doc_id", "service_name", "level", "message")
    grouped = capped.groupBy("correlation_id").agg(
        F.count(F.lit(1)).alias("span_count"),
        F.array_sort(F.collect_set("service_name")).alias("services"),
        F.array_sort(F.collect_list(event)).alias("_events"))
    events = F.transform("_events", lambda e: F.struct(
        e["event_time_ms"].alias("event_time_ms"), e["service_name"].alias("service_name"),
        e["level"].alias("level"), e["message"].alias("message"), e["doc_id"].alias("doc_id")))
    return grouped.select("correlation_id", "span_count", "services", events.alias("events"))


def trace_summary_for(spark: SparkSession, archive: DataFrame, correlation_id: str,
                      cap: int = TRACE_CAP) -> DataFrame:
    """trace_summary of one request; an unknown id gives span_count 0 and empty arrays."""
    found = trace_summary(store_for_request(archive, correlation_id), cap)
    wanted = spark.createDataFrame([(correlation_id,)], "correlation_id string")
    return wanted.join(found, "correlation_id", "left").select(
        "correlation_id",
        F.coalesce("span_count", F.lit(0).cast("bigint")).alias("span_count"),
        F.coalesce("services", F.array().cast("array<string>")).alias("services"),
        F.coalesce("events", F.array().cast(f"array<{_EVENT}>")).alias("events"))


def count_logs(sampled: DataFrame) -> DataFrame:
    """Documents in the log store after repeated ids overwrite one another."""
    return sampled.agg(F.count_distinct("doc_id").alias("indexed_docs"))


def processing_lag(archive: DataFrame) -> DataFrame:
    """Processing delay of the single newest log (greatest event time, then doc id, then processing time)."""
    newest = F.max(F.struct(F.col("event_time_ms"), C.doc_id().alias("doc_id"),
                            F.col("processing_ts_ms")))
    top = archive.agg(newest.alias("n"))
    ms, pts = F.col("n.event_time_ms"), F.col("n.processing_ts_ms")
    lag = F.when((ms != 0) & (pts != 0), pts - ms)
    return top.select(ms.alias("event_time_ms"), lag.alias("processing_lag_ms"))


# Reference SQL (DuckDB, tables registered as views by name): the log store view and its queries.
LOG_STORE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY processing_ts_ms DESC NULLS LAST,
           timestamp DESC NULLS LAST, event_time_ms DESC NULLS LAST, service_name DESC NULLS LAST,
           level DESC NULLS LAST, correlation_id DESC NULLS LAST, message DESC NULLS LAST,
           status_code DESC NULLS LAST, status_class DESC NULLS LAST, latency_ms DESC NULLS LAST,
           region DESC NULLS LAST, endpoint DESC NULLS LAST, user_id DESC NULLS LAST,
           host DESC NULLS LAST, extra_json DESC NULLS LAST, hour DESC NULLS LAST) AS rn
  FROM (SELECT *, correlation_id || ':' || service_name || ':' || event_time_ms::VARCHAR || ':'
                  || md5(coalesce(message, '')) AS doc_id FROM archive_logs))
WHERE rn = 1
"""

_DOC_SELECT = ("doc_id, event_time_ms, timestamp, service_name, level, correlation_id, message, "
               "status_code, latency_ms, region, endpoint, user_id, extra_json")

TAIL_LOGS_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time_ms DESC, doc_id DESC)::INTEGER AS rank, {_DOC_SELECT}
FROM ({LOG_STORE_SQL}) ORDER BY event_time_ms DESC, doc_id DESC LIMIT 30
"""

PROCESSING_LAG_SQL = """
SELECT max_by(event_time_ms, (event_time_ms, doc_id, processing_ts_ms)) AS event_time_ms,
       max_by(CASE WHEN event_time_ms <> 0 AND processing_ts_ms <> 0
                   THEN processing_ts_ms - event_time_ms END,
              (event_time_ms, doc_id, processing_ts_ms)) AS processing_lag_ms
FROM (SELECT *, correlation_id || ':' || service_name || ':' || event_time_ms::VARCHAR || ':'
                || md5(coalesce(message, '')) AS doc_id FROM archive_logs)
"""

ERROR_TRACES_SQL = f"""
SELECT correlation_id,
       arg_min(service_name, (event_time_ms, doc_id)) FILTER (WHERE level = 'ERROR') AS first_error_service,
       min(event_time_ms) FILTER (WHERE level = 'ERROR') AS first_error_ms,
       count(*) FILTER (WHERE level = 'ERROR')::BIGINT AS error_count,
       count(*)::BIGINT AS span_count, list_sort(list(DISTINCT service_name)) AS services
FROM ({LOG_STORE_SQL}) WHERE correlation_id <> '-'
GROUP BY correlation_id HAVING count(*) FILTER (WHERE level = 'ERROR') > 0
"""

REQUEST_DURATIONS_SQL = f"""
SELECT correlation_id, min(event_time_ms) AS first_ms, max(event_time_ms) AS last_ms,
       max(event_time_ms) - min(event_time_ms) AS duration_ms, count(*)::BIGINT AS span_count,
       count(DISTINCT service_name)::BIGINT AS services
FROM ({LOG_STORE_SQL}) WHERE correlation_id <> '-' GROUP BY correlation_id
"""

SERVICE_CALL_EDGES_SQL = f"""
SELECT from_service, to_service, count(*)::BIGINT AS handoffs,
       count(DISTINCT correlation_id)::BIGINT AS requests
FROM (SELECT correlation_id, service_name AS to_service,
             lag(service_name) OVER (PARTITION BY correlation_id ORDER BY event_time_ms, doc_id)
               AS from_service
      FROM ({LOG_STORE_SQL}) WHERE correlation_id <> '-')
WHERE from_service IS NOT NULL AND from_service <> to_service
GROUP BY from_service, to_service
"""

SLOW_REQUESTS_SQL = f"""
WITH best AS (
  SELECT correlation_id, arg_max((latency_ms, status_code, level, event_time_ms), (latency_ms, doc_id)) AS b
  FROM ({LOG_STORE_SQL})
  WHERE service_name = 'api-gateway' AND correlation_id <> '-' AND status_code <> 0 AND latency_ms > 0
  GROUP BY correlation_id
)
SELECT row_number() OVER (ORDER BY b[1] DESC, correlation_id DESC)::INTEGER AS rank, correlation_id,
       b[1] AS latency_ms, b[2] AS status_code, b[3] AS level, b[4] AS event_time_ms
FROM best ORDER BY b[1] DESC, correlation_id DESC LIMIT 100
"""


def to_search_docs(sampled: DataFrame, spark: SparkSession) -> DataFrame:
    """Search documents of sampled logs: id, UTC event day (index name) and the document fields.

    Logs with arrival_ts also get their place in the arrival order.
    """
    place = ["arrival_ts", "topic", "partition", "offset"]
    return sampled.select(
        "doc_id", C.day_name("event_time_ms", spark).alias("day"), "timestamp", "event_time_ms",
        "service_name", "level", "correlation_id", "message", "status_code", "status_class",
        "latency_ms", "region", "endpoint", "user_id", "host", "processing_ts_ms",
        F.when(F.size("extra") > 0, F.col("extra")).alias("extra"),
        *([F.struct(*place).alias("arrival")] if place[0] in sampled.columns else []))


def upsert_log_store(docs: DataFrame) -> DataFrame:
    """One document per id; among repeats the newest processing time wins, then the latest arrival (a later write overwrites)."""
    order = [F.col(c).desc() for c in ("processing_ts_ms", "arrival") if c in docs.columns]
    newest = Window.partitionBy("doc_id").orderBy(*order)
    return docs.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn", "arrival")


TRACE_SUMMARY_SQL = f"""
SELECT correlation_id, count(*)::BIGINT AS span_count,
       list_sort(list(DISTINCT service_name)) AS services,
       list({{'event_time_ms': event_time_ms, 'service_name': service_name, 'level': level,
              'message': message, 'doc_id': doc_id}} ORDER BY event_time_ms, doc_id) AS events
FROM (SELECT *, row_number() OVER (PARTITION BY correlation_id ORDER BY event_time_ms, doc_id) AS rk
      FROM ({LOG_STORE_SQL}))
WHERE rk <= 200 GROUP BY correlation_id
"""

# The request with the most archived lines (other than '-'), ties to the smallest id.
_BUSIEST_REQUEST_SQL = """
SELECT correlation_id FROM archive_logs WHERE correlation_id <> '-'
GROUP BY correlation_id ORDER BY count(*) DESC, correlation_id LIMIT 1
"""

TRACE_REQUEST_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time_ms, doc_id)::INTEGER AS rank, {_DOC_SELECT}
FROM ({LOG_STORE_SQL}) WHERE correlation_id = ({_BUSIEST_REQUEST_SQL})
ORDER BY event_time_ms, doc_id LIMIT 200
"""

TRACE_ARCHIVE_SQL = f"""
SELECT event_time_ms, timestamp, service_name, level, message FROM archive_logs
WHERE correlation_id = ({_BUSIEST_REQUEST_SQL}) ORDER BY event_time_ms
"""

# Payments errors with a 5xx status, as the registry runs the keyword filter.
FILTER_LOGS_SQL = f"""
SELECT {_DOC_SELECT} FROM ({LOG_STORE_SQL})
WHERE service_name IN ('payments') AND level IN ('ERROR') AND status_code BETWEEN 500 AND 599
"""

# Messages with the word "timeout" or "declined", as the registry runs the word search.
SEARCH_MESSAGES_SQL = f"""
SELECT doc_id, message FROM ({LOG_STORE_SQL})
WHERE list_has_any(regexp_extract_all(lower(coalesce(message, '')), '[\\p{{L}}\\p{{N}}]+'),
                   ['timeout', 'declined'])
"""
