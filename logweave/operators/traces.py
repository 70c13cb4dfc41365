"""Request-level questions over the log store: failures, durations, hand-offs, slow requests.

All of them group documents by correlation id.  The shared id '-' ("no
request in scope") is excluded, and every aggregate is either mergeable or
bounded per request (a set of service names), so partial aggregation runs
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.archive_reports import exact_quantile
from logweave.operators.triage import message_pattern
from logweave.session import materialize

NO_REQUEST = "-"
GATEWAY = "api-gateway"
SLOW_DEFAULT_K = 100
SLOW_SHARE = 0.05
# Hand-off detection orders each request's documents within time slices of
# this width, then stitches consecutive slices, so no request is sorted in one piece.
HANDOFF_SLICE_MS = 60_000


def _requests(store: DataFrame) -> DataFrame:
    return store.filter(F.col("correlation_id") != NO_REQUEST)


def error_traces(store: DataFrame) -> DataFrame:
    """Requests with at least one ERROR: first failing service and time, counts and services."""
    is_err = F.col("level") == "ERROR"
    first = F.min(F.when(is_err, F.struct("event_time_ms", "doc_id", "service_name")))
    g = _requests(store).groupBy("correlation_id").agg(
        first.alias("_first"),
        F.count_if(is_err).alias("error_count"),
        F.count(F.lit(1)).alias("span_count"),
        F.array_sort(F.collect_set("service_name")).alias("services"))
    return g.filter(F.col("error_count") > 0).select(
        "correlation_id", F.col("_first.service_name").alias("first_error_service"),
        F.col("_first.event_time_ms").alias("first_error_ms"), "error_count", "span_count",
        "services")


def request_durations(store: DataFrame) -> DataFrame:
    """Per request: first and last event time, the span between them, documents and services."""
    g = _requests(store).groupBy("correlation_id").agg(
        F.min("event_time_ms").alias("first_ms"), F.max("event_time_ms").alias("last_ms"),
        F.count(F.lit(1)).alias("span_count"),
        F.size(F.collect_set("service_name")).cast("bigint").alias("services"))
    return g.select("correlation_id", "first_ms", "last_ms",
                    (F.col("last_ms") - F.col("first_ms")).alias("duration_ms"),
                    "span_count", "services")


def service_call_edges(store: DataFrame, slice_ms: int = HANDOFF_SLICE_MS) -> DataFrame:
    """How often each service is followed by a different one within a request.

    Consecutive pairs inside a (request, time slice) come from a window over
    that slice; the pair that crosses from one non-empty slice to the next
    comes from the slices' last and first documents.  A hot request is thus
    spread over as many tasks as it has slices.
    """
    docs = (_requests(store)
            .select("correlation_id", "event_time_ms", "doc_id", "service_name")
            .withColumn("_slice", F.col("event_time_ms") - F.pmod("event_time_ms", F.lit(slice_ms))))
    within = Window.partitionBy("correlation_id", "_slice").orderBy("event_time_ms", "doc_id")
    inner = (docs.withColumn("from_service", F.lag("service_name").over(within))
             .select("correlation_id", "from_service",
                     F.col("service_name").alias("to_service")))
    ends = docs.groupBy("correlation_id", "_slice").agg(
        F.min(F.struct("event_time_ms", "doc_id", "service_name")).alias("_first"),
        F.max(F.struct("event_time_ms", "doc_id", "service_name")).alias("_last"))
    across = Window.partitionBy("correlation_id").orderBy("_slice")
    boundary = (ends.withColumn("from_service", F.lag("_last.service_name").over(across))
                .select("correlation_id", "from_service",
                        F.col("_first.service_name").alias("to_service")))
    pairs = (inner.unionByName(boundary)
             .filter(F.col("from_service").isNotNull()
                     & (F.col("from_service") != F.col("to_service"))))
    per_request = pairs.groupBy("from_service", "to_service", "correlation_id").agg(
        F.count(F.lit(1)).alias("n"))
    return per_request.groupBy("from_service", "to_service").agg(
        F.sum("n").alias("handoffs"), F.count(F.lit(1)).alias("requests"))


def _closes_request() -> Column:
    """True for the gateway's lines that give a request's end-to-end latency."""
    return (F.col("service_name") == GATEWAY) & (F.col("status_code") != 0) & (F.col("latency_ms") > 0)


def slow_requests(store: DataFrame, k: int = SLOW_DEFAULT_K) -> DataFrame:
    """The k slowest requests by the gateway's closing line, ranked from 1."""
    candidates = _requests(store).filter(_closes_request())
    best = candidates.groupBy("correlation_id").agg(
        F.max(F.struct("latency_ms", "doc_id", "status_code", "level", "event_time_ms"))
        .alias("b"))
    flat = best.select("correlation_id", F.col("b.latency_ms").alias("latency_ms"),
                       F.col("b.status_code").alias("status_code"), F.col("b.level").alias("level"),
                       F.col("b.event_time_ms").alias("event_time_ms"))
    order = [F.col("latency_ms").desc(), F.col("correlation_id").desc()]
    top = flat.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "correlation_id", "latency_ms", "status_code", "level",
                         "event_time_ms")


def latency_breakdown(store: DataFrame, slow_share: float = SLOW_SHARE) -> DataFrame:
    """Where requests spend their time: each downstream service's share, for the slowest requests and the rest.

    A request's total is the greatest latency of the gateway's closing lines,
    and a service's time the greatest latency it logged for the request.  The
    band is 'slow' from the total at the upper `slow_share` of requests on.
    """
    times = materialize(_requests(store).groupBy("correlation_id", "service_name").agg(
        F.max("latency_ms").alias("time"), F.max(F.when(_closes_request(), F.col("latency_ms"))).alias("total")))
    totals = times.filter(F.col("total").isNotNull()).select("correlation_id", "total")
    limit = exact_quantile(totals, [], "total", 1 - slow_share, "limit").first()
    band = F.when(F.col("total") >= F.lit(limit[0] if limit else None), "slow").otherwise("other").alias("band")
    banded = totals.select("correlation_id", "total", band)
    whole = banded.groupBy("band").agg(F.sum("total").alias("_whole"))
    spent = times.filter((F.col("service_name") != GATEWAY) & (F.col("time") > 0)).drop("total")
    parts = spent.join(banded, "correlation_id").groupBy("band", "service_name").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("time").alias("mean_ms"), F.sum("time").alias("_spent"))
    return parts.join(whole, "band").select("band", "service_name", "requests", "mean_ms",
                                            (F.lit(100.0) * F.col("_spent") / F.col("_whole")).alias("share_pct"))


def _moves(store: DataFrame, slice_ms: int) -> DataFrame:
    """Every move from one log message of a request to the next, the way in and the way out included.

    A step is a service and a message pattern; the marks before the first and
    after the last step have nulls in both.  at orders the moves of a request.
    """
    docs = (_requests(store).select("correlation_id", F.floor(F.col("event_time_ms") / slice_ms).alias("_slice"),
                                    F.struct("event_time_ms", "doc_id").alias("at"),
                                    F.struct("service_name", message_pattern().alias("pattern")).alias("step")))
    mark = F.struct(F.lit(None).cast("string").alias("service_name"), F.lit(None).cast("string").alias("pattern"))
    within = Window.partitionBy("correlation_id", "_slice").orderBy("at")
    inner = (docs.select("correlation_id", F.lit(False).alias("last"), "at", F.lag("step").over(within).alias("origin"), "step")
             .filter(F.col("origin").isNotNull()))
    ends = docs.groupBy("correlation_id", "_slice").agg(F.min(F.struct("at", "step")).alias("a"), F.max(F.struct("at", "step")).alias("z"))
    across = Window.partitionBy("correlation_id").orderBy("_slice")
    entered = ends.select("correlation_id", F.lit(False).alias("last"), "a.at", F.coalesce(F.lag("z.step").over(across), mark).alias("origin"), "a.step")
    left = (ends.groupBy("correlation_id").agg(F.max("z").alias("z"))
            .select("correlation_id", F.lit(True).alias("last"), "z.at", F.col("z.step").alias("origin"), mark.alias("step")))
    return inner.unionByName(entered).unionByName(left)


def unusual_requests(store: DataFrame, slice_ms: int = HANDOFF_SLICE_MS) -> DataFrame:
    """Score every request by how rarely its sequence of log messages occurs.

    The surprise of a move from one message pattern to the next is minus the
    logarithm of its share among all moves from there, over all requests.
    Requests get the mean and the greatest surprise of their moves, and the
    step that the most surprising move leads to (the earliest of equals; null
    if it is the end of the request).  DEBUG logs are stored only in part and
    do not count.  Moves are found in time slices, as hand-offs are.
    """
    moves = materialize(_moves(store.filter(F.col("level") != "DEBUG"), slice_ms)
                        .groupBy("correlation_id", "origin", "step")
                        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("last", "at")).alias("first")))
    pairs = moves.groupBy("origin", "step").agg(F.sum("n").alias("taken"))
    origins = pairs.groupBy("origin").agg(F.sum("taken").alias("all"))
    shares = pairs.join(origins, "origin").select("origin", "step", (F.col("taken") / F.col("all")).alias("share"))
    surprise = -F.log("share") + F.lit(0.0)
    g = moves.join(shares, ["origin", "step"]).groupBy("correlation_id").agg(
        (F.sum("n") - 1).alias("steps"), (F.sum(F.col("n") * surprise) / F.sum("n")).alias("score"),
        F.max(surprise).alias("max_surprise"), F.min(F.struct("share", "first", "step")).alias("rare"))
    return g.select("correlation_id", "steps", "score", "max_surprise", F.col("rare.step.service_name").alias("rare_service"),
                    F.col("rare.step.pattern").alias("rare_pattern"))
