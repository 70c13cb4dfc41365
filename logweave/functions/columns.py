"""Column expressions shared by the batch and streaming jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Levels the validator accepts, compared after upper-casing.
VALID_LEVELS = ("DEBUG", "INFO", "WARN", "WARNING", "ERROR")
# ISO-8601 instant accepted by the validator: date, 'T', time with seconds,
# an optional 1-9 digit fraction, then 'Z' or a +hh:mm / -hh:mm offset.
# '\z' so a trailing newline does not slip through.
ISO_INSTANT = r"(?i)^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)\z"


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """Null or empty, with no trimming."""
    return F.coalesce(col_or(c), F.lit("")) == F.lit("")


def mask_digits(c: Column | str) -> Column:
    """Replace every ASCII digit with '*', keeping length and other characters."""
    return F.regexp_replace(col_or(c), "[0-9]", "*")


def status_class(status: Column | str) -> Column:
    s = col_or(status)
    return (F.when((s >= 200) & (s <= 299), "2xx")
            .when((s >= 300) & (s <= 399), "3xx")
            .when((s >= 400) & (s <= 499), "4xx")
            .when((s >= 500) & (s <= 599), "5xx")
            .otherwise("none"))


def is_error(level: Column | str) -> Column:
    return col_or(level) == "ERROR"


def is_warn(level: Column | str) -> Column:
    return col_or(level).isin("WARN", "WARNING")


def event_time_ms(ts_text: Column | str) -> Column:
    """Epoch milliseconds of a strict ISO-8601 instant, fraction truncated; null if invalid.

    The pattern guard rejects what Spark's cast would otherwise accept (date-only
    text, a space for 'T', no zone); upper-casing lets 't' and 'z' parse.
    """
    t = col_or(ts_text)
    return F.when(t.rlike(ISO_INSTANT), F.unix_millis(F.upper(t).try_cast("timestamp")))


def md5_hex(text: Column | str) -> Column:
    return F.md5(F.coalesce(col_or(text), F.lit("")).cast("binary"))


def doc_id(correlation_id="correlation_id", service_name="service_name",
           event_ms="event_time_ms", message="message") -> Column:
    """Search-document id: cid ':' service ':' event ms ':' md5 hex of the message."""
    return F.concat_ws(":", col_or(correlation_id), col_or(service_name),
                       col_or(event_ms).cast("string"), md5_hex(message))


def keep_sample(key: Column, keep: float) -> Column:
    """True when the first 8 hex digits of md5(key), as an unsigned integer, are below keep * 2^32."""
    prefix = F.conv(F.substring(F.md5(key.cast("binary")), 1, 8), 16, 10).cast("long")
    return prefix < F.lit(float(keep) * 4294967296.0)


def session_zone(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.session.timeZone")


def utc_text(ms: Column | str, pattern: str, spark: SparkSession) -> Column:
    """Format epoch milliseconds in UTC, whatever the session time zone."""
    ts = F.timestamp_millis(col_or(ms))
    zone = session_zone(spark)
    if zone not in ("UTC", "Etc/UTC", "Z", "GMT", "+00:00"):
        ts = F.to_utc_timestamp(ts, zone)
    return F.date_format(ts, pattern)


def hour_folder(ms: Column | str, spark: SparkSession) -> Column:
    """Archive folder name yyyy-MM-dd--HH of a UTC instant."""
    return utc_text(ms, "yyyy-MM-dd--HH", spark)


def day_name(ms: Column | str, spark: SparkSession) -> Column:
    """Log-store day name yyyy.MM.dd of a UTC instant."""
    return utc_text(ms, "yyyy.MM.dd", spark)


def floor_ms(ms: Column | str, width_ms: int) -> Column:
    """Epoch-aligned floor of epoch milliseconds to a multiple of width_ms."""
    m = col_or(ms)
    return m - F.pmod(m, F.lit(width_ms))


def ms_to_ts(ms: Column | str) -> Column:
    return F.timestamp_millis(col_or(ms))


def sorted_json_map(m: Column | str) -> Column:
    """JSON object of a string map with keys in ascending order; null when empty or null."""
    c = col_or(m)
    ordered = F.map_from_entries(F.array_sort(F.map_entries(c)))
    return F.when(F.size(c) > 0, F.to_json(ordered))


def clean_detail(text: Column | str, limit: int = 500) -> Column:
    """Dead-letter detail: double quotes to single, newlines to spaces, at most `limit` characters."""
    return F.substring(F.translate(col_or(text), '"\n', "' "), 1, limit)


def round_half_even_index(q: float, n: Column) -> Column:
    """Zero-based rank min(n - 1, round_half_even(q * (n - 1)))."""
    return F.least(n - 1, F.bround(F.lit(q) * (n - 1), 0).cast("long"))
