"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(part: Column | str, total: Column | str) -> Column:
    """part / total as a double; null (not an error) when total is zero or null."""
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.try_divide(p.cast("double"), t.cast("double"))


def utc_hour_start(ts: Column | str) -> Column:
    """The start of the UTC clock hour of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / 3600) * 3600)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / 86400).cast("int"))
