"""Arithmetic on timezone-naive UTC timestamps (``TIMESTAMP_NTZ``).

Spark's ``date_trunc``, ``date_format`` and ``unix_seconds`` convert naive timestamps through the
session time zone, which shifts them during daylight-saving transitions. These expressions do not.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp resolution.
TICK = timedelta(microseconds=1)

GRAINS = ("hour", "day", "week", "month", "quarter", "year")

# The bucket origin is a midnight before any real timestamp, so bucket indexes are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to naive UTC. Naive inputs are assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def to_ticks(timestamp: datetime) -> int:
    """Convert ``timestamp`` to a sortable integer: microseconds since ``datetime.min``."""
    return (as_utc(timestamp) - datetime.min) // TICK


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a ``TIMESTAMP_NTZ`` literal."""
    return F.expr(_timestamp_sql(timestamp))


def in_time_range(
    column: str, start: datetime | None = None, end: datetime | None = None
) -> Column:
    """Return a predicate for ``start <= column < end``. Either bound may be omitted."""
    bounds = ((">=", start), ("<", end))
    predicates = [
        f"{column} {operator} {_timestamp_sql(bound)}"
        for operator, bound in bounds
        if bound
    ]
    return F.expr(" AND ".join(predicates) or "true")


def time_bucket_index(column: str, width: timedelta) -> Column:
    """Return a timestamp's bucket index. Buckets span whole seconds from a midnight origin."""
    return F.expr(
        f"CAST({column} - {_ORIGIN} AS BIGINT) div {int(width.total_seconds())}"
    )


def time_bucket_start(column: str, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index; the inverse of ``time_bucket_index``."""
    return F.expr(
        f"{_ORIGIN} + INTERVAL '{int(width.total_seconds())}' SECOND * {column}"
    )


def period_start(column: str, grain: str) -> Column:
    """Truncate a timestamp to the start of its calendar period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    day = F.to_date(column)
    if grain == "hour":
        return day.cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(column))
    return (day if grain == "day" else F.trunc(day, grain)).cast("timestamp_ntz")


def format_timestamp_millis(column: str) -> Column:
    """Format a timestamp like ``2024-01-31 09:05:00.250``, truncating to milliseconds."""
    text = F.col(column).cast("string")
    with_decimal_point = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit("."))
    )
    return F.rpad(with_decimal_point, len("2024-01-31 09:05:00.250"), "0")


def _timestamp_sql(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{as_utc(timestamp).isoformat(' ')}'"
