"""Feed metrics: flush sizes, lateness, transaction volume and error rates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.bank import IS_ERROR
from holdfast.functions.exact import exact_sum
from holdfast.functions.times import time_bucket_index, time_bucket_start
from holdfast.operators.events import ROUTES
from holdfast.operators.materialize import checkpointed
from holdfast.operators.relational import with_preceding_aggregates

# Offsets are unique, so each block contains at most 2**18 messages.
OFFSET_BLOCK = "shiftright(msg_offset, 18)"

# Exclusive upper bound on the delay for each lateness band.
LATENESS_BANDS = {
    "early": timedelta(0),
    "within 5 minutes": timedelta(minutes=5),
    "within an hour": timedelta(hours=1),
    "within a day": timedelta(days=1),
    "within 30 days": timedelta(days=30),
}


def flush_counts(decoded: DataFrame, interval: timedelta, flush_rows: int) -> DataFrame:
    """Count accepted messages per flush and route, with a running total.

    Messages are grouped by arrival time into buckets of ``interval``, and each bucket is split in
    offset order into flushes of ``flush_rows``. Neither a skewed bucket nor the running total
    requires sorting all of its rows in a single task.
    """
    accepted = checkpointed(
        decoded.where("reason IS NULL").select(
            time_bucket_index("received_at", interval).alias("slot"),
            "msg_offset",
            "route",
        )
    ).selectExpr("*", f"{OFFSET_BLOCK} AS block", "1 AS messages")
    numbered = with_preceding_aggregates(
        accepted, ["slot"], ["block", "msg_offset"], sums=["messages"]
    )
    route_counts = {
        f"{route.lower()}_rows": f"count_if(route = '{route}')" for route in ROUTES
    }
    flushes = numbered.groupBy(
        time_bucket_start("slot", interval).alias("slot_start"),
        F.expr(f"int(messages_before div {flush_rows} + 1) AS flush_no"),
    ).agg(
        F.expr("count(*) AS messages"),
        *(F.expr(f"{count_sql} AS {name}") for name, count_sql in route_counts.items()),
    )
    flushes = checkpointed(flushes).withColumn(
        "hour", time_bucket_index("slot_start", timedelta(hours=1))
    )
    order_by = ["hour", "slot_start", "flush_no"]
    return with_preceding_aggregates(
        flushes, [], order_by, sums=["messages"]
    ).selectExpr(
        "slot_start",
        "flush_no",
        *route_counts,
        "messages_before + messages AS running_total",
    )


def feed_lateness(decoded: DataFrame) -> DataFrame:
    """Summarize accepted transactions and logs by the delay from event time to arrival.

    Messages delayed by more than five minutes have missed a refresh. Those beyond the last band
    (``later``) are too old to affect any score.
    """
    time_columns = {
        route: spec.event_time for route, spec in ROUTES.items() if spec.event_time
    }
    when_clauses = " ".join(
        f"WHEN '{route}' THEN record.{col}" for route, col in time_columns.items()
    )
    delays = decoded.where(
        F.isnull("reason") & F.col("route").isin(*time_columns)
    ).selectExpr("route", f"received_at - CASE route {when_clauses} END AS delay")
    bands = [
        F.when(F.col("delay") < limit, name) for name, limit in LATENESS_BANDS.items()
    ]
    counts = delays.groupBy(
        "route", F.coalesce(*bands, F.lit("later")).alias("lateness")
    ).agg(
        F.expr("count(*) AS messages"),
        F.expr("double(CAST(max(delay) AS DECIMAL(20, 6))) AS longest_seconds"),
    )
    return counts.selectExpr(
        "*", "messages / sum(messages) OVER (PARTITION BY route) AS share"
    )


def transaction_windows(
    transactions: DataFrame, duration: str = "5 minutes"
) -> DataFrame:
    """Compute the count, total and maximum amount per tumbling window and transaction code."""
    windows = transactions.groupBy(
        F.window("posting_date", duration), "transaction_code"
    ).agg(
        F.expr("count(*) AS txn_count"),
        exact_sum("amount").alias("total_amount"),
        F.expr("max(amount) AS max_amount"),
    )
    return _by_window_start(windows)


def error_rates(
    logs: DataFrame, duration: str = "1 hour", slide: str = "15 minutes"
) -> DataFrame:
    """Compute the log count, error count and error rate per sliding window and device OS."""
    windows = logs.groupBy(
        F.window("event_timestamp", duration, slide), "device_os"
    ).agg(
        F.expr("count(*) AS log_count"),
        F.expr(f"count_if({IS_ERROR}) AS error_count"),
        F.expr(f"count_if({IS_ERROR}) / count(*) AS error_rate"),
    )
    return _by_window_start(windows)


def _by_window_start(windows: DataFrame) -> DataFrame:
    return windows.selectExpr("window.start AS window_start", "* EXCEPT (window)")
