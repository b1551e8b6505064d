"""Point-in-time aggregates over trailing windows, without a range join.

A range join of a customer's facts and lookup timestamps grows with the product of their counts.
Instead, each fact becomes two *deltas*, one when it enters the window and one when it leaves. The
aggregate at a timestamp is the running sum of the deltas up to that point.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.times import time_bucket_index
from holdfast.operators.relational import (
    with_preceding_aggregates,
    splittable_join,
    union_by_name,
)

# Bounds per-customer sorts: a task sorts at most one block of this duration, or one row per block.
_BLOCK = timedelta(hours=1)


def filter_near_timestamps(
    rows: DataFrame,
    time_col: str,
    timestamps: DataFrame,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> DataFrame:
    """Prefilter rows to those whose ``time_col`` is near one of their customer's ``timestamps``.

    Each timestamp defines the range ``[at - before, at + after]``. Ranges are merged into one per
    customer and calendar day to avoid join fan-out, so some rows between two ranges are also kept.
    """
    daily_bounds = (
        _explode_range_days(timestamps, before, after)
        .groupBy("customer_id", "day")
        .agg(F.min("first").alias("earliest"), F.max("last").alias("latest"))
    )
    joined = splittable_join(
        rows.withColumn("day", F.to_date(time_col)),
        daily_bounds,
        ["customer_id", "day"],
    )
    return joined.where(f"{time_col} BETWEEN earliest AND latest").select(*rows.columns)


def collect_days_in_range(
    timestamps: DataFrame,
    before: timedelta = timedelta(0),
    after: timedelta = timedelta(0),
) -> list[date]:
    """Collect the distinct calendar days that overlap any ``[at - before, at + after]`` range."""
    days = _explode_range_days(timestamps, before, after).select("day").distinct()
    return [row.day for row in days.where("year(day) BETWEEN 1 AND 9999").collect()]


def intervals_to_deltas(
    rows: DataFrame,
    start: Column,
    end: Column,
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Emit two deltas per row, adding ``sum_cols`` at ``start`` and subtracting them at ``end``.

    ``max_cols`` are passed through unchanged.
    """
    endpoints = F.array(
        F.struct(start.alias("at"), F.expr("1 AS direction")),
        F.struct(end.alias("at"), F.expr("-1 AS direction")),
    )
    delta_exprs = [f"direction * {name} AS {name}" for name in sum_cols]
    exploded = rows.select("customer_id", *sum_cols, *max_cols, F.inline(endpoints))
    return exploded.selectExpr("customer_id", "at", *delta_exprs, *max_cols)


def disjoint_intervals(
    rows: DataFrame, item_col: str, start: Column, end: Column
) -> DataFrame:
    """Convert each item's intervals into non-overlapping intervals with the same coverage.

    The number of intervals active at a timestamp is the distinct item count in the window. Input
    intervals must have equal length, of at least one day. An item's intervals that start on the
    same day therefore overlap and are merged first, so the window function processes one row per
    day regardless of how often the item repeats.
    """
    daily = rows.groupBy("customer_id", item_col, F.to_date(start)).agg(
        F.min(start).alias("start"), F.max(end).alias("end")
    )
    previous_end = F.lag("end").over(
        Window.partitionBy("customer_id", item_col).orderBy("start")
    )
    return daily.select(
        "customer_id", F.greatest("start", previous_end).alias("start"), "end"
    )


def accumulate_deltas(
    deltas: DataFrame, sum_cols: Sequence[str], max_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate deltas per customer and ``at``, with preceding aggregates in ``<column>_before``."""
    net_deltas = deltas.groupBy("customer_id", "at").agg(
        *(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_cols),
        *(F.expr(f"max({name}) AS {name}") for name in max_cols),
    )
    bucketed = net_deltas.withColumn("block", time_bucket_index("at", _BLOCK))
    return with_preceding_aggregates(
        bucketed, ["customer_id"], ["block", "at"], sum_cols, max_cols
    ).drop("block")


def aggregates_as_of(
    lookups: DataFrame,
    deltas: DataFrame,
    sum_cols: Sequence[str],
    max_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the customer's running sums and maxima as of ``at`` (inclusive) to each lookup row."""
    markers = lookups.selectExpr("customer_id", "at", "at AS probed_at")
    max_cols = [*max_cols, "probed_at"]
    running_aggregates = accumulate_deltas(
        union_by_name([deltas, markers]), sum_cols, max_cols
    ).selectExpr(
        "customer_id",
        "at",
        *(f"{name}_before + {name} AS {name}" for name in sum_cols),
        *(f"greatest({name}_before, {name}) AS {name}" for name in max_cols),
    )
    as_of_values = running_aggregates.where("probed_at = at").drop("probed_at")
    return splittable_join(lookups, as_of_values, ["customer_id", "at"])


def _explode_range_days(
    timestamps: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    ranges = timestamps.withColumns(
        {"first": F.col("at") - before, "last": F.col("at") + after}
    )
    return ranges.withColumn(
        "day", F.explode(F.sequence(F.to_date("first"), F.to_date("last")))
    )
