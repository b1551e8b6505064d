"""Customer activity around key events: wire transfers, support cases and retention emails."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.bank import IS_ERROR, IS_WIRE, Bank
from holdfast.functions.exact import to_cents, from_cents
from holdfast.functions.times import TICK, timestamp_literal
from holdfast.operators.customers import filter_by_customers, join_account_holders
from holdfast.operators.relational import union_by_name
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules
from holdfast.operators.timeline import (
    accumulate_deltas,
    disjoint_intervals,
    intervals_to_deltas,
    aggregates_as_of,
    filter_near_timestamps,
)

ERROR_LOOKBACK = timedelta(hours=24)


def wire_threshold_crossings(
    bank: Bank, rules: ScoringRules = STANDARD_RULES
) -> DataFrame:
    """Return each time a registered customer's rolling wire total rose above the threshold.

    Wires with the same timestamp are summed first. A customer can cross the threshold again once
    older wires have left the window.
    """
    threshold = rules.signal("wire").threshold
    per_timestamp = (
        bank.transactions.where(IS_WIRE)
        .groupBy("account_id", "posting_date")
        .agg(F.sum(to_cents("amount")).alias("total"))
    )
    wires = join_account_holders(
        per_timestamp, filter_by_customers(bank.accounts, bank.customers)
    )
    posted_at = F.col("posting_date")
    deltas = intervals_to_deltas(
        wires, posted_at, posted_at + (rules.window + TICK), ["total"], ["posting_date"]
    )
    deltas = deltas.selectExpr(
        "customer_id", "at", "total", "if(at = posting_date, total, 0) AS sent"
    )
    totals = accumulate_deltas(deltas, ["total", "sent"]).where("sent > 0")
    return totals.select(
        "customer_id",
        F.expr("at AS crossed_at"),
        from_cents("total_before + total - sent").alias("total_before"),
        from_cents("total_before + total").alias("wire_total"),
    ).where(f"total_before <= {threshold} AND wire_total > {threshold}")


def with_recent_errors(
    events: DataFrame, errors: DataFrame, lookback: timedelta = ERROR_LOOKBACK
) -> DataFrame:
    """Add the customer's error statistics for the inclusive window ``[at - lookback, at]``.

    ``error_count`` is the number of error rows. ``last_error_at`` and ``last_error_code`` describe
    the latest error, with ties broken by the smallest code, and are null if there are no errors.
    """
    per_timestamp = errors.groupBy("customer_id", "event_timestamp").agg(
        F.expr("count(*) AS error_count"),
        F.expr("struct(event_timestamp AS at, min(error_code) AS code) AS latest"),
    )
    logged_at = F.col("event_timestamp")
    deltas = intervals_to_deltas(
        per_timestamp,
        logged_at,
        logged_at + (lookback + TICK),
        ["error_count"],
        ["latest"],
    )
    return aggregates_as_of(events, deltas, ["error_count"], ["latest"]).selectExpr(
        *events.columns,
        "error_count",
        "if(error_count > 0, latest.at, NULL) AS last_error_at",
        "if(error_count > 0, latest.code, NULL) AS last_error_code",
    )


def errors_before_cases(
    cases: DataFrame, logs: DataFrame, lookback: timedelta = ERROR_LOOKBACK
) -> DataFrame:
    """Summarize the app errors preceding each support case. Exact duplicates count once."""
    case_events = cases.selectExpr("case_id", "customer_id", "open_timestamp AS at")
    errors = filter_near_timestamps(
        logs.where(IS_ERROR), "event_timestamp", case_events, before=lookback
    )
    enriched = with_recent_errors(case_events.distinct(), errors.distinct(), lookback)
    return enriched.withColumnsRenamed(
        {"at": "open_timestamp", "error_count": "errors_24h"}
    )


def intervention_effect(
    contacts: DataFrame, bank: Bank, as_of: datetime, days: int = 7
) -> DataFrame:
    """Compare wire totals, active days and support cases before and after each contact.

    Contacts without a timestamp are skipped. Both windows include their start and exclude their
    end. ``week_complete`` indicates whether the post-contact window had ended by ``as_of``.
    """
    window = timedelta(days=days)
    sent_at = F.col("created_at")
    window_ends = F.create_map(
        F.lit("before"), sent_at, F.lit("after"), sent_at + window
    )
    lookups = contacts.where(sent_at.isNotNull()).select(
        "intervention_id",
        "customer_id",
        (sent_at + window <= timestamp_literal(as_of)).alias("week_complete"),
        F.explode(window_ends).alias("side", "at"),
    )
    metrics = ["wire_out", "active_days", "cases"]
    intervals = filter_by_customers(
        _activity_intervals(bank, window), contacts.select("customer_id").distinct()
    )
    totals = aggregates_as_of(
        lookups,
        intervals_to_deltas(intervals, F.col("start"), F.col("end"), metrics),
        metrics,
    )
    pivoted = totals.groupBy("intervention_id", "customer_id").agg(
        *(
            F.expr(f"max(if(side = '{side}', {metric}, NULL)) AS {metric}_{side}")
            for metric in metrics
            for side in ("before", "after")
        ),
        F.expr("every(week_complete) AS week_complete"),
    )
    return pivoted.withColumns(
        {name: from_cents(name) for name in ("wire_out_before", "wire_out_after")}
    )


def _activity_intervals(bank: Bank, window: timedelta) -> DataFrame:
    """Return the intervals during which wires, active days and cases are in the trailing window."""

    def interval_bounds(first_at, last_at):
        return (first_at + TICK).alias("start"), (last_at + (window + TICK)).alias(
            "end"
        )

    posted_at = F.col("posting_date")
    opened_at = F.col("open_timestamp")
    wires = (
        bank.transactions.where(IS_WIRE)
        .groupBy("account_id", *interval_bounds(posted_at, posted_at))
        .agg(F.sum(to_cents("amount")).alias("wire_out"))
    )
    active_days = bank.logs.groupBy(
        "customer_id", F.to_date("event_timestamp").alias("day")
    ).agg(
        *interval_bounds(F.min("event_timestamp"), F.max("event_timestamp")),
        F.expr("1 AS active_days"),
    )
    cases = disjoint_intervals(
        bank.cases, "case_id", opened_at + TICK, opened_at + (window + TICK)
    )
    return union_by_name(
        [
            join_account_holders(wires, bank.accounts).drop("account_id"),
            active_days.drop("day"),
            cases.withColumn("cases", F.lit(1)),
        ]
    )
