"""Compute per-customer alerts and alert state from a micro-batch of the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.exact import to_cents, from_cents
from holdfast.operators.customers import account_holders
from holdfast.operators.relational import (
    first_per_key,
    with_preceding_aggregates,
    splittable_join,
)
from holdfast.operators.scoring import IS_HIGH
from holdfast.operators.throughput import OFFSET_BLOCK


def get_high_risk_accounts(accounts: DataFrame, scores: DataFrame) -> DataFrame:
    """Return the accounts of HIGH-risk customers, with the account holder and churn score."""
    high_risk = scores.where(IS_HIGH).select("customer_id", "churn_score")
    return splittable_join(account_holders(accounts), high_risk, ["customer_id"])


def running_wire_totals(wires: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the customer's running total before and after each wire transfer, in offset order.

    ``totals`` holds each known customer's prior state: cumulative ``wire_cents`` and ``alerted``.
    """
    df = wires.withColumns({"sent": to_cents("amount"), "block": F.expr(OFFSET_BLOCK)})
    running = with_preceding_aggregates(
        df, ["customer_id"], ["block", "msg_offset"], sums=["sent"]
    )
    return splittable_join(running, totals, ["customer_id"]).select(
        *wires.columns,
        "alerted",
        from_cents("wire_cents + sent_before").alias("total_before"),
        from_cents("wire_cents + sent_before + sent").alias("wire_total"),
    )


def find_first_threshold_crossings(
    running_totals: DataFrame, threshold: float
) -> DataFrame:
    """Return the first wire that takes each unalerted customer's total above ``threshold``."""
    crossings = running_totals.where(
        f"NOT alerted AND {_crosses_threshold_sql(threshold)}"
    )
    return first_per_key(crossings, ["customer_id"], [F.asc("msg_offset")])


def closing_totals(running_totals: DataFrame, threshold: float) -> DataFrame:
    """Return each customer's ``wire_cents`` and ``alerted`` state at the end of the batch."""
    return running_totals.groupBy("customer_id").agg(
        to_cents("max_by(wire_total, msg_offset)").alias("wire_cents"),
        F.expr(f"any(alerted OR {_crosses_threshold_sql(threshold)}) AS alerted"),
    )


def _crosses_threshold_sql(threshold: float) -> str:
    return f"(total_before <= {threshold} AND wire_total > {threshold})"
