"""Balance exposure by risk tier and adviser briefings for high-risk customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.bank import IS_ERROR, IS_WIRE, Bank
from holdfast.functions.exact import to_cents, from_cents
from holdfast.functions.times import TICK
from holdfast.operators.customers import join_account_holders
from holdfast.operators.relational import ascending, first_per_key
from holdfast.operators.scoring import IS_HIGH


def balance_at_risk(accounts: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate holdings, customer counts and balances by risk tier and product.

    A joint account counts in full for each holder. Rows are deduplicated by account and holder,
    keeping the highest balance.
    """
    balance_order = [F.desc_nulls_last("available_balance"), *ascending("product_code")]
    per_customer = (
        first_per_key(accounts, ["account_id", "customer_id"], balance_order)
        .groupBy("customer_id", "product_code")
        .agg(
            F.expr("count(*) AS holdings"),
            F.sum(to_cents("available_balance")).alias("balance"),
        )
    )
    return (
        per_customer.join(scores, "customer_id")
        .groupBy("risk_class", "product_code")
        .agg(
            F.expr("sum(holdings) AS holdings"),
            F.expr("count(*) AS customers"),
            from_cents("sum(balance)").alias("total_balance"),
        )
    )


def high_risk_briefing(bank: Bank, scores: DataFrame, as_of: datetime) -> DataFrame:
    """Return each HIGH-risk customer's latest wire, app error and support case up to ``as_of``."""
    snapshot = bank.during(end=as_of + TICK)
    wires = snapshot.transactions.where(IS_WIRE).selectExpr(
        "account_id", "posting_date AS last_wire_at", "amount AS last_wire_amount"
    )
    errors = snapshot.logs.where(IS_ERROR).selectExpr(
        "customer_id",
        "event_timestamp AS last_error_at",
        "error_code AS last_error_code",
    )
    cases = snapshot.cases.selectExpr(
        "customer_id",
        "open_timestamp AS last_case_at",
        "category AS last_case_category",
    )
    wire_order = [F.desc("last_wire_at"), F.desc("last_wire_amount")]
    wires = join_account_holders(
        first_per_key(wires, ["account_id"], wire_order), bank.accounts
    )

    briefing = scores.where(IS_HIGH).select("customer_id", "churn_score")
    for facts, order in (
        (wires.drop("account_id"), wire_order),
        (errors, [F.desc("last_error_at"), *ascending("last_error_code")]),
        (cases, [F.desc("last_case_at"), *ascending("last_case_category")]),
    ):
        latest = first_per_key(facts, ["customer_id"], order)
        briefing = briefing.join(latest, "customer_id", "left")
    return briefing
