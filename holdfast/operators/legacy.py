"""Reproduce the features and scores of the legacy five-table join for migration reconciliation.

That join fans out each transaction across its holder's customer, account, log and case rows, which
inflates both monetary totals. This module multiplies by the fan-out instead of running the join.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.bank import Bank
from holdfast.functions.times import timestamp_literal
from holdfast.operators.features import (
    FEATURES,
    WINDOW,
    account_totals,
    customer_totals,
    features_from_totals,
)
from holdfast.operators.relational import splittable_join
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules, score_features

_MONEY_COLUMNS = ("spend_cents", "wire_cents")


def legacy_features(
    bank: Bank, as_of: datetime, window: timedelta = WINDOW
) -> DataFrame:
    """Build the feature table with both monetary totals inflated by the legacy join fan-out."""
    features = features_from_totals(
        _apply_join_fanout(_compute_totals(bank, as_of - window))
    )
    return features.withColumn("computed_at", timestamp_literal(as_of))


def compare_with_legacy(
    bank: Bank, as_of: datetime, rules: ScoringRules = STANDARD_RULES
) -> DataFrame:
    """Compute each customer's legacy and corrected score and risk tier in a single pass."""

    def with_score(totals: DataFrame, alias: str) -> DataFrame:
        features = totals.withColumns(
            {column: F.expr(sql) for column, sql in FEATURES.items()}
        )
        score_struct = F.struct("churn_score", "risk_class").alias(alias)
        return score_features(features, rules).select(*totals.columns, score_struct)

    corrected = with_score(_compute_totals(bank, as_of - rules.window), "corrected")
    return with_score(_apply_join_fanout(corrected), "legacy").selectExpr(
        "customer_id",
        "legacy.churn_score AS legacy_score",
        "legacy.risk_class AS legacy_class",
        "corrected.*",
        "legacy.risk_class <> corrected.risk_class AS tier_differs",
    )


def _compute_totals(bank: Bank, since: datetime) -> DataFrame:
    """Compute customer totals, plus monetary totals weighted by each account's row count."""
    recent = bank.during(since)
    account_counts = bank.accounts.groupBy("account_id", "customer_id").agg(
        F.expr("count(*) AS listed")
    )
    per_account = splittable_join(
        account_totals(recent.transactions), account_counts, ["account_id"]
    )
    weighted_columns = {
        f"listed_{name}": F.expr(f"{name} * listed") for name in _MONEY_COLUMNS
    }
    return customer_totals(recent, per_account.withColumns(weighted_columns))


def _apply_join_fanout(totals: DataFrame) -> DataFrame:
    fanout = "registrations * coalesce(log_rows, 1) * coalesce(case_rows, 1)"
    return totals.withColumns(
        {name: F.expr(f"listed_{name} * {fanout}") for name in _MONEY_COLUMNS}
    )
