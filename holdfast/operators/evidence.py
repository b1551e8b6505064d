"""Mergeable feature contributions for incremental scoring.

Final features are not additive: a new log may repeat a day or an error that was already counted.
``FeatureContributions`` keeps those days and IDs for deduplication, and the rest as running sums.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.bank import IS_ERROR, Bank
from holdfast.operators.customers import join_account_holders
from holdfast.operators.features import (
    sum_contributions,
    features_from_totals,
    money_totals,
    registration_contributions,
    relevant_postings,
    support_contributions,
)
from holdfast.operators.relational import union_by_name
from holdfast.operators.scoring import ScoringRules, score_features

_DISTINCT_COUNT_COLUMNS = ("active_days", "errors", "transactions")


class FeatureContributions(NamedTuple):
    """Additive measures (``shares``) and values that each add 1 to a distinct count (``items``)."""

    shares: DataFrame
    items: DataFrame


def extract_contributions(recent: Bank, rules: ScoringRules) -> FeatureContributions:
    """Extract the contributions the rules need, pre-aggregating by account to limit join skew."""
    postings = relevant_postings(recent.transactions, rules.features)
    holder_totals = join_account_holders(
        money_totals(postings.groupBy("account_id")), recent.accounts
    )
    contributions = [
        registration_contributions(recent.customers),
        holder_totals.drop("account_id"),
        support_contributions(recent.cases).drop("case_rows"),
    ]
    items = [
        _build_count_items(recent.logs, "active_days", "date(event_timestamp)"),
        _build_count_items(recent.logs.where(IS_ERROR), "errors", "log_id"),
    ]
    if "txn_count_30d" in rules.features:
        refs = postings.select("account_id", "transaction_ref").distinct()
        items.append(
            _build_count_items(
                join_account_holders(refs, recent.accounts),
                "transactions",
                "transaction_ref",
            )
        )
    return FeatureContributions(
        union_by_name(contributions), union_by_name(items).distinct()
    )


def aggregate_contributions(contributions: FeatureContributions) -> DataFrame:
    """Sum contributions per customer ID, including unregistered IDs."""
    count_exprs = (
        f"int(share = '{name}') AS {name}" for name in _DISTINCT_COUNT_COLUMNS
    )
    return sum_contributions(
        [
            contributions.shares,
            contributions.items.selectExpr("customer_id", *count_exprs),
        ]
    )


def score_totals(totals: DataFrame, rules: ScoringRules) -> DataFrame:
    """Compute the features, score and risk tier for each registered customer."""
    features = features_from_totals(totals.where("registrations > 0"), rules.features)
    return score_features(features, rules)


def _build_count_items(df: DataFrame, measure: str, value_sql: str) -> DataFrame:
    """Build ``item``, a deduplication key made of the measure, customer ID and value."""
    item_sql = f"to_json(array('{measure}', customer_id, string({value_sql}))) AS item"
    return df.selectExpr(item_sql, "customer_id", f"'{measure}' AS share")
