"""The analyst view, and the dashboard panels and saved queries built on it.

List reports are top-k queries: each task keeps its top rows, avoiding a global sort. Ties are
always broken, so results are deterministic across runs on the same data.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.bank import IS_ERROR
from holdfast.functions.exact import exact_mean, rounded_mean
from holdfast.functions.times import in_time_range
from holdfast.operators.contacts import recent_contacts
from holdfast.operators.features import FEATURES
from holdfast.operators.relational import ascending
from holdfast.operators.scoring import (
    IS_HIGH,
    PREDICTION_COLUMNS,
    STANDARD_RULES,
    with_profiles,
)

VIEW_NAME = "analyst_view"


def analyst_view(
    scores: DataFrame, customers: DataFrame, contacts: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each registration's prediction, features, and any contact in the last seven days."""
    per_customer = scores.join(recent_contacts(contacts, as_of), "customer_id", "left")
    return with_profiles(per_customer, customers).selectExpr(
        *PREDICTION_COLUMNS,
        *FEATURES,
        "last_contact_at IS NOT NULL AS email_sent_7d",
        "last_contact_at AS email_sent_at",
    )


def risk_summary(predictions: DataFrame, weight: str = "1") -> DataFrame:
    """Return one row with the total count, tier counts and mean score, weighted by ``weight``."""
    per_tier = [
        F.expr(f"sum(int(risk_class = '{tier}') * {weight}) AS {tier.lower()}")
        for tier in ("HIGH", "MEDIUM", "LOW")
    ]
    mean = rounded_mean("churn_score", 3, weight).alias("avg_score")
    return predictions.agg(
        F.expr(f"coalesce(sum({weight}), 0) AS total"), *per_tier, mean
    )


def risk_distribution(predictions: DataFrame, weight: str = "1") -> DataFrame:
    """Count the rows in each non-empty risk tier, weighted by ``weight``."""
    return predictions.groupBy("risk_class").agg(F.expr(f"sum({weight}) AS n"))


def score_by_segment(predictions: DataFrame) -> DataFrame:
    """Return the unrounded mean score of each segment."""
    return predictions.groupBy("segment").agg(exact_mean("churn_score").alias("score"))


def avg_churn_by_segment(view: DataFrame) -> DataFrame:
    """Return each segment's mean score (three decimal places) and size, highest score first."""
    mean = rounded_mean("churn_score", 3).alias("avg_churn_score")
    segments = view.groupBy("segment").agg(mean, F.expr("count(*) AS customer_count"))
    return segments.orderBy(F.desc("avg_churn_score"), *ascending("segment"))


def high_risk_report(predictions: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top high-risk customers by score."""
    top = _top_customers(predictions.where(IS_HIGH), F.desc("churn_score"), limit)
    return top.select(
        "full_name", "segment", "churn_score", "risk_class", "computed_at"
    )


def high_risk_customers(view: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top high-risk customers by score, flagging any emailed in the last seven days."""
    top = _top_customers(view.where(IS_HIGH), F.desc("churn_score"), limit)
    return top.select("full_name", "segment", "churn_score", "email_sent_7d")


def high_wire_out_customers(view: DataFrame, limit: int = 50) -> DataFrame:
    """Return the customers with the largest outgoing wire totals, regardless of risk tier."""
    top = _top_customers(view, F.desc("wire_out_30d"), limit)
    return top.select(
        "full_name", "segment", "wire_out_30d", "churn_score", "risk_class"
    )


def low_sentiment_high_risk(view: DataFrame, limit: int = 100) -> DataFrame:
    """Return high-risk customers who trigger the sentiment signal, lowest sentiment first."""
    low_sentiment = view.where(IS_HIGH).where(STANDARD_RULES.signal("sentiment").raised)
    top = _top_customers(low_sentiment, F.asc("avg_sentiment"), limit)
    return top.select(
        "full_name", "segment", "avg_sentiment", "churn_score", "support_cases_30d"
    )


def emails_sent_today(contacts: DataFrame, as_of: datetime) -> DataFrame:
    """Count the contacts logged since 24 hours before ``as_of``, with no upper time bound."""
    recent = contacts.where(in_time_range("created_at", as_of - timedelta(days=1)))
    return recent.agg(F.expr("count(*) AS emails_sent_today"))


def recent_transactions(transactions: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ledger rows."""
    return _latest_rows(transactions, "posting_date", limit)


def recent_errors(logs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest log entries with an error code."""
    return _latest_rows(logs.where(IS_ERROR), "event_timestamp", limit)


def recent_interventions(contacts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest retention emails."""
    return _latest_rows(contacts, "created_at", limit)


def _top_customers(df: DataFrame, order: Column, limit: int) -> DataFrame:
    return df.orderBy(order, *ascending("customer_id", "full_name", "segment")).limit(
        limit
    )


def _latest_rows(df: DataFrame, timestamp_column: str, limit: int) -> DataFrame:
    tiebreakers = [column for column in df.columns if column != timestamp_column]
    return df.orderBy(
        F.desc_nulls_last(timestamp_column), *ascending(*tiebreakers)
    ).limit(limit)
