"""Analytical queries on customers, their finances and app usage."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import (
    app_health,
    estimates,
    exposure,
    history,
    households,
    journeys,
)
from holdfast.operators.customers import customer_ids
from holdfast.operators.features import WINDOW
from holdfast.plans.inputs import EXTRACT_TIME, HISTORY_END, HISTORY_START, build_scores
from holdfast.schemas import ACCOUNTS, CASES, CONTACTS, CUSTOMERS, LOGS, TRANSACTIONS
from holdfast.sources.extracts import read_bank, read_extract
from holdfast.sources.folders import scratch_folder


def balance_at_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate customer balances by risk tier and product."""
    accounts = read_extract(spark, data_dir, ACCOUNTS)
    return exposure.balance_at_risk(accounts, build_scores(spark, data_dir, as_of))


def high_risk_briefing(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each high-risk customer's latest wire, app error and support case."""
    scores = build_scores(spark, data_dir, as_of)
    return exposure.high_risk_briefing(read_bank(spark, data_dir), scores, as_of)


def wire_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each time a customer's trailing 30-day wire total rose above 5,000."""
    return journeys.wire_threshold_crossings(read_bank(spark, data_dir))


def intervention_effect(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare wires, app usage and cases in the week before and after each retention email."""
    contacts = read_extract(spark, data_dir, CONTACTS)
    return journeys.intervention_effect(contacts, read_bank(spark, data_dir), as_of)


def errors_before_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each support case with the customer's app errors from the preceding 24 hours."""
    cases, logs = (read_extract(spark, data_dir, spec) for spec in (CASES, LOGS))
    return journeys.errors_before_cases(cases, logs)


def error_code_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find the recent app errors, by device, that affect the most high-risk customers."""
    logs = read_bank(spark, data_dir).during(as_of - WINDOW).logs
    return app_health.error_code_impact(logs, build_scores(spark, data_dir, as_of))


def error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours when an error code affected far more customers than over the preceding day."""
    return app_health.detect_error_spikes(read_extract(spark, data_dir, LOGS))


def app_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize app logs and flag the sessions that ended in an error."""
    return app_health.sessionize_logs(read_extract(spark, data_dir, LOGS))


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into connected components linked by shared accounts and email addresses."""
    customers, accounts = (
        read_extract(spark, data_dir, spec) for spec in (CUSTOMERS, ACCOUNTS)
    )
    return households.customer_households(customers, accounts)


def retention_replay(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Simulate daily retention contacts, applying the cooldown and assuming unlimited capacity."""
    daily_scores = history.score_history(
        read_bank(spark, data_dir), first_day, last_day
    )
    return history.retention_replay(daily_scores)


def sample_customers(
    spark: SparkSession, data_dir: str, size: int | None = None, seed: int = 42
) -> DataFrame:
    """Sample a reproducible control group. ``size`` defaults to 20% of customers."""
    customers = read_extract(spark, data_dir, CUSTOMERS)
    size = customer_ids(customers).count() // 5 if size is None else size
    return estimates.sample_customers(customers, size, seed)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a small sketch per day and estimate daily, weekly and 30-day active users from them."""
    sketches = estimates.daily_activity_sketches(read_extract(spark, data_dir, LOGS))
    return estimates.active_customers(scratch_folder(spark, "activity").store(sketches))


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute approximate quantiles of each feature by risk tier."""
    return estimates.feature_quantiles(build_scores(spark, data_dir, as_of))


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent merchants in the ledger, with approximate counts."""
    return estimates.top_merchants(read_extract(spark, data_dir, TRANSACTIONS))
