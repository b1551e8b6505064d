"""Compute and refresh customer features and churn scores."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.backfill import backfill_scores
from holdfast.jobs.refresh import REFRESH_INTERVAL, refresh, refresh_incrementally
from holdfast.operators import (
    calibration,
    features,
    history,
    legacy,
    monitoring,
    scoring,
)
from holdfast.operators.features import WINDOW
from holdfast.operators.relational import union_by_name
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules
from holdfast.plans.inputs import (
    EXTRACT_TIME,
    FEED_END,
    HISTORY_END,
    HISTORY_START,
    ingest_archive,
    build_minimal_scores,
    build_scores,
    scratch_warehouse,
)
from holdfast.schemas import LABELS, SCORING_TABLES
from holdfast.sources.extracts import read_bank, read_extract
from holdfast.sources.folders import scratch_folder


def customer_features(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    window: timedelta = WINDOW,
) -> DataFrame:
    """Write each customer's transaction, app and support features (30-day window by default)."""
    features_df = features.customer_features(read_bank(spark, data_dir), as_of, window)
    return scratch_folder(spark, "features").store(features_df)


def transaction_features(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute transaction features for every account holder."""
    return features.transaction_features(read_bank(spark, data_dir), as_of)


def activity_features(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute app activity features for every customer ID in the logs."""
    return features.activity_features(read_bank(spark, data_dir), as_of)


def support_features(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute support features for every customer ID in the support cases."""
    return features.support_features(read_bank(spark, data_dir), as_of)


def churn_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = EXTRACT_TIME,
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Write the predictions table: every registration with its customer's score and risk tier."""
    bank = read_bank(spark, data_dir)
    predictions = scoring.churn_predictions(
        scoring.score_customers_minimal(bank, as_of, rules), bank.customers
    )
    return scratch_folder(spark, "predictions").store(predictions)


def risk_signals(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Break down each customer's churn score into the points contributed by each signal."""
    return scoring.risk_signals(
        build_minimal_scores(spark, data_dir, as_of).drop("churn_score")
    )


def refresh_predictions(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Refresh the stored scores twice, five minutes apart, and return both snapshots."""
    warehouse = scratch_warehouse(spark, data_dir, *SCORING_TABLES)
    snapshots = [
        refresh(warehouse, run_at) for run_at in (as_of, as_of + REFRESH_INTERVAL)
    ]
    join_keys = ["computed_at", "customer_id"]
    scores = union_by_name(snapshot.predictions() for snapshot in snapshots).select(
        *join_keys, "churn_score", "risk_class"
    )
    return union_by_name(snapshot.features() for snapshot in snapshots).join(
        scores.distinct(), join_keys
    )


def incremental_features(
    spark: SparkSession,
    data_dir: str,
    before: datetime = EXTRACT_TIME,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Store the features, ingest the feed, then recompute only the affected customers."""
    warehouse = scratch_warehouse(spark, data_dir, *SCORING_TABLES)
    refresh(warehouse, before)
    ingest_archive(warehouse, data_dir)
    return refresh_incrementally(warehouse, as_of).features()


def newly_high_risk(
    spark: SparkSession,
    data_dir: str,
    before: datetime = EXTRACT_TIME,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Return customers who became high risk between the extract time and the end of the feed."""
    return monitoring.newly_high_risk(
        *_scores_before_and_after_ingest(spark, data_dir, before, as_of)
    )


def signal_changes(
    spark: SparkSession,
    data_dir: str,
    before: datetime = EXTRACT_TIME,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Return signals raised or cleared between the extract time and the end of the feed."""
    return monitoring.signal_changes(
        *_scores_before_and_after_ingest(spark, data_dir, before, as_of)
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    before: datetime = EXTRACT_TIME,
    as_of: datetime = FEED_END,
) -> DataFrame:
    """Measure feature distribution drift between the extract time and the end of the feed."""
    return monitoring.feature_drift(
        *_scores_before_and_after_ingest(spark, data_dir, before, as_of)
    )


def customer_features_fanout(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute the legacy feature table, whose monetary totals are inflated by join fan-out."""
    return legacy.legacy_features(read_bank(spark, data_dir), as_of)


def churn_predictions_fanout(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare scores from the legacy and corrected features, flagging risk tier changes."""
    return legacy.compare_with_legacy(read_bank(spark, data_dir), as_of)


def score_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Backfill daily point-in-time scores per customer, using only data from before each day."""
    return backfill_scores(
        scratch_warehouse(spark, data_dir, *SCORING_TABLES), first_day, last_day
    )


def risk_tier_migration(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
) -> DataFrame:
    """Count day-over-day customer transitions between risk tiers."""
    daily_scores = history.score_history(
        read_bank(spark, data_dir), first_day, last_day
    )
    return history.risk_tier_migration(daily_scores, first_day)


def threshold_sweep(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Measure the high-risk population under alternative signal thresholds and tier cutoffs."""
    return calibration.sweep_thresholds(build_minimal_scores(spark, data_dir, as_of))


def score_backtest(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Backtest rule-based scores against the labels: churn rate, precision and recall per score."""
    labels = read_extract(spark, data_dir, LABELS)
    return calibration.backtest_scores(
        build_minimal_scores(spark, data_dir, as_of), labels
    )


def _scores_before_and_after_ingest(
    spark: SparkSession, data_dir: str, before: datetime, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    warehouse = scratch_warehouse(spark, data_dir, *SCORING_TABLES)
    ingest_archive(warehouse, data_dir)
    current_scores = scoring.score_customers(
        warehouse.bank(since=as_of - WINDOW), as_of
    )
    return build_scores(spark, data_dir, before), current_scores
