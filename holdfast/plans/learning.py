"""Train and apply ML models on the extracts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.models import churn, clusters, sentiment, signal_weights, uplift
from holdfast.operators.features import WINDOW
from holdfast.plans.inputs import EXTRACT_TIME, build_scores
from holdfast.schemas import CASES, CONTACTS, LABELS
from holdfast.sources.extracts import read_bank, read_extract
from holdfast.sources.folders import scratch_folder


def churn_model(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Train and save a model on labelled data, then predict each customer's churn probability."""
    dataset = _model_rows(spark, data_dir, as_of)
    model_dir = scratch_folder(spark, "churn-model")
    churn.train_churn_model(dataset, model_dir)
    return churn.predict_churn(dataset, model_dir).select(
        "customer_id", "churned", "role", "probability"
    )


def learned_signal_weights(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Fit signal weights to the churn labels, for comparison with the manually set weights."""
    labels = read_extract(spark, data_dir, LABELS)
    return signal_weights.learned_signal_weights(
        build_scores(spark, data_dir, as_of), labels
    )


def sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on labelled transcripts, then predict sentiment for every case."""
    cases = read_extract(spark, data_dir, CASES)
    model_dir = scratch_folder(spark, "sentiment-model")
    sentiment.train_sentiment_model(cases, model_dir)
    predictions = sentiment.predict_sentiment(
        sentiment.with_train_test_split(cases), model_dir
    )
    return predictions.select(
        "case_id", "sentiment_score", "role", "predicted_sentiment"
    )


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Group customers into five clusters based on their behavioural features."""
    scratch_dir = scratch_folder(spark, "clusters")
    return clusters.cluster_customers(build_scores(spark, data_dir, as_of), scratch_dir)


def retention_uplift(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate retention email uplift for each high-risk customer and select whom to contact."""
    contacts, labels = (
        read_extract(spark, data_dir, spec) for spec in (CONTACTS, LABELS)
    )
    since = as_of - WINDOW
    baseline = churn.build_churn_dataset(
        read_bank(spark, data_dir).during(end=since), labels, since
    )
    current = _model_rows(spark, data_dir, as_of)
    estimates = uplift.estimate_retention_uplift(
        baseline, current, contacts, since, as_of
    )
    return uplift.choose_by_uplift(estimates, contacts, as_of)


def _model_rows(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    labels = read_extract(spark, data_dir, LABELS)
    return churn.build_churn_dataset(read_bank(spark, data_dir), labels, as_of)
