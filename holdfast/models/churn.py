"""Churn probability model trained on labelled outcomes."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.bank import Bank
from holdfast.models.training import Scorecard, fit_scorecard, signed_log, assign_split
from holdfast.operators.customers import current_customers
from holdfast.operators.features import FEATURES
from holdfast.operators.materialize import checkpointed
from holdfast.operators.relational import with_preceding_aggregates
from holdfast.operators.scoring import STANDARD_SIGNALS, score_customers
from holdfast.sources.folders import Folder
from holdfast.sources.tables import Snapshots

log = logging.getLogger(__name__)

SEGMENTS = ("young professional", "student", "established", "high net worth")

# Rule signals, their underlying features, and customer attributes captured at registration.
MODEL_INPUTS = [
    *(f"int({signal.raised})" for signal in STANDARD_SIGNALS),
    *(signed_log(feature) for feature in FEATURES),
    *(f"int(lower(trim(segment)) <=> '{segment}')" for segment in SEGMENTS),
    "least(1, greatest(0, coalesce(risk_profile_score, 0.5)))",
    "least(50, greatest(0, datediff(date(computed_at), join_date) / 365))",
]


@dataclass(frozen=True)
class HeldOutMetrics:
    """Test set metrics for the model and the rule-based score."""

    customers: int = 0
    churn_rate: float | None = None
    mean_probability: float | None = None
    model_auc: float | None = None
    rule_auc: float | None = None


def build_churn_dataset(bank: Bank, labels: DataFrame, as_of: datetime) -> DataFrame:
    """Build one row per customer with input columns, the label if known, and a split ``role``."""
    profiles = current_customers(bank.customers).drop("full_name", "email")
    df = score_customers(bank, as_of).join(profiles, "customer_id")
    df = df.join(labels, "customer_id", "left")
    return checkpointed(
        df.withColumn("role", assign_split("customer_id", "churned", "unlabelled"))
    )


def train_churn_model(df: DataFrame, model_dir: Folder) -> HeldOutMetrics:
    """Fit the model on the training set and publish it with its test set metrics."""
    model = fit_scorecard(df.where("role = 'train'"), MODEL_INPUTS, "churned")
    predictions = df.where("role = 'test'").withColumn(
        "probability", model.probability()
    )
    metrics = evaluate_held_out(predictions)
    with Snapshots(model_dir).publishing() as staging:
        staging.write_note("model", asdict(model))
        staging.write_note("quality", asdict(metrics))
    log.info("churn model: %s", metrics)
    return metrics


def predict_churn(df: DataFrame, model_dir: Folder) -> DataFrame:
    """Add the churn ``probability`` predicted by the model published in ``model_dir``."""
    model = Scorecard(**Snapshots(model_dir).current().read_note("model"))
    return df.withColumn("probability", model.probability())


def evaluate_held_out(predictions: DataFrame) -> HeldOutMetrics:
    """Evaluate ``probability`` and ``churn_score`` against the ``churned`` label.

    ROC AUC is the fraction of (churned, retained) pairs that a score ranks correctly, with ties
    counting as half. It is computed from the cumulative count of retained customers below each
    score.
    """
    by_score = checkpointed(
        predictions.unpivot("churned", ["probability", "churn_score"], "kind", "score")
        .groupBy("kind", "score", F.expr("floor(score * 4096) AS band"))
        .agg(
            F.expr("count_if(churned) AS leavers"),
            F.expr("count_if(NOT churned) AS stayers"),
        )
    )
    ranked = with_preceding_aggregates(
        by_score, ["kind"], ["band", "score"], sums=["stayers"]
    )
    concordant_pairs = "sum(leavers * (stayers_before + stayers / 2))"
    summaries = ranked.groupBy("kind").agg(
        F.expr("sum(leavers + stayers) AS customers"),
        F.expr("sum(leavers) / sum(leavers + stayers) AS churn_rate"),
        F.expr("sum(score * (leavers + stayers)) / sum(leavers + stayers) AS mean"),
        F.expr(
            f"try_divide({concordant_pairs}, double(sum(leavers)) * sum(stayers)) AS auc"
        ),
    )
    metrics_by_kind = {row.kind: row for row in summaries.collect()}
    if not metrics_by_kind:
        return HeldOutMetrics()
    model = metrics_by_kind["probability"]
    rule = metrics_by_kind["churn_score"]
    return HeldOutMetrics(
        model.customers, model.churn_rate, model.mean, model.auc, rule.auc
    )
