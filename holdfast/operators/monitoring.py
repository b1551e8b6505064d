"""Monitor per-customer score changes and population-level feature drift between two refreshes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.features import FEATURES
from holdfast.operators.relational import union_by_name
from holdfast.operators.scoring import IS_HIGH, STANDARD_RULES, ScoringRules

# Added to every bin count so the stability index stays finite when a bin is empty on one side.
_SMOOTHING = 0.5


def newly_high_risk(old_scores: DataFrame, new_scores: DataFrame) -> DataFrame:
    """Return customers who entered the HIGH tier. Old values are null for new customers."""
    previous = old_scores.selectExpr(
        "customer_id", "churn_score AS old_score", "risk_class AS old_class"
    )
    return (
        new_scores.where(IS_HIGH)
        .join(previous, "customer_id", "left")
        .where("old_class IS DISTINCT FROM 'HIGH'")
        .selectExpr("customer_id", "old_score", "old_class", "churn_score AS new_score")
    )


def signal_changes(
    old_features: DataFrame,
    new_features: DataFrame,
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Return one row per newly raised or cleared signal for each customer present in both tables.

    ``points`` is negative for a cleared signal, so a customer's rows explain their score change.
    """

    def evaluate_signals(features: DataFrame, alias: str) -> DataFrame:
        signals_sql = ", ".join(
            f"struct(double({signal.feature}) AS value, {signal.earned} AS points)"
            for signal in rules.signals
        )
        return features.selectExpr("customer_id", f"array({signals_sql}) AS {alias}")

    changes_sql = ", ".join(
        f"""struct('{signal.name}' AS signal, old[{index}].value AS old_value,
                   new[{index}].value AS new_value,
                   new[{index}].points - old[{index}].points AS points)"""
        for index, signal in enumerate(rules.signals)
    )
    joined = evaluate_signals(old_features, "old").join(
        evaluate_signals(new_features, "new"), "customer_id"
    )
    return joined.selectExpr("customer_id", f"inline(array({changes_sql}))").where(
        "points <> 0"
    )


def feature_drift(old_features: DataFrame, new_features: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) between two feature tables.

    PSI is 0 for identical distributions. Above about 0.25, check the input feed before acting on
    the scores. Sentiment is binned by tenths and the other features by powers of two, so each
    window partition holds a few dozen rows regardless of the number of customers.
    """
    bin_exprs = {
        name: f"sign({name}) * floor(log2(floor(abs({name})) + 1.5))"
        for name in FEATURES
    }
    bin_exprs["avg_sentiment"] = "floor(avg_sentiment * 10)"
    binned = union_by_name(
        features.selectExpr(
            f"{is_new} AS is_new",
            *(f"bigint({expr}) AS {name}" for name, expr in bin_exprs.items()),
        )
        for is_new, features in ((False, old_features), (True, new_features))
    )
    counts = (
        binned.unpivot("is_new", list(FEATURES), "feature", "band")
        .groupBy("feature", "band")
        .agg(F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new"))
    )
    proportions = counts.selectExpr(
        "*",
        *(
            f"""({side} + {_SMOOTHING}D) / sum({side} + {_SMOOTHING}D) OVER (PARTITION BY feature)
                AS {side}_share"""
            for side in ("old", "new")
        ),
    )
    return proportions.groupBy("feature").agg(
        F.expr("sum(old) AS old_customers"),
        F.expr("sum(new) AS new_customers"),
        F.expr(
            "sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index"
        ),
    )
