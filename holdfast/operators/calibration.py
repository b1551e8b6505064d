"""Threshold sweeps and backtests for calibrating the scoring rules."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdfast.operators.scoring import MAX_POINTS, STANDARD_RULES, ScoringRules


def sweep_thresholds(
    features: DataFrame,
    wire_limits: Sequence[int] = (2500, 5000, 10000),
    idle_days: Sequence[int] = (3, 5, 7),
    high_points: Sequence[int] = (60, 70, 80),
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Count HIGH-risk customers per threshold combination, with gains and losses versus ``rules``.

    All combinations are aggregated in a single pass, without exploding customer rows.
    """
    param_grid = list(product(wire_limits, idle_days))
    points = features.select(
        (rules.points() >= rules.high_points).alias("was_high"),
        *(
            rules.with_thresholds(wire=wire, idle=idle)
            .points()
            .alias(f"points_{index}")
            for index, (wire, idle) in enumerate(param_grid)
        ),
    )
    agg_exprs = [
        f"""struct({wire} AS wire_limit, {idle} AS idle_days, {cutoff} AS high_points,
                   count_if(points_{index} >= {cutoff}) AS high_customers,
                   count_if(points_{index} >= {cutoff} AND NOT was_high) AS gained,
                   count_if(points_{index} < {cutoff} AND was_high) AS lost)"""
        for index, (wire, idle) in enumerate(param_grid)
        for cutoff in high_points
    ]
    return points.selectExpr(f"array({', '.join(agg_exprs)}) AS sweep").select(
        F.inline("sweep")
    )


def backtest_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute observed churn per score, and precision and recall for flagging at or above it.

    The unpartitioned windows run over one row per score, so they process at most 101 rows.
    """
    per_score = (
        scores.join(labels, "customer_id")
        .groupBy(F.expr(f"int(rint(churn_score * {MAX_POINTS})) AS points"))
        .agg(F.expr("count(*) AS customers"), F.expr("count_if(churned) AS leavers"))
    )
    running_window = Window.orderBy(F.desc("points"))
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    true_positives = F.sum("leavers").over(running_window)
    return per_score.withColumns(
        {
            "churn_rate": F.expr("leavers / customers"),
            "precision_at": true_positives / F.sum("customers").over(running_window),
            "recall_at": F.try_divide(
                true_positives, F.sum("leavers").over(full_window)
            ),
        }
    )
