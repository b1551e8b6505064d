"""Estimate churn signal weights from observed outcomes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.scoring import STANDARD_RULES, ScoringRules


def learned_signal_weights(
    features: DataFrame,
    labels: DataFrame,
    rules: ScoringRules = STANDARD_RULES,
    penalty: float = 0.005,
) -> DataFrame:
    """Return the logistic regression weight and customer count for the intercept and each signal.

    The weights minimise the mean log loss plus ``penalty`` times the squared signal weights, and
    are null unless both classes are present. Signals are binary, so a single aggregation yields
    the sufficient statistics for the fit: counts per signal combination (32 for five signals).
    """
    indicators = [
        F.expr(f"int({signal.raised}) AS `{signal.name}`") for signal in rules.signals
    ]
    combinations = (
        features.join(labels, "customer_id")
        .groupBy(*indicators)
        .agg(F.count("*"), F.count_if("churned"))
        .collect()
    )
    table = np.array(sorted(combinations), dtype=np.int64).reshape(
        -1, len(indicators) + 2
    )
    design_matrix = np.column_stack(
        [np.ones(len(table), dtype=np.int64), table[:, :-2]]
    )
    counts, churn_counts = table[:, -2], table[:, -1]
    support = counts @ design_matrix

    weights = [None] * len(support)
    if 0 < churn_counts.sum() < counts.sum():
        mask = (support > 0) & (support < counts.sum())
        mask[0] = True
        weights = np.zeros(len(support))
        weights[mask] = _minimise_loss(
            design_matrix[:, mask], counts, churn_counts, penalty
        )
    result = {
        "term": ["intercept", *(signal.name for signal in rules.signals)],
        "weight": pa.array(weights, pa.float64()),
        "customers": support,
    }
    return features.sparkSession.createDataFrame(pa.table(result))


def _minimise_loss(
    design_matrix: np.ndarray,
    counts: np.ndarray,
    churn_counts: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Minimise the L2-regularised log loss using Newton's method with step halving."""
    freq = counts / counts.sum()
    churn_freq = churn_counts / counts.sum()
    ridge = np.diag([0.0] + [penalty] * (design_matrix.shape[1] - 1))

    def loss(weights: np.ndarray) -> float:
        logits = design_matrix @ weights
        return (
            freq @ np.logaddexp(0, logits)
            - churn_freq @ logits
            + weights @ ridge @ weights
        )

    weights = np.zeros(design_matrix.shape[1])
    while True:
        prob = np.exp(-np.logaddexp(0, -design_matrix @ weights))
        gradient = design_matrix.T @ (freq * prob - churn_freq) + 2 * ridge @ weights
        hessian = (
            design_matrix.T * (freq * prob * (1 - prob))
        ) @ design_matrix + 2 * ridge
        step = np.linalg.solve(hessian, gradient)
        while not loss(weights - step) < loss(weights):
            if not np.abs(step).max() > 1e-10:
                return weights
            step /= 2
        weights = weights - step
