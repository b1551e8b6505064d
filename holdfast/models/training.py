"""Shared utilities for model training."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.operators.materialize import cached

log = logging.getLogger(__name__)

TEST_FRACTION = 0.2
PENALTY = 0.01


def assign_split(key: str, label_col: str, unlabelled_role: str) -> Column:
    """Assign ``train`` or ``test`` by key hash, or ``unlabelled_role`` if the label is null."""
    is_test = F.expr(f"pmod(xxhash64('holdout', {key}), 1000) < {TEST_FRACTION} * 1000")
    return (
        F.when(F.isnull(label_col), unlabelled_role)
        .when(is_test, "test")
        .otherwise("train")
    )


def warn_if_not_converged(fit_name: str, num_iter: int, max_iter: int) -> None:
    """Log a warning if a fit reached its iteration limit and may not have converged."""
    if num_iter >= max_iter:
        log.warning("%s stopped after %d steps without converging", fit_name, num_iter)


def signed_log(expression: str) -> str:
    """Return SQL for a sign-preserving log transform of a long-tailed value."""
    return f"sign({expression}) * log1p(abs({expression}))"


def to_double_array(expressions: Iterable[str]) -> Column:
    """Combine SQL expressions into an ``array<double>`` column."""
    return F.expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")


@dataclass(frozen=True)
class Scorecard:
    """A logistic regression model stored as an intercept and weights keyed by SQL expression."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the positive class probability as a native expression that Spark can compile."""
        terms = [
            f"{weight}D * ({expression})" for expression, weight in self.weights.items()
        ]
        return F.expr(f"1 / (1 + exp(-({self.intercept}D + {' + '.join(terms)})))")


def fit_scorecard(
    df: DataFrame,
    inputs: list[str],
    label_col: str,
    weight: str = "1",
    penalty: float = PENALTY,
) -> Scorecard:
    """Fit a ridge logistic regression of a boolean label on the SQL expressions in ``inputs``.

    Iteratively reweighted least squares (IRLS) needs a few passes over the data, whereas a
    gradient method needs dozens. One row per class with near-zero weight keeps the fit defined
    when a class is missing.
    """
    examples = df.select(
        to_double_array(inputs).alias("inputs"),
        F.expr(f"double({label_col}) AS label"),
        F.expr(f"double({weight}) AS weight"),
    )
    prior = df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
        f"array_repeat(0D, {len(inputs)}) AS inputs",
        "double(id) AS label",
        "1e-6D AS weight",
    )
    examples = examples.unionByName(prior).withColumn(
        "features", array_to_vector("inputs")
    )
    glr = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=penalty, tol=1e-3
    )
    with cached(examples.drop("inputs")) as train_df:
        model = glr.fit(train_df)
    weights = model.coefficients.toArray().tolist()
    return Scorecard(model.intercept, dict(zip(inputs, weights, strict=True)))


def weight_covariance(
    df: DataFrame,
    model: Scorecard,
    label_col: str,
    weight: str = "1",
    penalty: float = PENALTY,
) -> np.ndarray:
    """Estimate the sandwich covariance of the intercept and weights of a model fitted on ``df``."""
    num_params = len(model.weights) + 1
    prob = model.probability()
    terms = df.select(
        to_double_array(("1", *model.weights)).alias("x"),
        (F.expr(weight) * prob * (1 - prob)).alias("curvature"),
        ((F.expr(weight) * (F.expr(f"double({label_col})") - prob)) ** 2).alias(
            "scatter"
        ),
        F.expr(f"double({weight})").alias("mass"),
    )
    if terms.isEmpty():
        return np.eye(num_params)
    hessian, score_covariance, moments = _sum_outer_products(terms, num_params)
    # The fit regularises standardised coefficients, so scale the penalty by each input's variance.
    scaled_variance = np.diag(moments) - moments[0] ** 2 / moments[0, 0]
    inverse = np.linalg.pinv(
        hessian + penalty * np.diag(scaled_variance), 1e-10, hermitian=True
    )
    return inverse @ score_covariance @ inverse


def _sum_outer_products(df: DataFrame, vector_size: int) -> np.ndarray:
    """Sum the outer products of the first column's arrays, weighted by each remaining column.

    Each partition uses one matrix multiplication per batch and weight column, and emits a single
    row regardless of its input size.
    """
    vector_col, *weight_cols = df.columns
    shape = (len(weight_cols), vector_size, vector_size)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            x = (
                batch[vector_col]
                .flatten()
                .fill_null(0)
                .to_numpy()
                .reshape(-1, vector_size)
            )
            sums += [
                (x.T * batch[name].fill_null(0).to_numpy()) @ x for name in weight_cols
            ]
        yield pa.record_batch({"sums": [sums.ravel()]})

    partial_sums = df.mapInArrow(sum_partition, "sums array<double>")
    (total,) = partial_sums.agg(Summarizer.sum(array_to_vector("sums"))).first()
    return total.toArray().reshape(shape)
