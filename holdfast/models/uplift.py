"""Estimate how much a retention email reduces each high-risk customer's churn probability.

Past emails targeted customers who were already likely to churn, so a naive comparison would
suggest that emails are harmful. A propensity model estimates each customer's probability of being
contacted. Overlap weights, the probability of the opposite treatment, then balance the two groups
(Li, Morgan and Zaslavsky, "Balancing Covariates via Propensity Score Weighting", 2018), and an
outcome model predicts churn with and without an email.

Both models use only pre-treatment features, so no feature can have been affected by an email.
The estimate is still observational and is biased by any confounder missing from the inputs.
Validate it against a control group.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import TICK, in_time_range
from holdfast.models.churn import MODEL_INPUTS
from holdfast.models.training import to_double_array, fit_scorecard, weight_covariance
from holdfast.operators.contacts import last_contacts
from holdfast.operators.materialize import checkpointed
from holdfast.operators.outreach import MAX_CONTACTS_PER_RUN, outside_cooldown
from holdfast.operators.scoring import IS_HIGH, STANDARD_SIGNALS

# Critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96

# Churn model inputs, the treatment indicator, and its interaction with each risk signal.
_OUTCOME_INPUTS = [
    *MODEL_INPUTS,
    "int(contacted)",
    *(f"int(contacted AND {signal.raised})" for signal in STANDARD_SIGNALS),
]


def estimate_retention_uplift(
    baseline: DataFrame,
    current: DataFrame,
    contacts: DataFrame,
    since: datetime,
    as_of: datetime,
) -> DataFrame:
    """Estimate each HIGH-risk customer's churn risk without and with an email, and the uplift.

    The effect of contacts from ``since`` to ``as_of`` is fitted on ``baseline``, the churn dataset
    built from data before ``since``, and applied to ``current``. A positive ``uplift`` means the
    email reduces churn; ``uplift_low`` and ``uplift_high`` give its 95% confidence interval.
    """
    treated = last_contacts(
        contacts.where(in_time_range("created_at", since, as_of + TICK))
    )
    df = baseline.join(treated, "customer_id", "left")
    df = checkpointed(df.withColumn("contacted", F.isnotnull("last_contact_at")))

    ps_model = fit_scorecard(df, MODEL_INPUTS, "contacted", penalty=0.001)
    labelled = df.where("churned IS NOT NULL").withColumn(
        "propensity", ps_model.probability()
    )
    overlap_weight = "if(contacted, 1 - propensity, propensity)"
    outcome = fit_scorecard(labelled, _OUTCOME_INPUTS, "churned", overlap_weight)

    high = current.where(IS_HIGH).withColumn("propensity", ps_model.probability())
    for name, emailed in (("risk_without_email", False), ("risk_with_email", True)):
        high = high.withColumn("contacted", F.lit(emailed)).withColumn(
            name, outcome.probability()
        )
        gradient = (
            f"{name} * (1 - {name}) * ({term})" for term in ("1", *_OUTCOME_INPUTS)
        )
        high = high.withColumn(f"{name}_slopes", to_double_array(gradient))
    # Delta method: derive the uplift variance from its gradient and the coefficient covariance.
    gradient = F.zip_with(
        "risk_without_email_slopes", "risk_with_email_slopes", lambda a, b: a - b
    )
    cov_json = json.dumps(
        weight_covariance(labelled, outcome, "churned", overlap_weight).tolist()
    )
    cov_matrix = F.from_json(F.lit(cov_json), "array<array<double>>")
    variance = _dot(F.transform(cov_matrix, lambda row: _dot(row, "slopes")), "slopes")
    # Checkpoint to block predicate pushdown. Spark would otherwise inline these expressions into
    # any filter on the interval and recompute both risks for every pair of coefficients.
    return checkpointed(
        high.withColumn("slopes", gradient)
        .withColumn("doubt", _Z_SCORE_95 * F.sqrt(F.abs(variance)))
        .selectExpr(
            "customer_id",
            "churn_score",
            "propensity",
            "risk_without_email",
            "risk_with_email",
            "risk_without_email - risk_with_email AS uplift",
            "uplift - doubt AS uplift_low",
            "uplift + doubt AS uplift_high",
        )
    )


def choose_by_uplift(
    estimates: DataFrame,
    contacts: DataFrame,
    as_of: datetime,
    limit: int = MAX_CONTACTS_PER_RUN,
) -> DataFrame:
    """Add ``chosen``, flagging the top ``limit`` customers by uplift who are not in cooldown.

    Only customers whose confidence interval lies entirely above zero are eligible.
    """
    eligible = outside_cooldown(estimates.where("uplift_low > 0"), contacts, as_of)
    top = eligible.orderBy(F.desc("uplift"), "customer_id").limit(limit)
    flagged = estimates.join(
        top.selectExpr("customer_id", "true AS chosen"), "customer_id", "left"
    )
    return flagged.fillna({"chosen": False})


def _dot(u: Column, v: str) -> Column:
    return F.aggregate(
        F.zip_with(u, v, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )
