"""Select customers for retention outreach and build the LLM prompts for their emails."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import fill_template
from holdfast.operators.contacts import (
    COOLDOWN,
    in_cooldown,
    last_contacts,
    recent_contacts,
)
from holdfast.operators.customers import current_customers
from holdfast.operators.relational import splittable_join
from holdfast.operators.scoring import IS_HIGH

# Cap the number of emails drafted per run to bound model cost.
MAX_CONTACTS_PER_RUN = 50

PROMPT_TEMPLATE = """\
You write for a bank's customer care team, and the customer below may be about to leave.
Name: {full_name}
Segment: {segment}
Risk of leaving, from 0 to 1: {score_text}
Draft a short, empathetic retention email of at most three sentences. Include one benefit that is \
relevant to this customer, keep the risk figure to yourself, and end with a sign-off from the team.\
"""

UNKNOWN_SEGMENT = "general"


def retention_candidates(
    scores: DataFrame,
    contacts: DataFrame,
    as_of: datetime,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Return all high-risk customers not in cooldown, with their last contact, if any."""
    is_in_cooldown = F.coalesce(
        in_cooldown("last_contact_at", as_of, cooldown), F.lit(False)
    )
    high_risk = scores.where(IS_HIGH).select("customer_id", "churn_score")
    return high_risk.join(last_contacts(contacts), "customer_id", "left").where(
        ~is_in_cooldown
    )


def household_candidates(
    scores: DataFrame,
    households: DataFrame,
    contacts: DataFrame,
    as_of: datetime,
    cooldown: timedelta = COOLDOWN,
) -> DataFrame:
    """Return the top-scoring high-risk customer of each household with no member in cooldown.

    ``high_members`` is the number of high-risk customers covered by the household's single email.
    """
    contacted = households.join(
        recent_contacts(contacts, as_of, cooldown), "customer_id"
    )
    high_risk = scores.where(IS_HIGH).select("customer_id", "churn_score")
    top_member_sql = "min(struct(-churn_score AS urgency, customer_id))"
    per_household = (
        high_risk.join(households, "customer_id")
        .groupBy("household_id")
        .agg(
            F.expr(f"{top_member_sql}.customer_id AS customer_id"),
            F.expr("max(churn_score) AS churn_score"),
            F.expr("max(household_size) AS household_size"),
            F.expr("count(*) AS high_members"),
        )
    )
    households_in_cooldown = contacted.select("household_id").distinct()
    return per_household.join(households_in_cooldown, "household_id", "left_anti")


def outside_cooldown(
    df: DataFrame, contacts: DataFrame, as_of: datetime, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Filter out customers in cooldown. Only recent contact log entries are read."""
    return df.join(
        recent_contacts(contacts, as_of, cooldown), "customer_id", "left_anti"
    )


def retention_batch(
    scores: DataFrame,
    contacts: DataFrame,
    as_of: datetime,
    limit: int = MAX_CONTACTS_PER_RUN,
    cooldown: timedelta = COOLDOWN,
    prioritized: DataFrame | None = None,
) -> DataFrame:
    """Select one run's candidates: ``prioritized`` first, then by highest score and smallest ID."""
    high_risk = scores.where(IS_HIGH).select("customer_id", "churn_score")
    eligible = outside_cooldown(high_risk, contacts, as_of, cooldown)
    order = [F.desc("churn_score"), F.asc("customer_id")]
    if prioritized is not None:
        eligible = eligible.join(
            prioritized.selectExpr("customer_id", "1 AS turn"), "customer_id", "left"
        )
        order.insert(0, F.asc_nulls_last("turn"))
    return eligible.orderBy(*order).limit(limit).select(*high_risk.columns)


def retention_prompts(
    candidates: DataFrame, customers: DataFrame, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Return each candidate's current name, segment and score, with the rendered prompt."""
    scores = candidates.select("customer_id", "churn_score")
    profiles = current_customers(
        splittable_join(customers, scores, ["customer_id"])
    ).selectExpr(
        "customer_id",
        "churn_score",
        "full_name",
        "segment",
        "string(CAST(churn_score AS DECIMAL(3, 2))) AS score_text",
    )
    values = {
        "full_name": F.col("full_name"),
        "segment": F.coalesce("segment", F.lit(UNKNOWN_SEGMENT)),
        "score_text": F.col("score_text"),
    }
    return profiles.withColumn("prompt", fill_template(template, values))
