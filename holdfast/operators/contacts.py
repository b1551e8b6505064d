"""Contact log queries and the cooldown that limits how often a customer is emailed."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import TICK, time_bucket_index, in_time_range
from holdfast.operators.relational import with_preceding_aggregates

COOLDOWN = timedelta(days=7)


def in_cooldown(
    timestamp_col: str, as_of: datetime, cooldown: timedelta = COOLDOWN
) -> Column:
    """Check whether a contact is still in cooldown, i.e. strictly less than ``cooldown`` old."""
    return in_time_range(timestamp_col, as_of - cooldown + TICK)


def last_contacts(contacts: DataFrame) -> DataFrame:
    """Return each contacted customer's latest known contact time as ``last_contact_at``."""
    return contacts.groupBy("customer_id").agg(
        F.max("created_at").alias("last_contact_at")
    )


def recent_contacts(
    contacts: DataFrame, as_of: datetime, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Return the customers still in cooldown, with their ``last_contact_at``."""
    return last_contacts(contacts.where(in_cooldown("created_at", as_of, cooldown)))


def cooldown_violations(
    contacts: DataFrame, cooldown: timedelta = COOLDOWN
) -> DataFrame:
    """Find contacts made less than ``cooldown`` after the same customer's previous contact.

    This audit targets runaway senders, so it must handle skew: even contacts with the same
    customer and timestamp are distributed across tasks by ``intervention_id`` prefix.
    """
    bucketed = contacts.where("created_at IS NOT NULL").select(
        "customer_id",
        time_bucket_index("created_at", timedelta(hours=1)).alias("hour"),
        F.expr("struct(created_at, left(intervention_id, 3)) AS burst"),
        F.expr("struct(created_at, intervention_id) AS contact"),
    )
    with_previous = with_preceding_aggregates(
        bucketed, ["customer_id"], ["hour", "burst", "contact"], maxima=["contact"]
    ).selectExpr(
        "contact.intervention_id",
        "customer_id",
        "contact.created_at",
        "contact_before.intervention_id AS previous_id",
        "contact_before.created_at AS previous_at",
    )
    return with_previous.where(F.expr("created_at - previous_at") < F.lit(cooldown))
