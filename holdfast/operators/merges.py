"""Compute the rows to upsert into a keyed customer table or ledger from a batch of messages.

Each stored row tracks the ``msg_offset`` of its last update. The highest offset takes precedence,
so merges are idempotent and independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.customers import PROFILE_COLUMNS
from holdfast.operators.relational import (
    ascending,
    first_per_key,
    splittable_join,
    union_by_name,
)
from holdfast.schemas import TRANSACTIONS

# A row created by a message keeps the outcome "inserted" when later messages update it.
_OUTCOME_SQL = "if(coalesce(old.outcome, 'inserted') = 'inserted', 'inserted', 'updated') AS outcome"


def with_empty_merge_metadata(df: DataFrame) -> DataFrame:
    """Add the initial merge metadata to rows that no message has updated yet."""
    return df.selectExpr("*", "'kept' AS outcome", "bigint(NULL) AS msg_offset")


def customer_changes(target: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return the row to upsert for each customer with a registration message.

    The latest message overwrites the whole profile, including nulls. Pre-existing customers keep
    their ``created_at``; inserted customers get the earliest arrival time of their messages.
    """
    profile_sql = f"struct(msg_offset, {', '.join(PROFILE_COLUMNS)})"
    updates = registrations.groupBy("customer_id").agg(
        F.expr(f"max_by({profile_sql}, msg_offset) AS sent"),
        F.expr("min(created_at) AS first_seen"),
    )
    existing = target.selectExpr(
        "customer_id", f"struct(outcome, created_at, {profile_sql} AS profile) AS old"
    )
    merged = updates.join(existing, "customer_id", "left").selectExpr(
        "*",
        _OUTCOME_SQL,
        "if(old.profile.msg_offset > sent.msg_offset, old.profile, sent) AS winner",
    )
    return merged.selectExpr(
        "customer_id",
        "winner.*",
        "if(outcome = 'inserted', least(old.created_at, first_seen), old.created_at) AS created_at",
        "outcome",
    )


def duplicate_refs(transactions: DataFrame) -> DataFrame:
    """Return the transaction refs that appear in more than one ledger row."""
    return (
        transactions.groupBy("transaction_ref").count().where("count > 1").drop("count")
    )


def count_postings_for_refs(transactions: DataFrame, refs: DataFrame) -> DataFrame:
    """Return the distinct ledger rows matching ``refs``, with their counts in ``copies``."""
    matched = splittable_join(transactions, refs, ["transaction_ref"], "left_semi")
    return matched.groupBy(*TRANSACTIONS.columns).agg(F.expr("count(*) AS copies"))


def latest_postings(transactions: DataFrame) -> DataFrame:
    """Deduplicate by ref, keeping the latest posting. The other columns break ties, in order."""
    order = [F.desc("posting_date"), *ascending(*TRANSACTIONS.columns)]
    return first_per_key(transactions, ["transaction_ref"], order).select(
        *TRANSACTIONS.columns
    )


def ledger_changes(target: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the latest message per ref, unless the target row has an equal or higher offset."""
    latest = first_per_key(postings, ["transaction_ref"], [F.desc("msg_offset")])
    existing = target.selectExpr(
        "transaction_ref", "struct(outcome, msg_offset) AS old"
    )
    return (
        latest.join(existing, "transaction_ref", "left")
        .where("old.msg_offset IS NULL OR old.msg_offset < msg_offset")
        .selectExpr(*TRANSACTIONS.columns, _OUTCOME_SQL, "msg_offset")
    )


def superseded_postings(posting_counts: DataFrame, retained: DataFrame) -> DataFrame:
    """Decrement ``copies`` for each retained posting and return the rows with copies remaining."""
    signed_counts = union_by_name(
        [posting_counts, retained.withColumn("copies", F.lit(-1))]
    )
    remaining = signed_counts.groupBy(*TRANSACTIONS.columns).agg(
        F.expr("sum(copies) AS copies")
    )
    return remaining.where("copies > 0")
