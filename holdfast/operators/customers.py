"""Customer and account holder lookups, deduplication and profile history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.times import timestamp_literal, time_bucket_index
from holdfast.operators.materialize import checkpointed
from holdfast.operators.relational import (
    ascending,
    first_per_key,
    with_preceding_aggregates,
    splittable_join,
)

# Profile attributes, in the order used to break ties between registrations.
PROFILE_COLUMNS = ("full_name", "email", "segment", "join_date", "risk_profile_score")


def customer_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` values in ``df``."""
    return df.select("customer_id").distinct()


def filter_by_customers(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``customer_id`` appears in ``keys_df``."""
    return splittable_join(
        df, keys_df.select("customer_id"), ["customer_id"], "left_semi"
    )


def filter_by_accounts(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``account_id`` appears in ``keys_df``."""
    account_ids = keys_df.select("account_id").distinct()
    return splittable_join(df, account_ids, ["account_id"], "left_semi")


def account_holders(accounts: DataFrame) -> DataFrame:
    """Return the distinct ``(account_id, customer_id)`` pairs."""
    return accounts.select("account_id", "customer_id").distinct()


def join_account_holders(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join on ``account_id`` to add ``customer_id``, repeating each row once per account holder."""
    return splittable_join(df, account_holders(accounts), ["account_id"])


def current_customers(customers: DataFrame) -> DataFrame:
    """Return the latest registration for each customer. A null ``created_at`` sorts as oldest."""
    newest_first = [F.desc_nulls_last("created_at"), *ascending(*PROFILE_COLUMNS)]
    return first_per_key(customers, ["customer_id"], newest_first)


def customer_versions(customers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer profile version.

    A version is valid from ``valid_from`` (unbounded if null) until ``valid_to`` (null for the
    current version). Ties on ``created_at`` are broken as in ``current_customers``.
    """
    deduplicated = first_per_key(
        customers, ["customer_id", "created_at"], ascending(*PROFILE_COLUMNS)
    )
    states = deduplicated.select(
        "customer_id",
        F.coalesce(
            time_bucket_index("created_at", timedelta(hours=1)), F.lit(-1)
        ).alias("hour"),
        F.struct("created_at", F.struct(*PROFILE_COLUMNS).alias("profile")).alias(
            "state"
        ),
    )
    window_args = (["customer_id"], ["hour", "state"])
    changes = (
        with_preceding_aggregates(states, *window_args, maxima=["state"])
        .where("NOT state.profile <=> state_before.profile")
        .selectExpr(*states.columns, "1 AS versions")
    )
    versions = with_preceding_aggregates(
        checkpointed(changes), *window_args, sums=["versions"]
    ).selectExpr(
        "customer_id",
        "int(versions_before + 1) AS version_no",
        "state.profile.*",
        "state.created_at AS valid_from",
    )
    end_times = versions.selectExpr(
        "customer_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["customer_id", "version_no"], "left")


def versions_as_of(versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each customer that was valid at ``as_of``."""
    has_started, has_ended = (
        F.col(bound) <= timestamp_literal(as_of) for bound in ("valid_from", "valid_to")
    )
    return versions.where(
        F.coalesce(has_started, F.lit(True)) & ~F.coalesce(has_ended, F.lit(False))
    )
