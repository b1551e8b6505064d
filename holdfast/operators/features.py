"""Per-customer transaction, app activity and support features over a trailing window.

Each fact table is reduced independently to *contributions*: rows of additive measures. These are
unioned and summed per customer in a single aggregation. Fact tables are never joined to each
other, and map-side aggregation limits skew from high-volume accounts and customers.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from holdfast.bank import IS_ERROR, IS_WIRE, Bank
from holdfast.functions.exact import CENTS, MILLIONTHS, to_cents, units
from holdfast.functions.times import timestamp_literal
from holdfast.operators.customers import join_account_holders
from holdfast.operators.relational import union_by_name

WINDOW = timedelta(days=30)
NEUTRAL_SENTIMENT = 0.5

# SQL for each feature over a customer's summed contributions, which are null if there are no facts.
FEATURES = {
    "txn_count_30d": "coalesce(transactions, 0)",
    "total_spend_30d": f"coalesce(spend_cents, 0) / {CENTS}",
    "wire_out_30d": f"coalesce(wire_cents, 0) / {CENTS}",
    "error_count_30d": "coalesce(errors, 0)",
    "support_cases_30d": "coalesce(cases, 0)",
    "avg_sentiment": (
        f"coalesce(try_divide(sentiment_units, sentiments * {MILLIONTHS}), {NEUTRAL_SENTIMENT})"
    ),
    "active_days_30d": "coalesce(active_days, 0)",
}
LEDGER_FEATURES = ("txn_count_30d", "total_spend_30d", "wire_out_30d")

# A ref is a hot key if its sampled count reaches the threshold. The hottest are split across tasks.
_SAMPLE_FRACTION = 0.001
_HOT_REF_SAMPLE_THRESHOLD = 20
_MAX_HOT_REFS = 1000


def customer_features(
    bank: Bank,
    as_of: datetime,
    window: timedelta = WINDOW,
    names: Sequence[str] = tuple(FEATURES),
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Compute the named features for each registered customer, with a ``computed_at`` timestamp.

    Includes facts at or after ``as_of - window``, even future-dated ones. Counts use distinct IDs
    or days, while sums and averages include duplicate rows. A transaction counts once for each
    account holder. ``keys`` may also include ``registrations``.
    """
    recent = bank.during(as_of - window)
    holder_totals = join_account_holders(
        account_totals(recent.transactions, names), bank.accounts
    )
    features = features_from_totals(customer_totals(recent, holder_totals), names, keys)
    return features.withColumn("computed_at", timestamp_literal(as_of))


def wire_features(bank: Bank, as_of: datetime, window: timedelta = WINDOW) -> DataFrame:
    """Compute only ``wire_out_30d`` for each registered customer, without reading logs or cases."""
    wire_totals = account_totals(
        bank.during(as_of - window).transactions, ["wire_out_30d"]
    )
    contributions = [
        registration_contributions(bank.customers),
        _ledger_contributions(join_account_holders(wire_totals, bank.accounts)),
    ]
    return features_from_totals(
        sum_contributions(contributions).where("registrations > 0"), ["wire_out_30d"]
    )


def transaction_features(
    bank: Bank, as_of: datetime, window: timedelta = WINDOW
) -> DataFrame:
    """Compute the ledger features for each account holder, defaulting to 0 if inactive."""
    holder_totals = join_account_holders(
        account_totals(bank.during(as_of - window).transactions), bank.accounts
    )
    totals = sum_contributions(
        [bank.accounts.select("customer_id"), _ledger_contributions(holder_totals)]
    )
    return features_from_totals(totals, LEDGER_FEATURES)


def activity_features(
    bank: Bank, as_of: datetime, window: timedelta = WINDOW
) -> DataFrame:
    """Compute the app features for each customer ID in the logs, defaulting to 0 if inactive."""
    contributions = _activity_contributions(bank.during(as_of - window).logs)
    totals = sum_contributions([bank.logs.select("customer_id"), *contributions])
    return features_from_totals(totals, ["error_count_30d", "active_days_30d"])


def support_features(
    bank: Bank, as_of: datetime, window: timedelta = WINDOW
) -> DataFrame:
    """Compute the support features for each customer ID with cases, neutral if none are recent."""
    contributions = support_contributions(bank.during(as_of - window).cases)
    totals = sum_contributions([bank.cases.select("customer_id"), contributions])
    return features_from_totals(totals, ["support_cases_30d", "avg_sentiment"])


def features_from_totals(
    totals: DataFrame,
    names: Sequence[str] = tuple(FEATURES),
    keys: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Derive the named features from summed contributions."""
    return totals.selectExpr(*keys, *(f"{FEATURES[name]} AS {name}" for name in names))


def account_totals(
    transactions: DataFrame, names: Collection[str] = LEDGER_FEATURES
) -> DataFrame:
    """Pre-aggregate transactions by account so that high-volume accounts do not skew joins.

    Amounts are summed map-side. Individual postings are only shuffled if ``names`` includes
    ``txn_count_30d``. A row count equals the distinct count only for unique refs, so the few
    duplicated refs keep a separate row per ``repeated_ref``.
    """
    if "txn_count_30d" not in names:
        return money_totals(
            relevant_postings(transactions, names).groupBy("account_id")
        )
    by_ref = _with_duplicate_refs(transactions).groupBy("account_id", "repeated_ref")
    return money_totals(by_ref, F.expr("count(*) AS postings"))


def relevant_postings(transactions: DataFrame, names: Collection[str]) -> DataFrame:
    """Filter to wire transfers, unless one of the named features needs all postings."""
    needs_all = "txn_count_30d" in names or "total_spend_30d" in names
    return transactions if needs_all else transactions.where(IS_WIRE)


def money_totals(postings: GroupedData, *extra_aggs: Column) -> DataFrame:
    """Sum total spend and outgoing wire amounts per group, in cents."""
    return postings.agg(
        F.sum(to_cents("amount")).alias("spend_cents"),
        F.sum(to_cents(f"if({IS_WIRE}, amount, 0)")).alias("wire_cents"),
        *extra_aggs,
    )


def customer_totals(recent: Bank, holder_totals: DataFrame) -> DataFrame:
    """Sum contributions for each registered customer, given account totals joined to holders."""
    contributions = [
        registration_contributions(recent.customers),
        _ledger_contributions(holder_totals),
        *_activity_contributions(recent.logs),
        support_contributions(recent.cases),
    ]
    return sum_contributions(contributions).where("registrations > 0")


def registration_contributions(customers: DataFrame) -> DataFrame:
    """Emit one registration contribution per customer row. Only IDs that have one get features."""
    return customers.selectExpr("customer_id", "1 AS registrations")


def support_contributions(cases: DataFrame) -> DataFrame:
    """Emit the case count, row count and sentiment totals for each customer and case ID."""
    per_case = cases.groupBy("customer_id", "case_id").agg(
        F.expr("1 AS cases"),
        F.expr("count(*) AS case_rows"),
        F.expr("count(sentiment_score) AS sentiments"),
        F.sum(units("sentiment_score", MILLIONTHS)).alias("sentiment_units"),
    )
    return per_case.drop("case_id")


def sum_contributions(contributions: Sequence[DataFrame]) -> DataFrame:
    """Union the contributions and sum each measure per customer."""
    combined = union_by_name(contributions)
    sums = [
        F.expr(f"sum({name}) AS {name}")
        for name in combined.columns
        if name != "customer_id"
    ]
    return combined.groupBy("customer_id").agg(*sums)


def _with_duplicate_refs(transactions: DataFrame) -> DataFrame:
    """Add ``repeated_ref``: the transaction ref if it may be duplicated, otherwise null.

    Postings are partitioned by ref hash; a collision only flags an extra ref. Hot refs found by
    sampling are known duplicates, so their postings need no co-location and are spread over tasks.
    """
    hashed = transactions.withColumn("ref_hash", F.xxhash64("transaction_ref"))
    sample_counts = (
        hashed.select("ref_hash")
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("ref_hash")
        .count()
    )
    hot_counts = sample_counts.where(f"count >= {_HOT_REF_SAMPLE_THRESHOLD}").orderBy(
        F.desc("count")
    )
    hot_hashes = (
        hot_counts.limit(_MAX_HOT_REFS).agg(F.collect_list("ref_hash")).scalar()
    )
    is_duplicate = "is_hot OR count(*) OVER (PARTITION BY meeting) > 1"
    return (
        hashed.withColumn("is_hot", F.array_contains(hot_hashes, F.col("ref_hash")))
        .withColumn("meeting", F.expr("if(is_hot, spark_partition_id(), ref_hash)"))
        .withColumn(
            "repeated_ref", F.expr(f"if({is_duplicate}, transaction_ref, NULL)")
        )
    )


def _ledger_contributions(holder_totals: DataFrame) -> DataFrame:
    """Build ledger contributions, counting a duplicated ref once per customer across accounts."""
    if "repeated_ref" not in holder_totals.columns:
        return holder_totals.drop("account_id")
    per_ref = holder_totals.groupBy("customer_id", "repeated_ref").agg(
        F.expr("if(repeated_ref IS NULL, sum(postings), 1) AS transactions"),
        *(
            F.expr(f"sum({name}) AS {name}")
            for name in holder_totals.columns
            if name.endswith("_cents")
        ),
    )
    return per_ref.drop("repeated_ref")


def _activity_contributions(logs: DataFrame) -> list[DataFrame]:
    daily_counts = logs.groupBy("customer_id", F.to_date("event_timestamp")).count()
    errors = logs.where(IS_ERROR).select("customer_id", "log_id").distinct()
    return [
        daily_counts.selectExpr("customer_id", "1 AS active_days", "count AS log_rows"),
        errors.selectExpr("customer_id", "1 AS errors"),
    ]
