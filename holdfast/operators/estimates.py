"""Approximate aggregations using bounded-size sketches, and deterministic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.customers import customer_ids
from holdfast.operators.features import FEATURES
from holdfast.operators.relational import with_preceding_aggregates

# 2**15 registers: at most 32 kB per day, with a standard error of about 0.5%.
_SKETCH_BITS = 15


def daily_activity_sketches(logs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of active customers for each day that has logs."""
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _SKETCH_BITS)
    return logs.groupBy(F.to_date("event_timestamp").alias("activity_day")).agg(
        sketch.alias("sketch")
    )


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing windows ending on each day that has a sketch."""
    exploded = sketches.selectExpr(
        "*", f"explode(sequence(0, {max(window_days) - 1})) AS age"
    )
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.expr(f"if(age < {days}, sketch, NULL)"))
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    return (
        exploded.groupBy(F.expr("date_add(activity_day, age) AS activity_day"))
        .agg(F.expr("min(age) = 0 AS has_logs"), *estimates)
        .where("has_logs")
        .drop("has_logs")
    )


def feature_quantiles(
    scores: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate feature quantiles per risk tier, with a rank error of at most ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    per_tier = scores.groupBy("risk_class").agg(
        F.expr("count(*) AS customers"),
        *(
            F.percentile_approx(
                F.expr(f"double({name})"), probabilities, accuracy
            ).alias(name)
            for name in FEATURES
        ),
    )
    unpivoted = per_tier.unpivot(
        ["risk_class", "customers"], list(FEATURES), "feature", "quantiles"
    )
    quantile_exprs = [
        f"quantiles[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    ]
    return unpivoted.selectExpr("risk_class", "feature", "customers", *quantile_exprs)


def top_merchants(
    transactions: DataFrame, limit: int = 20, counters: int = 10_000
) -> DataFrame:
    """Estimate the most frequent merchants in one pass with a fixed number of counters.

    Merchants are hashed into buckets, each with a frequent-items sketch, so the count error is
    below ``7 / counters`` of the total row count. A saturated sketch only reports merchants above
    its error bound. Each bucket therefore also keeps one fallback merchant, known to occur at
    least once, to pad the result when the data has no heavy hitters.
    """
    merchants = transactions.selectExpr("merchant_description AS item").where(
        "item <> ''"
    )
    buckets = merchants.groupBy(F.pmod(F.xxhash64("item"), limit)).agg(
        F.expr(f"approx_top_k(item, {limit}, {counters}) AS top"),
        F.expr("named_struct('item', min(item), 'count', 1L) AS spare"),
        F.expr("count(*) AS lane_rows"),
    )
    candidates_sql = (
        "if(array_contains(top.item, spare.item), top, array_append(top, spare))"
    )
    summary = buckets.selectExpr(
        f"flatten(collect_list({candidates_sql})) AS top",
        "sum(lane_rows) AS total_rows",
    )
    ranked_sql = "sort_array(transform(top, entry -> struct(-entry.count AS negated, entry.item)))"
    top_k = summary.selectExpr(
        "*", f"posexplode(slice({ranked_sql}, 1, {limit})) AS (ahead, entry)"
    )
    return top_k.selectExpr(
        "ahead + 1 AS place",
        "entry.item AS merchant_description",
        "-entry.negated AS txn_estimate",
        "total_rows",
    )


def sample_customers(customers: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Return all distinct customers, flagging a uniform sample of exactly ``size`` as ``sampled``.

    The IDs with the smallest seeded hashes are selected, so the sample depends only on the IDs and
    the seed. IDs are ranked within hash ranges to avoid a global sort for large samples.
    """
    hashed = customer_ids(customers).selectExpr(
        "customer_id", f"xxhash64({int(seed)}L, customer_id) AS draw"
    )
    bucketed = hashed.selectExpr(
        "customer_id",
        "shiftright(draw, 58) AS wide_range",
        "shiftright(draw, 48) AS narrow_range",
        "struct(draw, customer_id) AS ticket",
        "1 AS drawn",
    )
    ranked = with_preceding_aggregates(
        bucketed, [], ["wide_range", "narrow_range", "ticket"], sums=["drawn"]
    )
    return ranked.selectExpr("customer_id", f"drawn_before < {int(size)} AS sampled")
