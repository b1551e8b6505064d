"""Relational operators that preserve parallelism under data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def ascending(*columns: str) -> list[Column]:
    """Return the standard tie-breaking sort order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_column``.

    Spark pushes limits of up to 1,000 into each map task before the shuffle, so the task that
    ranks a hot key receives a few rows per map task rather than the whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(
        f"{rank_column} <= {int(limit)}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key, with all columns unchanged."""
    return top_per_key(df, keys, order, 1, "_place").drop("_place")


def splittable_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that AQE can always split a skewed key of ``df``.

    Spark splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. Joining to an aggregate on the same keys, or
    grouping by them afterwards, silently disables this. Adding the keys' hash as an extra join key
    forces dedicated shuffles for the join. Spark still broadcasts a side that is small enough.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_key_hash", key_hash)
    right = other.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_columns: Sequence[str],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add ``<column>_before``: the sum (0 if none) or maximum over the key's preceding rows.

    ``order_columns`` must order a key's rows without ties or nulls, from coarse buckets down to the
    row, as in ``["hour", "time"]``. Partitioning by key alone would put a hot key in one task.
    Instead, each window covers one bucket, and the contribution of earlier buckets is computed
    recursively from one summary row per bucket.
    """
    *bucket_columns, sort_column = order_columns
    aggregates = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    window = Window.partitionBy(*keys, *bucket_columns).orderBy(sort_column)
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    within_bucket = df.withColumns(
        {
            f"{name}_before": F.coalesce(aggregates[name].over(window), F.lit(0))
            for name in sums
        }
        | {f"{name}_before": aggregates[name].over(window) for name in maxima}
    )
    if not bucket_columns:
        return within_bucket

    summaries = df.groupBy(*keys, *bucket_columns).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )
    carryover = with_preceding_aggregates(
        summaries, keys, bucket_columns, sums, maxima
    ).selectExpr(
        *keys,
        *bucket_columns,
        *(f"{name}_before AS {name}_carried" for name in aggregates),
    )
    # Every bucket has a match, but an inner join would push a not-null filter into one of the two
    # branches that read ``df``, preventing them from reusing the same input.
    return within_bucket.join(carryover, [*keys, *bucket_columns], "left").selectExpr(
        *df.columns,
        *(f"{name}_before + {name}_carried AS {name}_before" for name in sums),
        *(
            f"greatest({name}_before, {name}_carried) AS {name}_before"
            for name in maxima
        ),
    )
