"""Tests that relational operators return correct results and stay parallel under key skew."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from holdfast.operators.relational import (
    with_preceding_aggregates,
    splittable_join,
    union_by_name,
    top_per_key,
)
from holdfast.schemas import TableSpec
from tests.support import make_df, physical_plan, collect_rows, settings, values

STEPS = TableSpec.of("steps", key="string", position="int", amount="bigint")

# Lower the thresholds so that Spark treats a small join as large and skewed.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_union_matches_columns_by_name(spark):
    dfs = [spark.sql("SELECT 1 AS a, 2 AS b"), spark.sql("SELECT 3 AS c, 4 AS a")]
    assert values(union_by_name(dfs), "a", "b", "c") == [(1, 2, None), (4, None, 3)]


@pytest.mark.parametrize("path", [["position"], ["hundreds", "tens", "position"]])
def test_preceding_aggregates_match_brute_force(spark, path):
    rng = random.Random(1)
    rows = [
        {"key": rng.choice("aaab"), "position": position, "amount": rng.randint(-9, 9)}
        for position in rng.sample(range(-500, 500), 300)
    ]
    buckets = {
        "hundreds": F.expr("floor(position / 100)"),
        "tens": F.expr("floor(position / 10)"),
    }
    df = make_df(spark, STEPS, rows).withColumns(buckets | {"peak": F.col("amount")})
    actual = collect_rows(
        with_preceding_aggregates(df, ["key"], path, sums=["amount"], maxima=["peak"])
    )
    assert len(actual) == len(rows)
    for row in actual:
        preceding_amounts = [
            other["amount"]
            for other in rows
            if other["key"] == row["key"] and other["position"] < row["position"]
        ]
        assert row["amount_before"] == sum(preceding_amounts)
        assert row["peak_before"] == max(preceding_amounts, default=None)


def test_skewed_partition_is_split_when_joined_to_aggregate(spark):
    facts = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "sha1(string(id)) AS detail"
    )
    key_counts = facts.groupBy("key").count()
    with settings(spark, SMALL_CLUSTER_CONF):
        joined = splittable_join(facts, key_counts, ["key"])
        assert joined.toArrow().num_rows == 90_000
        assert "skew=true" in physical_plan(joined)


def test_top_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).selectExpr("id % 2 AS key", "id")
    top_df = top_per_key(df, ["key"], [F.desc("id")], 2, "place")
    assert values(top_df, "id", "place") == [(996, 2), (997, 2), (998, 1), (999, 1)]
    assert "2, Partial" in physical_plan(top_df)
