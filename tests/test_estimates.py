"""Tests that approximate aggregates stay within their error bounds and sampling is unbiased."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from holdfast.operators.estimates import sample_customers, top_merchants
from holdfast.operators.features import FEATURES
from holdfast.plans import analysis
from holdfast.schemas import CUSTOMERS, LOGS, TRANSACTIONS
from tests.support import (
    DAY,
    collect_by_key,
    customer,
    read_extract_rows,
    make_df,
    physical_plan,
    collect_rows,
    run_reference_sql,
    values,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    active_by_day = defaultdict(set)
    for row in read_extract_rows(data_dir, LOGS):
        active_by_day[row["event_timestamp"].date()].add(row["customer_id"])
    estimates = collect_by_key(
        analysis.approx_active_customers(spark, data_dir), "activity_day"
    )
    assert set(estimates) == set(active_by_day)
    for day, row in estimates.items():
        for window_days in (1, 7, 30):
            exact_count = len(
                set().union(
                    *(
                        active_by_day.get(day - lag * DAY, ())
                        for lag in range(window_days)
                    )
                )
            )
            assert row[f"active_{window_days}d"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    scores = collect_rows(run_reference_sql(data_dir, "scores"))
    estimates = collect_rows(analysis.approx_feature_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(FEATURES)
    for row in estimates:
        tier = [score for score in scores if score["risk_class"] == row["risk_class"]]
        sorted_values = sorted(score[row["feature"]] for score in tier)
        tolerance = len(tier) / 1000 + 1
        assert row["customers"] == len(tier)
        for percentile in (10, 50, 90, 99):
            value = row[f"p{percentile}"]
            min_rank = bisect_left(sorted_values, value) + 1
            max_rank = bisect_right(sorted_values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(tier) * percentile / 100
                <= max_rank + tolerance
            )


def assert_top_k_within_tolerance(top_rows: list[dict], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert [row["place"] for row in top_rows] == list(
        range(1, min(20, len(exact_counts)) + 1)
    )
    assert top_rows == sorted(top_rows, key=lambda row: -row["txn_estimate"])
    top_exact_counts = [
        exact_counts.pop(row["merchant_description"]) for row in top_rows
    ]
    for row, exact_count in zip(top_rows, top_exact_counts, strict=True):
        assert row["total_rows"] == total
        assert abs(row["txn_estimate"] - exact_count) <= total / 1000
    assert max(exact_counts.values(), default=0) <= min(top_exact_counts) + total / 500


def test_approx_top_merchants_are_within_tolerance(spark, data_dir):
    merchants = (
        row["merchant_description"] for row in read_extract_rows(data_dir, TRANSACTIONS)
    )
    top_rows = collect_rows(analysis.approx_top_merchants(spark, data_dir))
    assert_top_k_within_tolerance(top_rows, Counter(filter(None, merchants)))


def test_top_merchants_returns_twenty_rows_with_single_heavy_hitter(spark):
    transactions_df = spark.range(0, 90_000, numPartitions=2).selectExpr(
        "string(if(id % 3 = 0, 0, id)) AS merchant_description"
    )
    exact_counts = Counter(str(0 if i % 3 == 0 else i) for i in range(90_000))
    top_df = top_merchants(transactions_df, counters=1000)
    plan = physical_plan(top_df)
    assert plan.count("Range (") == 1 and "keys=[item" not in plan
    assert_top_k_within_tolerance(collect_rows(top_df), exact_counts)


def test_samples_one_fifth_of_customers_uniformly(spark, data_dir):
    rows = read_extract_rows(data_dir, CUSTOMERS)
    registrations = Counter(row["customer_id"] for row in rows)
    sample = collect_by_key(analysis.sample_customers(spark, data_dir))
    sampled_ids = {key for key, row in sample.items() if row["sampled"]}
    assert (set(sample), len(sampled_ids)) == (
        set(registrations),
        len(registrations) // 5,
    )
    for group in (
        set(sorted(registrations)[: len(registrations) // 4]),
        {key for key, count in registrations.items() if count > 1},
        {row["customer_id"] for row in rows if row["segment"] == "Student"},
    ):
        assert abs(len(group & sampled_ids) - len(group) / 5) <= 1 + 2 * math.sqrt(
            len(group)
        )


def test_sample_depends_only_on_ids_and_seed(spark):
    customers = [customer(f"C{i}") for i in range(200)]

    def sample_ids(rows, size=50, seed=1):
        sample_df = sample_customers(make_df(spark, CUSTOMERS, rows), size, seed)
        return values(sample_df.where("sampled"), "customer_id")

    assert (
        sample_ids(customers[::-1] + customers[:9])
        == sample_ids(customers)
        != sample_ids(customers, seed=2)
    )
    assert (
        len(sample_ids(customers, size=0)),
        len(sample_ids(customers, size=999)),
    ) == (0, 200)
