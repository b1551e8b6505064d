"""Tests that built-in queries return the same results as their reference SQL."""

from __future__ import annotations

import pytest

from holdfast.jobs.parallel import run_in_parallel
from holdfast.plans.catalog import all_queries, has_sql
from tests.support import assert_results_equal, physical_plan, run_reference_sql

QUERIES = all_queries()

RANKED_QUERIES = {
    "adhoc_sql",
    "avg_churn_by_segment",
    "high_risk_customers",
    "high_risk_report",
    "high_wire_out_customers",
    "low_sentiment_high_risk",
    "recent_errors",
    "recent_interventions",
    "recent_transactions",
    "retention_batch",
}

# Physical operators that compare all pairs of rows or run row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(
    spark, name, sample_dir, awkward_dir, empty_dir, written_plans
):
    def check_query(data_dir: str) -> None:
        expected = run_reference_sql(data_dir, name)
        assert expected.num_rows or data_dir == empty_dir
        # Use a separate session per dataset because some queries register a temp view.
        result_df = QUERIES[name](spark.newSession(), data_dir)
        assert_results_equal(result_df, expected, ordered=name in RANKED_QUERIES)
        plan = "\n".join([physical_plan(result_df), *written_plans])
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]

    run_in_parallel(spark, check_query, [sample_dir, awkward_dir, empty_dir])


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_query_without_sql_accepts_empty_tables(spark, empty_dir, name):
    expected_counts = {
        "bootstrap_tables": 12,
        "learned_signal_weights": 6,
        "semantic_catalog": 23,
    }
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )
