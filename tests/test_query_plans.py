"""Tests for physical plan properties that affect performance at scale."""

from __future__ import annotations

import re

import pytest

from holdfast.operators.features import FEATURES, customer_features
from holdfast.operators.scoring import SIGNAL_FEATURES
from holdfast.plans import events, reports
from holdfast.sources.extracts import read_bank
from tests.support import AS_OF, physical_plan, settings


@pytest.fixture(autouse=True)
def whole_descriptions(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def get_operators_above_scan(df, table: str) -> list[str]:
    """Return the physical operator names from a table's scan up to the plan root."""

    def find_path(node) -> list[str]:
        if node.children().isEmpty():
            return ["Scan"] if f"{table}.parquet" in node.toString() else []
        children = (node.children().apply(i) for i in range(node.children().size()))
        child_path = next(filter(None, map(find_path, children)), [])
        return child_path and [*child_path, node.nodeName()]

    return find_path(df._jdf.queryExecution().executedPlan().executedPlan())


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("table", "time", "unread", "most_scans"),
    [
        ("transaction_ledger", "posting_date", "merchant_description", 2),
        ("app_logs", "event_timestamp", "page_url", 2),
        ("support_cases", "open_timestamp", "transcript_text", 1),
        ("interventions", "created_at", "generated_email", 1),
    ],
)
def test_analyst_view_pushes_down_time_filters_and_prunes_columns(
    spark, sample_dir, table, time, unread, most_scans
):
    scans = find_table_scans(
        physical_plan(reports.analyst_view(spark, sample_dir)), table
    )
    assert 1 <= len(scans) <= most_scans
    for scan in scans:
        assert f"GreaterThanOrEqual({time}," in scan
        assert unread not in scan


def test_scoring_avoids_python_udfs_and_forced_broadcasts(spark, sample_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(reports.analyst_view(spark, sample_dir))
    assert not re.search("Python|Broadcast|SinglePartition|SortAggregate|Expand", plan)


@pytest.mark.parametrize(
    ("names", "shuffles"), [(tuple(FEATURES), 1), (SIGNAL_FEATURES, 0)]
)
def test_transactions_are_aggregated_before_joins_with_at_most_one_shuffle(
    spark, sample_dir, names, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        features = customer_features(read_bank(spark, sample_dir), AS_OF, names=names)
        operators = get_operators_above_scan(features, "transaction_ledger")
    before_agg = operators[: operators.index("HashAggregate")]
    assert before_agg.count("Exchange") == shuffles and not [
        op for op in before_agg if "Join" in op
    ]


def test_risk_summary_pushes_down_wire_filter_and_scans_customers_once(
    spark, sample_dir
):
    plan = physical_plan(reports.risk_summary(spark, sample_dir))
    (ledger_scan,), (_,) = find_table_scans(
        plan, "transaction_ledger"
    ), find_table_scans(plan, "bank_customers")
    assert "EqualTo(transaction_code,WIRE_OUT)" in ledger_scan


@pytest.mark.parametrize(
    "report", [reports.high_risk_report, reports.recent_transactions]
)
def test_top_n_reports_avoid_global_sort(spark, sample_dir, report):
    plan = physical_plan(report(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_parsing_avoids_shuffles_and_python_udfs(spark, large_dir):
    plan = physical_plan(events.parse_transactions(spark, large_dir))
    assert not re.search("Exchange|Python", plan)
