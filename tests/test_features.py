"""Tests for features against hand-computed values. Each fixture customer covers one rule."""

from __future__ import annotations

from dataclasses import replace

import pytest

from holdfast.functions.times import TICK
from holdfast.operators.features import (
    _with_duplicate_refs,
    activity_features,
    customer_features,
    support_features,
    transaction_features,
    wire_features,
)
from holdfast.operators.legacy import legacy_features
from tests.support import (
    AS_OF,
    DAY,
    account,
    app_log,
    collect_by_key,
    case,
    customer,
    make_bank,
    get_single_row,
    posting,
    settings,
    wire_transfer,
)

CUT_OFF = AS_OF - 30 * DAY
CUSTOMER_IDS = (
    "idle",
    "edges",
    "copies",
    "joint",
    "partner",
    "codes",
    "legacy",
    "legacy",
)


@pytest.fixture(scope="module")
def bank(spark):
    duplicate_wire = wire_transfer(10.0, account_id="copies")
    boundary_times = (CUT_OFF - TICK, CUT_OFF, AS_OF + DAY)
    return make_bank(
        spark,
        customers=[customer(customer_id) for customer_id in CUSTOMER_IDS],
        accounts=[
            *(account(customer_id, customer_id) for customer_id in CUSTOMER_IDS),
            account("joint", "partner", account_status="CLOSED"),
            account("stranger", "stranger"),
        ],
        transactions=[
            *(
                wire_transfer(10.0**n, ts, "edges")
                for n, ts in enumerate(boundary_times)
            ),
            duplicate_wire,
            duplicate_wire,
            wire_transfer(1.0, account_id="joint", transaction_ref="shared"),
            wire_transfer(2.0, account_id="partner", transaction_ref="shared"),
            posting(5.0, account_id="codes", transaction_code="wire_out"),
            wire_transfer(-2.5, account_id="codes"),
            wire_transfer(1000.0, account_id="legacy"),
            wire_transfer(9.0, account_id="stranger"),
            wire_transfer(9.0, account_id="unknown"),
        ],
        logs=[
            *(app_log(ts, "edges", error_code="E") for ts in boundary_times),
            *(
                app_log(AS_OF - n * DAY, "copies", log_id="L", error_code="E")
                for n in (1, 1, 2)
            ),
            app_log(customer_id="codes", event_type="ERROR"),
            app_log(customer_id="codes", event_type="LOGIN", error_code=""),
            *(app_log(customer_id="legacy") for _ in range(3)),
            app_log(customer_id="stranger"),
        ],
        cases=[
            *(case(None, ts, "edges") for ts in boundary_times),
            *(
                case(sentiment, customer_id="copies", case_id="S")
                for sentiment in (0.1, 0.1, 1.0)
            ),
            *(case(sentiment, customer_id="legacy") for sentiment in (0.1, 0.7)),
        ],
    )


@pytest.fixture(scope="module")
def features(bank):
    return collect_by_key(customer_features(bank, AS_OF))


def select_fields(row, *names):
    return tuple(row[name] for name in names)


def test_returns_one_row_per_registered_customer(features):
    assert set(features) == set(CUSTOMER_IDS)


def test_customer_without_activity_gets_default_features(features):
    assert features["idle"] == {
        "customer_id": "idle",
        "txn_count_30d": 0,
        "total_spend_30d": 0.0,
        "wire_out_30d": 0.0,
        "error_count_30d": 0,
        "support_cases_30d": 0,
        "avg_sentiment": 0.5,
        "active_days_30d": 0,
        "computed_at": AS_OF,
    }


def test_window_includes_start_boundary_and_future_events(features):
    count_columns = (
        "txn_count_30d",
        "error_count_30d",
        "support_cases_30d",
        "active_days_30d",
    )
    assert select_fields(features["edges"], "wire_out_30d", *count_columns) == (
        110.0,
        2,
        2,
        2,
        2,
    )


def test_sentiment_defaults_to_neutral_when_all_scores_are_null(features):
    assert features["edges"]["avg_sentiment"] == 0.5


def test_duplicates_are_counted_once_but_included_in_sums(features):
    row = features["copies"]
    assert select_fields(
        row, "txn_count_30d", "error_count_30d", "support_cases_30d"
    ) == (1, 1, 1)
    assert select_fields(row, "wire_out_30d", "avg_sentiment", "active_days_30d") == (
        20.0,
        0.4,
        2,
    )


def test_joint_account_counts_for_each_holder_with_distinct_refs_per_customer(features):
    assert select_fields(features["joint"], "txn_count_30d", "wire_out_30d") == (1, 1.0)
    assert select_fields(features["partner"], "txn_count_30d", "wire_out_30d") == (
        1,
        3.0,
    )


def test_codes_are_compared_exactly(features):
    columns = ("total_spend_30d", "wire_out_30d", "error_count_30d")
    assert select_fields(features["codes"], *columns) == (2.5, -2.5, 1)


def test_join_fan_out_inflates_only_legacy_totals(bank, features):
    # Join fan-out: two customer rows, two account rows, three logs and two cases.
    inflated = dict.fromkeys(
        ("wire_out_30d", "total_spend_30d"), 1000.0 * 2 * 2 * 3 * 2
    )
    assert features["legacy"]["wire_out_30d"] == 1000.0
    assert (
        collect_by_key(legacy_features(bank, AS_OF))["legacy"]
        == features["legacy"] | inflated
    )


def test_window_length_is_configurable(bank):
    assert (
        collect_by_key(customer_features(bank, AS_OF, 7 * DAY))["edges"]["wire_out_30d"]
        == 100.0
    )


def test_standalone_wire_feature_matches_full_feature_table(bank, features):
    wire_totals = {
        key: row["wire_out_30d"]
        for key, row in collect_by_key(wire_features(bank, AS_OF)).items()
    }
    assert wire_totals == {key: row["wire_out_30d"] for key, row in features.items()}


def test_feature_groups_keep_customers_without_recent_activity(spark):
    before_window = AS_OF - 31 * DAY
    bank = make_bank(
        spark,
        accounts=[account(), account("unused", "idle")],
        transactions=[wire_transfer(9.0, before_window)],
        logs=[app_log(before_window, error_code="E")],
        cases=[case(0.1, before_window)],
    )
    actual = (
        sorted(map(tuple, feature_fn(bank, AS_OF).collect()))
        for feature_fn in (transaction_features, activity_features, support_features)
    )
    assert list(actual) == [
        [("C1", 0, 0, 0), ("idle", 0, 0, 0)],
        [("C1", 0, 0)],
        [("C1", 0, 0.5)],
    ]


def test_skewed_transaction_ref_is_counted_once_and_spread_across_partitions(spark):
    transactions_df = spark.range(0, 240_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 'UNKNOWN', string(id)) AS transaction_ref",
        "'A1' AS account_id",
        f"TIMESTAMP_NTZ '{AS_OF}' AS posting_date",
        "'FEE_OD' AS transaction_code",
        "1D AS amount",
    )
    row = get_single_row(
        customer_features(
            replace(make_bank(spark), transactions=transactions_df), AS_OF
        )
    )
    assert (row["txn_count_30d"], row["total_spend_30d"]) == (160_001, 240_000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        hot_key_df = _with_duplicate_refs(transactions_df).where(
            "repeated_ref IS NOT NULL"
        )
        assert hot_key_df.selectExpr("spark_partition_id()").distinct().count() > 4
