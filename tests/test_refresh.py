"""Tests for full and incremental refreshes of features and predictions, and daily score history."""

from __future__ import annotations

from datetime import date

import pytest

from holdfast.jobs import refresh as refresh_job
from holdfast.jobs.backfill import backfill_scores
from holdfast.jobs.refresh import (
    FEATURE_TABLE,
    current_snapshot,
    previous_snapshot,
    refresh,
    refresh_incrementally,
)
from holdfast.operators.features import customer_features
from holdfast.operators.history import score_history
from holdfast.operators.incremental import affected_customers
from holdfast.operators.scoring import ScoringRules, Signal
from holdfast.schemas import ACCOUNTS, CASES, CUSTOMERS, LOGS, TRANSACTIONS
from tests.support import (
    AS_OF,
    DAY,
    MINUTE,
    SimulatedCrash,
    account,
    app_log,
    assert_results_equal,
    case,
    customer,
    make_df,
    make_bank,
    posting,
    values,
    wire_transfer,
    write_extracts,
)

CUSTOMER_IDS = ("quiet", "ageing", "active", "adopter")


@pytest.fixture
def loaded(warehouse, tmp_path):
    tables = {
        CUSTOMERS: [customer(customer_id) for customer_id in CUSTOMER_IDS],
        ACCOUNTS: [account(customer_id, customer_id) for customer_id in CUSTOMER_IDS],
        TRANSACTIONS: [
            wire_transfer(1.0, account_id="quiet"),
            wire_transfer(6000.0, AS_OF - 30 * DAY, "ageing"),
            wire_transfer(3.0, account_id="ownerless"),
        ],
        LOGS: [app_log(customer_id="newcomer", error_code="E")],
    }
    warehouse.attach_extracts(write_extracts(tmp_path, tables))
    return warehouse


def append(warehouse, spec, *rows):
    warehouse.table(spec).append(make_df(warehouse.spark, spec, rows), "arrived")


def get_wire_out_totals(snapshot) -> dict[str, float]:
    return dict(values(snapshot.features(), "customer_id", "wire_out_30d"))


def test_refresh_ages_out_facts_and_preserves_previous_snapshot(loaded):
    first = refresh(loaded, AS_OF)
    with pytest.raises(FileNotFoundError):
        previous_snapshot(loaded, first)
    second = refresh(loaded, AS_OF + 5 * MINUTE)
    assert (
        get_wire_out_totals(first)["ageing"],
        get_wire_out_totals(current_snapshot(loaded))["ageing"],
    ) == (6000.0, 0.0)
    assert previous_snapshot(loaded, second).as_of == AS_OF


def test_crash_between_table_writes_leaves_current_snapshot_unchanged(
    loaded, monkeypatch
):
    def crash(*args):
        raise SimulatedCrash

    refresh(loaded, AS_OF)
    monkeypatch.setattr(refresh_job, "churn_predictions", crash)
    with pytest.raises(SimulatedCrash):
        refresh(loaded, AS_OF + DAY)
    snapshot = current_snapshot(loaded)
    for df in (snapshot.features(), snapshot.predictions()):
        assert set(values(df, "computed_at")) == {AS_OF}


def test_snapshot_retains_scoring_rules(loaded):
    snapshot = refresh(loaded, AS_OF, ScoringRules(high_points=45))
    risk_classes = values(snapshot.predictions(), "customer_id", "risk_class")
    assert ("ageing", "HIGH") in risk_classes
    assert values(snapshot.scores(), "customer_id", "risk_class") == risk_classes


def test_incremental_refresh_matches_full_refresh(spark, loaded):
    refresh_incrementally(loaded, AS_OF)
    append(loaded, CUSTOMERS, customer("newcomer"))
    append(loaded, ACCOUNTS, account("ownerless", "adopter"))
    append(loaded, TRANSACTIONS, wire_transfer(2.0, AS_OF - 20 * DAY, "active"))
    append(
        loaded,
        CASES,
        case(0.1, customer_id="active"),
        case(0.1, customer_id="unregistered"),
    )
    snapshot = refresh_incrementally(loaded, AS_OF + DAY)
    assert get_wire_out_totals(snapshot) == {
        "quiet": 1,
        "ageing": 0,
        "active": 2,
        "adopter": 3,
        "newcomer": 0,
    }
    assert_results_equal(
        snapshot.features(), customer_features(loaded.bank(), AS_OF + DAY)
    )
    recomputed = spark.read.parquet((snapshot.folder / "affected_customers").path)
    assert set(get_wire_out_totals(snapshot)) - set(
        values(recomputed, "customer_id")
    ) == {"quiet"}
    assert "quiet" not in values(snapshot.written(FEATURE_TABLE), "customer_id")

    append(loaded, LOGS, app_log(customer_id="active"))
    incremental = refresh_incrementally(loaded, AS_OF + 2 * DAY)
    full = refresh(loaded, AS_OF + 2 * DAY)
    assert_results_equal(incremental.features(), full.features())
    assert_results_equal(incremental.predictions(), full.predictions())


def test_falls_back_to_full_refresh_when_window_starts_earlier(loaded):
    assert get_wire_out_totals(refresh(loaded, AS_OF + DAY))["ageing"] == 0.0
    rules_31d = ScoringRules(window=31 * DAY)
    assert (
        get_wire_out_totals(refresh_incrementally(loaded, AS_OF + DAY, rules_31d))[
            "ageing"
        ]
        == 6000.0
    )
    refresh(loaded, AS_OF + DAY)
    assert get_wire_out_totals(refresh_incrementally(loaded, AS_OF))["ageing"] == 6000.0


def test_only_customers_with_changed_rows_are_affected(spark):
    accounts = [
        account("joint", "one"),
        account("joint", "two"),
        account("still", "untouched"),
    ]
    added = make_bank(
        spark, [], [], transactions=[wire_transfer(1.0, account_id="joint")]
    )
    expired = make_bank(spark, logs=[app_log(customer_id="ageing")])
    affected = affected_customers(make_df(spark, ACCOUNTS, accounts), added, expired)
    assert values(affected, "customer_id") == ["ageing", "one", "two"]


def test_backfill_overwrites_only_requested_days_and_is_point_in_time_correct(loaded):
    first, second, third = (date(2024, 1, day) for day in (10, 11, 12))
    backfill_scores(loaded, first, third)
    late_wires = [
        wire_transfer(5.0, AS_OF - 25 * DAY, "active"),
        wire_transfer(70.0, AS_OF - 20 * DAY, "active"),
    ]
    append(loaded, TRANSACTIONS, *late_wires)
    history = backfill_scores(loaded, second, third).where("customer_id = 'active'")
    assert values(history, "score_day", "wire_out_30d") == [
        (first, 0),
        (second, 5),
        (third, 75),
    ]


def test_score_history_supports_signals_on_any_feature(spark):
    duplicates = [
        posting(30.0, AS_OF - 2 * DAY, key, transaction_ref="same")
        for key in ("A1", "A2")
    ]
    bank = make_bank(
        spark,
        accounts=[account(), account("A2")],
        transactions=[*duplicates, posting()],
    )
    rules = ScoringRules(
        (
            Signal("busy", "txn_count_30d", ">", 1, 50),
            Signal("rich", "total_spend_30d", ">", 50, 5),
        )
    )
    history = score_history(bank, date(2024, 1, 29), date(2024, 1, 31), rules)
    assert [score for _, score in values(history, "score_day", "churn_score")] == [
        0,
        0.05,
        0.55,
    ]


def test_score_history_rejects_reversed_date_range(spark):
    with pytest.raises(ValueError, match="first_day"):
        score_history(make_bank(spark), date(2024, 1, 2), date(2024, 1, 1))
