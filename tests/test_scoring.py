"""Tests for risk signals, churn scores and risk tiers."""

from __future__ import annotations

import json
from itertools import compress, product

import pytest

from holdfast.jobs.refresh import FEATURE_TABLE
from holdfast.operators.scoring import (
    STANDARD_RULES,
    ScoringRules,
    Signal,
    churn_predictions,
    risk_signals,
    score_features,
)
from holdfast.schemas import CUSTOMERS
from tests.support import DAY, collect_by_key, customer, make_df, get_single_row, values

# Feature values at and just past each threshold, and the points each signal contributes.
FEATURES_AT_THRESHOLD = {
    "wire_out_30d": 5000.0,
    "support_cases_30d": 2,
    "avg_sentiment": 0.4,
    "error_count_30d": 5,
    "active_days_30d": 5,
}
FEATURES_PAST_THRESHOLD = dict(
    zip(FEATURES_AT_THRESHOLD, (5000.01, 3, 0.39, 6, 4), strict=True)
)
SIGNAL_POINTS = (25, 20, 20, 15, 20)


def test_score_and_tier_for_all_signal_combinations(spark):
    combinations = {str(flags): flags for flags in product((False, True), repeat=5)}
    rows = [
        {"customer_id": name}
        | FEATURES_AT_THRESHOLD
        | dict(compress(FEATURES_PAST_THRESHOLD.items(), flags))
        for name, flags in combinations.items()
    ]
    scores = collect_by_key(score_features(make_df(spark, FEATURE_TABLE, rows)))
    for name, flags in combinations.items():
        points = sum(compress(SIGNAL_POINTS, flags))
        tier = "HIGH" if points >= 70 else "MEDIUM" if points >= 40 else "LOW"
        assert (scores[name]["churn_score"], scores[name]["risk_class"]) == (
            points / 100,
            tier,
        )


@pytest.mark.parametrize(
    ("points", "score", "tier"), [(150, 1.0, "HIGH"), (-30, 0.0, "LOW")]
)
def test_custom_signal_points_are_reported_and_score_is_clamped(
    spark, points, score, tier
):
    rules = ScoringRules((Signal("busy", "txn_count_30d", ">", 9, points),))
    features_df = make_df(
        spark, FEATURE_TABLE, [{"customer_id": "C1", "txn_count_30d": 10}]
    )
    assert get_single_row(score_features(features_df, rules))["risk_class"] == tier
    breakdown = get_single_row(risk_signals(features_df, rules))
    assert breakdown == {
        "customer_id": "C1",
        "busy_points": points,
        "churn_score": score,
    }


def test_predictions_preserve_duplicate_customer_rows(spark):
    scores_df = score_features(
        make_df(spark, FEATURE_TABLE, [{"customer_id": "C1"} | FEATURES_PAST_THRESHOLD])
    )
    customers_df = make_df(
        spark, CUSTOMERS, [customer(), customer(), customer(full_name="Bo")]
    )
    actual = values(
        churn_predictions(scores_df, customers_df), "full_name", "churn_score"
    )
    assert actual == [("Ada", 1.0), ("Ada", 1.0), ("Bo", 1.0)]


def test_rules_round_trip_through_json():
    rules = ScoringRules(high_points=80, window=1.5 * DAY).with_thresholds(wire=2500)
    assert ScoringRules.from_dict(json.loads(json.dumps(rules.to_dict()))) == rules
    assert ScoringRules.from_dict({}) == STANDARD_RULES


@pytest.mark.parametrize(
    "declare",
    [
        lambda: Signal("wire", "balance", ">", 1, 10),
        lambda: Signal("wire", "wire_out_30d", ">=", 1, 10),
        lambda: Signal("wire", "wire_out_30d", ">", 1, 0.25),
        lambda: Signal("a' b", "wire_out_30d", ">", 1, 10),
        lambda: ScoringRules(signals=()),
        lambda: ScoringRules(STANDARD_RULES.signals * 2),
        lambda: ScoringRules(high_points=30),
        lambda: ScoringRules.from_dict({"window_days": 0}),
        lambda: ScoringRules.from_dict({"high": 70}),
        lambda: STANDARD_RULES.with_thresholds(balance=1),
    ],
)
def test_invalid_rules_are_rejected(declare):
    with pytest.raises(ValueError):
        declare()
