"""Tests for feature drift between two refreshes."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from holdfast.operators.features import FEATURES
from holdfast.plans.scoring import feature_drift
from tests.support import collect_by_key, collect_rows, run_reference_sql


def get_expected_bucket(feature: str, value: float) -> float:
    if feature == "avg_sentiment":
        return math.floor(value * 10)
    return math.copysign((int(abs(value)) + 1).bit_length() - 1, value)


def test_population_stability_index_matches_reference_calculation(spark, awkward_dir):
    tables = [
        collect_rows(run_reference_sql(awkward_dir, name))
        for name in ("scores", "scores_after_feed")
    ]
    drift = collect_by_key(feature_drift(spark, awkward_dir), "feature")
    assert set(drift) == set(FEATURES)
    for feature, row in drift.items():
        histograms = [
            Counter(get_expected_bucket(feature, record[feature]) for record in table)
            for table in tables
        ]
        buckets = list(histograms[0] | histograms[1])
        old_dist, new_dist = (
            [
                (counts[bucket] + 0.5) / (counts.total() + 0.5 * len(buckets))
                for bucket in buckets
            ]
            for counts in histograms
        )
        psi = sum(
            (q - p) * math.log(q / p) for p, q in zip(old_dist, new_dist, strict=True)
        )
        assert row["stability_index"] == pytest.approx(psi)
        assert [row["old_customers"], row["new_customers"]] == list(map(len, tables))
