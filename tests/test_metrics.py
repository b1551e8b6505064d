"""Tests for querying semantic model measures by name."""

from __future__ import annotations

from datetime import datetime

import pytest

from holdfast.jobs.refresh import FEATURE_TABLE
from holdfast.operators.metrics import metrics, semantic_tables
from holdfast.operators.scoring import score_features
from holdfast.schemas import CONTACTS, CUSTOMERS
from tests.support import AS_OF, DAY, contact, customer, make_df, get_single_row, values


@pytest.fixture(scope="module")
def tables(spark):
    customers = [
        customer("C1", segment="Student", created_at=AS_OF - DAY),
        customer("C1", segment="Established", created_at=AS_OF),
        customer("C2"),
    ]
    features = [
        {"customer_id": "C1", "wire_out_30d": 0.1},
        {"customer_id": "C2", "wire_out_30d": 0.2},
    ]
    contacts = [
        contact(AS_OF - DAY),
        contact(AS_OF - 40 * DAY),
        contact(None, "unknown"),
    ]
    scores = score_features(make_df(spark, FEATURE_TABLE, features))
    return semantic_tables(
        scores,
        make_df(spark, CUSTOMERS, customers),
        make_df(spark, CONTACTS, contacts),
        AS_OF,
    )


def test_default_aggregation_can_be_overridden(tables):
    result = metrics(tables, ["customer_count", "wire_out_30d", "wire_out_30d:max"])
    assert get_single_row(result) == {
        "customer_count": 2,
        "wire_out_30d": 0.4,
        "wire_out_30d_max": 0.2,
    }


def test_filter_accepts_multiple_values_and_null(tables):
    result = metrics(tables, ["wire_out_30d"], where={"segment": ["Student", None]})
    assert get_single_row(result) == {"wire_out_30d": 0.3}


def test_groups_and_filters_by_time_grain(tables):
    january_filter = {"created_at:month": datetime(2024, 1, 1)}
    result = metrics(tables, ["emails_sent"], ["created_at:week"], january_filter)
    assert get_single_row(result) == {
        "created_at_week": datetime(2024, 1, 29),
        "emails_sent": 1,
    }


def test_dimension_join_does_not_duplicate_or_drop_contacts(tables):
    result = metrics(tables, ["emails_sent"], ["segment"])
    assert values(result, "segment", "emails_sent") == [("Established", 2), (None, 1)]


def test_subtotal_is_distinguished_from_null_group(tables):
    result = metrics(tables, ["customer_count"], ["segment"], subtotals=True)
    assert values(result, "rolled_up", "segment", "customer_count") == [
        (0, "Established", 1),
        (0, "Student", 1),
        (0, None, 1),
        (1, None, 2),
    ]


@pytest.mark.parametrize(
    "question",
    [
        {"measures": []},
        {"measures": ["profit"]},
        {"measures": ["churn_score:median"]},
        {"measures": ["churn_score", "emails_sent"]},
        {"measures": ["churn_score"], "by": ["colour"]},
        {"measures": ["churn_score"], "by": ["generated_email"]},
        {"measures": ["churn_score"], "by": ["segment:day"]},
        {"measures": ["churn_score"], "by": ["computed_at:fortnight"]},
        {"measures": ["churn_score"], "where": {"1 = 1": True}},
    ],
)
def test_rejects_invalid_queries(tables, question):
    with pytest.raises(ValueError):
        metrics(tables, **question)
