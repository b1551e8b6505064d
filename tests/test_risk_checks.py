"""Tests that outreach is triggered if and only if a customer becomes high risk."""

from __future__ import annotations

from functools import partial

from holdfast.jobs.refresh import refresh
from holdfast.jobs.retention import DRAFTS, RetentionPolicy
from holdfast.models.text import offline_writer
from holdfast.operators.scoring import ScoringRules, Signal
from holdfast.schemas import BASE_TABLES, CONTACTS, CUSTOMERS, LOGS
from holdfast.streaming.risk_checks import RISK_ENTRIES, check_risk
from tests.support import (
    AS_OF,
    DAY,
    app_log,
    contact,
    customer,
    write_feed_messages,
    make_message_body,
    make_message_rows,
    run_with_crashes,
    values,
    write_extracts,
)

INACTIVITY_HIGH_RISK_RULES = ScoringRules(
    (Signal("silent", "active_days_30d", "<", 1, 70),)
)


def test_prioritises_newly_high_risk_customers_and_skips_drafting_if_none(
    warehouse, tmp_path
):
    lapsing_ids = ("fading", "resting", "waiting")
    tables = {
        CUSTOMERS: [customer(customer_id) for customer_id in ("backlog", *lapsing_ids)],
        LOGS: [app_log(AS_OF - 30 * DAY, customer_id) for customer_id in lapsing_ids],
        CONTACTS: [contact(AS_OF, "resting")],
    }
    warehouse.attach_extracts(write_extracts(tmp_path, tables), BASE_TABLES)
    refresh(warehouse, AS_OF, INACTIVITY_HIGH_RISK_RULES)

    def run_check(day, *new_ids):
        write_feed_messages(
            tmp_path / "feed",
            make_message_rows(
                make_message_body("USER", customer(key)) for key in new_ids
            ),
        )
        policy = RetentionPolicy(offline_writer, cap=2)
        feed_path = str(tmp_path / "feed")
        run_once = partial(
            check_risk,
            warehouse,
            feed_path,
            AS_OF + day * DAY,
            policy,
            INACTIVITY_HIGH_RISK_RULES,
        )
        if day == 1:
            assert run_with_crashes(run_once) >= 5
        return values(run_once(), "customer_id", "entered", "old_class", "outcome")

    assert run_check(1, "new") == [
        ("fading", True, "LOW", "contacted"),
        ("new", True, None, "contacted"),
        ("resting", True, "LOW", "cooldown"),
        ("waiting", True, "LOW", "waiting"),
    ]
    assert run_check(2) == []
    assert run_check(3, "newer") == [
        ("backlog", False, "HIGH", "contacted"),
        ("newer", True, None, "contacted"),
    ]
    row_counts = [
        warehouse.table(spec).read().count()
        for spec in (RISK_ENTRIES, DRAFTS, CONTACTS)
    ]
    assert row_counts == [5, 4, 5]
