"""Trigger retention outreach whenever a customer becomes high risk, regardless of the cause."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from holdfast.functions.times import TICK, timestamp_literal, to_ticks
from holdfast.jobs.refresh import ScoreSnapshot, current_snapshot, refresh, snapshot_at
from holdfast.jobs.retention import RetentionPolicy, run_retention
from holdfast.operators.contacts import recent_contacts
from holdfast.operators.monitoring import newly_high_risk
from holdfast.operators.relational import union_by_name
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules
from holdfast.schemas import CONTACTS, TableSpec
from holdfast.sources.tables import format_batch_name
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.ingest import ingest_feed
from holdfast.streaming.runner import window_start

# Change feed for the predictions: one row each time a customer transitions to HIGH.
RISK_ENTRIES = TableSpec.of(
    "risk_entries",
    checked_at="timestamp_ntz",
    customer_id="string",
    old_class="string",
    churn_score="double",
)
CHECK_OUTCOMES = TableSpec.of(
    "risk_check_outcomes",
    checked_at="timestamp_ntz",
    customer_id="string",
    entered="boolean",
    old_class="string",
    churn_score="double",
    outcome="string",
)

_WRITER = "risk-check"


def check_risk(
    warehouse: Warehouse,
    feed: str,
    as_of: datetime,
    policy: RetentionPolicy,
    rules: ScoringRules = STANDARD_RULES,
) -> DataFrame:
    """Ingest pending messages, refresh the scores and run retention if any customer became HIGH.

    Scores are compared with the previous check's, or with the published scores on the first check.
    Newly HIGH customers take priority over the backlog. Returns the ``outcome`` (contacted,
    cooldown or waiting) for each newly HIGH or contacted customer. Retry an interrupted check with
    the same ``as_of``; if it had not recorded its entries yet, the next check also detects them.
    """
    entries = warehouse.table(RISK_ENTRIES)
    outcomes = warehouse.table(CHECK_OUTCOMES)
    batch_name = format_batch_name(_WRITER, to_ticks(as_of))
    checked_at = timestamp_literal(as_of)
    if not entries.has(batch_name):
        previous = _last_checked_snapshot(warehouse)
        ingest_feed(warehouse, feed, flush_interval=None).awaitTermination()
        transitions = newly_high_risk(
            previous.scores(), refresh(warehouse, as_of, rules).scores()
        )
        entry_rows = transitions.selectExpr(
            "customer_id", "old_class", "new_score AS churn_score"
        )
        entries.append(entry_rows.withColumn("checked_at", checked_at), batch_name)

    newly_high = _filter_by_check_time(entries.read(), as_of)
    if not outcomes.has(batch_name) and not newly_high.isEmpty():
        scores = snapshot_at(warehouse, as_of).scores()
        contacted = run_retention(
            warehouse, scores, as_of, policy, batch_name, first=newly_high
        ).contacts
        in_cooldown = recent_contacts(
            warehouse.table(CONTACTS).read(), as_of, policy.cooldown
        )
        outcome_rows = _build_outcomes(newly_high, contacted, in_cooldown)
        outcomes.append(outcome_rows.withColumn("checked_at", checked_at), batch_name)
    return _filter_by_check_time(outcomes.read(), as_of)


def _filter_by_check_time(df: DataFrame, as_of: datetime) -> DataFrame:
    return df.where(df.checked_at == timestamp_literal(as_of))


def _last_checked_snapshot(warehouse: Warehouse) -> ScoreSnapshot:
    """Return the snapshot of the last check that recorded its entries, or the initial snapshot."""
    initial_as_of = window_start(
        warehouse.checkpoint(_WRITER), current_snapshot(warehouse).as_of
    )
    ticks = warehouse.table(RISK_ENTRIES).last_number(_WRITER)
    return snapshot_at(
        warehouse, initial_as_of if ticks < 0 else datetime.min + ticks * TICK
    )


def _build_outcomes(
    newly_high: DataFrame, contacted: DataFrame, in_cooldown: DataFrame
) -> DataFrame:
    from_backlog = contacted.join(newly_high, "customer_id", "left_anti").selectExpr(
        "customer_id", "churn_score", "'HIGH' AS old_class", "false AS entered"
    )
    return (
        union_by_name([newly_high.selectExpr("*", "true AS entered"), from_backlog])
        .join(contacted.select("customer_id", "intervention_id"), "customer_id", "left")
        .join(in_cooldown, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "entered",
            "old_class",
            "churn_score",
            """CASE WHEN intervention_id IS NOT NULL THEN 'contacted'
                    WHEN last_contact_at IS NOT NULL THEN 'cooldown'
                    ELSE 'waiting' END AS outcome""",
        )
    )
