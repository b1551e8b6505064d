"""Serve reports, metrics and SQL queries from published warehouse data without rescoring."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame

from holdfast.jobs.refresh import ScoreSnapshot, current_snapshot, previous_snapshot
from holdfast.operators import (
    app_health,
    calibration,
    contacts,
    exposure,
    households,
    journeys,
    monitoring,
    outreach,
    quality,
    reports,
    scoring,
)
from holdfast.operators.metrics import semantic_tables
from holdfast.schemas import (
    ACCOUNTS,
    BASE_TABLES,
    CASES,
    CONTACTS,
    CUSTOMERS,
    LOGS,
    TRANSACTIONS,
    TableSpec,
)
from holdfast.sources.warehouse import Warehouse


class ServingContext:
    """Access to warehouse tables and a score snapshot that is pinned on first use.

    All queries on an instance use the same snapshot, keeping dashboard panels consistent.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @cached_property
    def snapshot(self) -> ScoreSnapshot:
        """The snapshot of features and predictions being served."""
        return current_snapshot(self.warehouse)

    @cached_property
    def previous(self) -> ScoreSnapshot:
        """The snapshot preceding ``snapshot``."""
        return previous_snapshot(self.warehouse, self.snapshot)

    def rows(self, spec: TableSpec) -> DataFrame:
        """Read all rows of the given table."""
        return self.warehouse.table(spec).read()

    def base_tables(self) -> quality.Tables:
        """Read the six base tables."""
        return {spec: self.rows(spec) for spec in BASE_TABLES}

    def view(self) -> DataFrame:
        """Build the analyst view, which includes contacts as soon as they are logged."""
        scores = self.snapshot.scores()
        registrations = self.snapshot.predictions()
        return reports.analyst_view(
            scores, registrations, self.rows(CONTACTS), self.snapshot.as_of
        )

    def semantic_tables(self) -> dict[str, DataFrame]:
        """Return the tables that ``metrics`` uses to evaluate the semantic model."""
        customers = self.rows(CUSTOMERS)
        log = self.rows(CONTACTS)
        tables = semantic_tables(
            self.snapshot.scores(), customers, log, self.snapshot.as_of
        )
        return tables | {reports.VIEW_NAME: self.view()}

    def register_view(self) -> DataFrame:
        """Register the analyst view as a temporary view and return it."""
        view = self.view()
        view.createOrReplaceTempView(reports.VIEW_NAME)
        return view


def _build_retention_backlog(data: ServingContext) -> DataFrame:
    snapshot = data.snapshot
    return outreach.retention_candidates(
        snapshot.scores(), data.rows(CONTACTS), snapshot.as_of
    )


def _build_households(data: ServingContext) -> DataFrame:
    return households.customer_households(data.rows(CUSTOMERS), data.rows(ACCOUNTS))


def _build_household_backlog(data: ServingContext) -> DataFrame:
    scores = data.snapshot.scores()
    as_of = data.snapshot.as_of
    return outreach.household_candidates(
        scores, _build_households(data), data.rows(CONTACTS), as_of
    )


def _build_high_risk_briefing(data: ServingContext) -> DataFrame:
    snapshot = data.snapshot
    return exposure.high_risk_briefing(
        data.warehouse.bank(), snapshot.scores(), snapshot.as_of
    )


def _build_error_impact(data: ServingContext) -> DataFrame:
    logs = data.warehouse.table(LOGS).read(
        data.snapshot.as_of - data.snapshot.rules.window
    )
    return app_health.error_code_impact(logs, data.snapshot.scores())


def _get_previous_and_current_scores(
    data: ServingContext,
) -> tuple[DataFrame, DataFrame]:
    return data.previous.scores(), data.snapshot.scores()


REPORTS: dict[str, Callable[[ServingContext], DataFrame]] = {
    # Dashboard panels
    "risk_summary": lambda data: reports.risk_summary(data.snapshot.predictions()),
    "risk_distribution": lambda data: reports.risk_distribution(
        data.snapshot.predictions()
    ),
    "score_by_segment": lambda data: reports.score_by_segment(
        data.snapshot.predictions()
    ),
    "high_risk_report": lambda data: reports.high_risk_report(
        data.snapshot.predictions()
    ),
    "recent_transactions": lambda data: reports.recent_transactions(
        data.rows(TRANSACTIONS)
    ),
    "recent_errors": lambda data: reports.recent_errors(data.rows(LOGS)),
    "recent_interventions": lambda data: reports.recent_interventions(
        data.rows(CONTACTS)
    ),
    # Saved queries
    "high_risk_customers": lambda data: reports.high_risk_customers(data.view()),
    "avg_churn_by_segment": lambda data: reports.avg_churn_by_segment(data.view()),
    "high_wire_out_customers": lambda data: reports.high_wire_out_customers(
        data.view()
    ),
    "low_sentiment_high_risk": lambda data: reports.low_sentiment_high_risk(
        data.view()
    ),
    "emails_sent_today": lambda data: reports.emails_sent_today(
        data.rows(CONTACTS), data.snapshot.as_of
    ),
    # Retention team reports
    "retention_candidates": _build_retention_backlog,
    "household_candidates": _build_household_backlog,
    "high_risk_briefing": _build_high_risk_briefing,
    "risk_signals": lambda data: scoring.risk_signals(
        data.snapshot.features(), data.snapshot.rules
    ),
    "balance_at_risk": lambda data: exposure.balance_at_risk(
        data.rows(ACCOUNTS), data.snapshot.scores()
    ),
    # Changes since the previous refresh
    "newly_high_risk": lambda data: monitoring.newly_high_risk(
        *_get_previous_and_current_scores(data)
    ),
    "feature_drift": lambda data: monitoring.feature_drift(
        *_get_previous_and_current_scores(data)
    ),
    "signal_changes": lambda data: monitoring.signal_changes(
        *_get_previous_and_current_scores(data), data.snapshot.rules
    ),
    # App health
    "error_code_impact": _build_error_impact,
    "error_spikes": lambda data: app_health.detect_error_spikes(data.rows(LOGS)),
    "app_sessions": lambda data: app_health.sessionize_logs(data.rows(LOGS)),
    "errors_before_cases": lambda data: journeys.errors_before_cases(
        data.rows(CASES), data.rows(LOGS)
    ),
    # Analyses
    "customer_households": _build_households,
    "threshold_sweep": lambda data: calibration.sweep_thresholds(
        data.snapshot.features(), rules=data.snapshot.rules
    ),
    "wire_threshold_crossings": lambda data: journeys.wire_threshold_crossings(
        data.warehouse.bank(), data.snapshot.rules
    ),
    "intervention_effect": lambda data: journeys.intervention_effect(
        data.rows(CONTACTS), data.warehouse.bank(), data.snapshot.as_of
    ),
    # Audits
    "table_counts": lambda data: quality.table_counts(data.base_tables()),
    "constraint_violations": lambda data: quality.constraint_violations(
        data.base_tables()
    ),
    "duplicate_keys": lambda data: quality.duplicate_keys(data.base_tables()),
    "orphan_keys": lambda data: quality.orphan_keys(data.base_tables()),
    "cooldown_violations": lambda data: contacts.cooldown_violations(
        data.rows(CONTACTS)
    ),
}
