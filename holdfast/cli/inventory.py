"""Registry of all warehouse tables maintained by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from holdfast.jobs.backfill import CUSTOMER_HISTORY, SCORE_HISTORY
from holdfast.jobs.bootstrap import QUARANTINE
from holdfast.jobs.ledger import KEYED_LEDGER, SUPERSEDED
from holdfast.jobs.refresh import FEATURE_TABLE, PREDICTION_TABLE, has_scores
from holdfast.jobs.replay import REPLAYS, quarantined_messages
from holdfast.jobs.retention import DRAFTS
from holdfast.jobs.serving import ServingContext
from holdfast.operators.reports import VIEW_NAME
from holdfast.schemas import BASE_TABLES, REJECTS
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import alerts, ingest, monitors, risk_checks, scores, upserts

APPEND_TABLES = (
    *BASE_TABLES,
    QUARANTINE,
    DRAFTS,
    SUPERSEDED,
    REJECTS,
    REPLAYS,
    risk_checks.RISK_ENTRIES,
    risk_checks.CHECK_OUTCOMES,
    ingest.INGEST_LOG,
    monitors.DISTINCT_TRANSACTIONS,
    alerts.HIGH_RISK_ACTIVITY,
    alerts.WIRE_ALERTS,
    alerts.SEEN_WIRES,
    alerts.SEEN_ERRORS,
)

KEYED_TABLES = (
    KEYED_LEDGER,
    CUSTOMER_HISTORY,
    upserts.KEYED_CUSTOMERS,
    scores.LIVE_SCORES,
    scores.LIVE_TOTALS,
    scores.COUNTED_ITEMS,
    monitors.TRANSACTION_WINDOWS,
    monitors.ERROR_RATES,
    alerts.WIRE_TOTALS,
    alerts.WIRES_AFTER_ERRORS,
)


def load_stored_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return all tables by name. Unwritten tables are empty; scores appear only after a refresh."""
    tables = {spec.name: warehouse.table(spec).read() for spec in APPEND_TABLES}
    tables |= {spec.name: warehouse.keyed_table(spec).read() for spec in KEYED_TABLES}
    tables[REJECTS.name] = quarantined_messages(warehouse)
    tables[SCORE_HISTORY.name] = warehouse.daily_table(SCORE_HISTORY).read()
    if has_scores(warehouse):
        context = ServingContext(warehouse)
        tables[FEATURE_TABLE.name] = context.snapshot.features()
        tables[PREDICTION_TABLE.name] = context.snapshot.predictions()
        tables[VIEW_NAME] = context.view()
    return tables
