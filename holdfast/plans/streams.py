"""Run streaming jobs to completion over the archived feed and read their output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.replay import (
    REPLAYS,
    quarantined_messages,
    recovered_messages,
    replay_rejects,
)
from holdfast.operators.events import ROUTES, accepted_rows
from holdfast.operators.features import wire_features
from holdfast.operators.relational import union_by_name
from holdfast.plans.inputs import (
    EXTRACT_TIME,
    FEED_END,
    ingest_archive,
    build_minimal_scores,
    scratch_warehouse,
)
from holdfast.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    LOGS,
    MESSAGES,
    REJECTS,
    SCORING_TABLES,
    TRANSACTIONS,
    TableSpec,
)
from holdfast.sources.extracts import extract_path, read_bank, read_extract
from holdfast.sources.feed import read_feed, split_archive
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming import alerts, monitors, scores, upserts

# Select expressions that map each ingest target table to common columns, such as ID and event time.
_RECORD_COLUMNS = {
    TRANSACTIONS: (
        "transaction_ref AS record_id",
        "account_id AS parent_id",
        "posting_date AS event_time",
        "amount",
    ),
    LOGS: (
        "log_id AS record_id",
        "customer_id AS parent_id",
        "event_timestamp AS event_time",
    ),
    CUSTOMERS: ("customer_id AS record_id", "created_at AS event_time"),
    REJECTS: ("reason",),
}


def ingested_records(warehouse: Warehouse) -> DataFrame:
    """Union the records from the four tables that the ingest job writes."""
    tables = {spec: warehouse.table(spec).read() for spec in ROUTES.values()}
    return _union_records(tables | {REJECTS: quarantined_messages(warehouse)})


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed into empty tables and list each message's target table."""
    warehouse = scratch_warehouse(spark, data_dir)
    ingest_archive(warehouse, data_dir)
    return ingested_records(warehouse)


def rejects_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the envelopes of rejected messages, replay them and list each one's target table."""
    warehouse = scratch_warehouse(spark, data_dir)
    ingest_archive(warehouse, data_dir)
    replay_rejects(warehouse)
    recovered = recovered_messages(warehouse.table(REPLAYS).read())
    tables = {spec: accepted_rows(recovered, route) for route, spec in ROUTES.items()}
    replay_results = _union_records(
        tables | {REJECTS: quarantined_messages(warehouse)}, "msg_offset"
    )
    rejects = (
        warehouse.table(REJECTS).read().selectExpr("msg_offset", "reason AS old_reason")
    )
    return rejects.join(replay_results, "msg_offset")


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's registrations into a table with one row per customer."""
    warehouse = scratch_warehouse(spark, data_dir, CUSTOMERS)
    upserts.upsert_customers(
        warehouse, _read_archive_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.keyed_table(upserts.KEYED_CUSTOMERS).read().drop("msg_offset")


def stream_churn_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = FEED_END, batches: int = 3
) -> DataFrame:
    """Replay the feed in micro-batches, rescoring only the customers affected by each batch."""
    warehouse = scratch_warehouse(spark, data_dir, *SCORING_TABLES)
    feed_path = (warehouse.folder / "replay").path
    files_per_batch = split_archive(
        read_extract(spark, data_dir, MESSAGES), feed_path, batches
    )
    messages = read_feed(spark, feed_path, files_per_batch=files_per_batch)
    scores.start_live_scoring(warehouse, messages, as_of).awaitTermination()
    return warehouse.keyed_table(scores.LIVE_SCORES).read()


def stream_wire_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Emit one alert per customer, on the message that takes their wire outflow above 5,000."""
    warehouse = scratch_warehouse(spark, data_dir, ACCOUNTS)
    messages = read_feed(spark, extract_path(data_dir, MESSAGES), in_order=True)
    features = wire_features(read_bank(spark, data_dir), as_of)
    alerts.alert_on_wire_totals(warehouse, messages, features, as_of).awaitTermination()
    return warehouse.table(alerts.WIRE_ALERTS).read()


def stream_high_risk_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the feed's transactions for customers who are already high risk."""
    warehouse = scratch_warehouse(spark, data_dir, ACCOUNTS)
    messages = _read_archive_stream(spark, data_dir)
    risk_scores = build_minimal_scores(spark, data_dir, as_of)
    alerts.watch_high_risk_activity(warehouse, messages, risk_scores).awaitTermination()
    return warehouse.table(alerts.HIGH_RISK_ACTIVITY).read()


def stream_error_then_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wire transfers that a customer sent within one day after an app error."""
    warehouse = scratch_warehouse(spark, data_dir, ACCOUNTS)
    alerts.match_errors_with_wires(
        warehouse, _read_archive_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.keyed_table(alerts.WIRES_AFTER_ERRORS).read()


def stream_dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed's transactions."""
    warehouse = scratch_warehouse(spark, data_dir)
    monitors.drop_resent_transactions(
        warehouse, _read_archive_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.table(monitors.DISTINCT_TRANSACTIONS).read()


def stream_transaction_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum transactions by code in five-minute windows, including late events."""
    warehouse = scratch_warehouse(spark, data_dir)
    monitors.track_transaction_windows(
        warehouse, _read_archive_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.keyed_table(monitors.TRANSACTION_WINDOWS).read()


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the app error rate per device over a one-hour sliding window."""
    warehouse = scratch_warehouse(spark, data_dir)
    monitors.track_error_rates(
        warehouse, _read_archive_stream(spark, data_dir)
    ).awaitTermination()
    return warehouse.keyed_table(monitors.ERROR_RATES).read()


def _union_records(
    tables: dict[TableSpec, DataFrame], *extra_columns: str
) -> DataFrame:
    return union_by_name(
        df.selectExpr(
            *extra_columns, f"'{spec.name}' AS target", *_RECORD_COLUMNS[spec]
        )
        for spec, df in tables.items()
    )


def _read_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, extract_path(data_dir, MESSAGES))
