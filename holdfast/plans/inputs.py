"""Default reference times and shared inputs for the predefined queries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.retention import RetentionPolicy
from holdfast.models.text import offline_writer
from holdfast.operators.reports import analyst_view
from holdfast.operators.scoring import (
    churn_predictions,
    score_customers_minimal,
    score_customers,
)
from holdfast.schemas import CONTACTS, CUSTOMERS, MESSAGES, TableSpec
from holdfast.sources.extracts import extract_path, read_bank, read_extract
from holdfast.sources.folders import scratch_folder
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.ingest import ingest_feed

# Default snapshot time of the extracts. The feed is assumed to cover the following three days.
EXTRACT_TIME = datetime(2024, 1, 31)
FEED_END = datetime(2024, 2, 3)
HISTORY_START = date(2024, 1, 1)
HISTORY_END = EXTRACT_TIME.date()

# The queries log contacts to scratch tables, so static text can replace model output.
OFFLINE_POLICY = RetentionPolicy(offline_writer)


def build_scores(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Return one row per customer with features, churn score and risk tier."""
    return score_customers(read_bank(spark, data_dir), as_of)


def build_minimal_scores(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Return one row per customer with churn score, risk tier and only the required features."""
    return score_customers_minimal(read_bank(spark, data_dir), as_of)


def build_predictions(spark: SparkSession, data_dir: str, as_of: datetime) -> DataFrame:
    """Return one row per registration with churn score and risk tier."""
    customers = read_extract(spark, data_dir, CUSTOMERS)
    return churn_predictions(build_minimal_scores(spark, data_dir, as_of), customers)


def build_analyst_view(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Build the analyst view from scores, customers and contacts."""
    customers, contacts = (
        read_extract(spark, data_dir, spec) for spec in (CUSTOMERS, CONTACTS)
    )
    return analyst_view(
        build_scores(spark, data_dir, as_of), customers, contacts, as_of
    )


def scratch_warehouse(
    spark: SparkSession, data_dir: str, *seed_tables: TableSpec
) -> Warehouse:
    """Create a warehouse with extracts attached for ``seed_tables``. Other tables start empty."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse").path)
    warehouse.attach_extracts(data_dir, seed_tables)
    return warehouse


def read_archived_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived feed as a batch DataFrame."""
    return read_extract(spark, data_dir, MESSAGES)


def ingest_archive(warehouse: Warehouse, data_dir: str) -> None:
    """Stream the archived feed into the warehouse, blocking until all messages are processed."""
    ingest_feed(
        warehouse, extract_path(data_dir, MESSAGES), flush_interval=None
    ).awaitTermination()
