"""Decode an archived feed in one batch, and publish stored rows as a feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import throughput
from holdfast.operators.events import (
    ROUTES,
    decode_messages,
    encode_messages,
    parse_messages,
    rejected_messages,
    route_messages,
)
from holdfast.plans.inputs import read_archived_messages
from holdfast.sources.extracts import read_extract
from holdfast.sources.feed import FLUSH_INTERVAL, FLUSH_ROWS, publish
from holdfast.sources.folders import scratch_folder

log = logging.getLogger(__name__)

_PUBLISHED_IDS_SCHEMA = """event_type string, payload struct<
    transaction_ref: string, log_id: string, customer_id: string,
    posting_date: string, event_timestamp: string, join_date: string>"""


def route_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's target table, or the reason its envelope cannot be routed."""
    routed = route_messages(read_archived_messages(spark, data_dir))
    return routed.select("msg_offset", "route", "reason")


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected messages with their rejection reason and raw body."""
    rejects = rejected_messages(
        decode_messages(read_archived_messages(spark, data_dir))
    )
    return scratch_folder(spark, "rejects").store(rejects).drop("received_at")


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted transaction messages into ledger rows."""
    return parse_messages(read_archived_messages(spark, data_dir), "TXN")


def parse_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted log messages into app log rows."""
    return parse_messages(read_archived_messages(spark, data_dir), "LOG")


def parse_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse accepted registration messages into customer rows with their arrival timestamps."""
    return parse_messages(read_archived_messages(spark, data_dir), "USER")


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write row counts per flush and route for a consumer flushing every 5 seconds or 500 rows."""
    decoded = decode_messages(read_archived_messages(spark, data_dir))
    flushes = throughput.flush_counts(decoded, FLUSH_INTERVAL, FLUSH_ROWS)
    return scratch_folder(spark, "flushes").store(flushes)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from event time to arrival for transactions and logs."""
    return throughput.feed_lateness(
        decode_messages(read_archived_messages(spark, data_dir))
    )


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all transactions, logs and customers to a directory and read the messages back."""
    topic = scratch_folder(spark, "topic").path
    tables = {
        route: read_extract(spark, data_dir, spec) for route, spec in ROUTES.items()
    }
    log.info(
        "published %d messages to %s", publish(encode_messages(tables), topic), topic
    )
    messages = spark.read.text(topic, recursiveFileLookup=True).selectExpr(
        "value AS body", f"from_json(value, '{_PUBLISHED_IDS_SCHEMA}') AS message"
    )
    return messages.select(
        "body", "message.event_type", "message.payload.*"
    ).selectExpr(
        "event_type",
        "coalesce(transaction_ref, log_id, customer_id) AS record_id",
        "CAST(coalesce(posting_date, event_timestamp, join_date) AS timestamp_ntz) AS event_time",
        "body",
    )
