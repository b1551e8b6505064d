"""Monitoring tables maintained by stateful streaming aggregations.

None of the queries uses a watermark: an event that arrives weeks late must still update its window,
and a duplicate must be detected no matter how long after the original it arrives.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.operators.events import parse_messages
from holdfast.operators.throughput import error_rates, transaction_windows
from holdfast.schemas import TRANSACTIONS, TableSpec
from holdfast.sources.tables import KeyedTable
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import start_aggregation

TRANSACTION_WINDOWS = TableSpec.of(
    "transaction_windows",
    window_start="timestamp_ntz",
    transaction_code="string",
    txn_count="bigint",
    total_amount="double",
    max_amount="double",
).keyed_by("window_start", "transaction_code")

ERROR_RATES = TableSpec.of(
    "error_rates",
    window_start="timestamp_ntz",
    device_os="string",
    log_count="bigint",
    error_count="bigint",
    error_rate="double",
).keyed_by("window_start", "device_os")

DISTINCT_TRANSACTIONS = replace(TRANSACTIONS, name="distinct_transactions")


def track_transaction_windows(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain counts and totals per transaction code over five-minute windows."""
    windows = transaction_windows(parse_messages(messages, "TXN"))
    return _start_window_upserts(
        warehouse, windows, warehouse.keyed_table(TRANSACTION_WINDOWS), every
    )


def track_error_rates(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Maintain the app's error rate per device OS over one-hour windows sliding by 15 minutes."""
    windows = error_rates(parse_messages(messages, "LOG"))
    return _start_window_upserts(
        warehouse, windows, warehouse.keyed_table(ERROR_RATES), every
    )


def drop_resent_transactions(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate the transaction stream, appending each distinct transaction once.

    Streaming ``dropDuplicates`` would shuffle a burst of duplicates to a single task, whereas an
    aggregation combines them map-side. Spark assigns one timestamp per micro-batch and reuses it on
    replay, so a transaction is new as long as all its occurrences share one batch timestamp.
    """
    new_transactions = (
        parse_messages(messages, "TXN")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*TRANSACTIONS.columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )
    table = warehouse.table(DISTINCT_TRANSACTIONS)
    checkpoint = warehouse.checkpoint(table.spec.name)
    return start_aggregation(new_transactions, table.append, checkpoint, every)


def _start_window_upserts(
    warehouse: Warehouse, windows: DataFrame, table: KeyedTable, every: timedelta | None
) -> StreamingQuery:
    checkpoint = warehouse.checkpoint(table.spec.name)
    return start_aggregation(windows, table.upsert, checkpoint, every)
