"""Streaming upserts into keyed tables: the current customers and the deduplicated ledger."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.jobs.ledger import KEYED_LEDGER, build_keyed_ledger, merge_into_ledger
from holdfast.operators.customers import current_customers
from holdfast.operators.events import parse_messages
from holdfast.operators.materialize import cached
from holdfast.operators.merges import customer_changes, with_empty_merge_metadata
from holdfast.schemas import CUSTOMERS, TRANSACTIONS
from holdfast.sources.feed import require_offsets
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import start

KEYED_CUSTOMERS = CUSTOMERS.extended(
    "keyed_customers", outcome="string", msg_offset="bigint"
)


def upsert_customers(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Merge registration messages into a table initialized from the warehouse's current customers."""
    require_offsets(messages)
    table = warehouse.keyed_table(KEYED_CUSTOMERS)
    if not table.exists():
        table.replace(
            with_empty_merge_metadata(
                current_customers(warehouse.table(CUSTOMERS).read())
            )
        )

    def merge_batch(registrations: DataFrame, batch_name: str) -> None:
        with cached(registrations):
            table.upsert(
                customer_changes(table.read(only=registrations), registrations),
                batch_name,
            )

    checkpoint = warehouse.checkpoint(KEYED_CUSTOMERS.name)
    return start(parse_messages(messages, "USER"), merge_batch, checkpoint, every)


def upsert_transactions(
    warehouse: Warehouse, messages: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Merge transaction messages into a keyed ledger initialized from the warehouse's ledger."""
    require_offsets(messages)
    build_keyed_ledger(warehouse, warehouse.table(TRANSACTIONS).read())
    merge_batch = partial(merge_into_ledger, warehouse)
    checkpoint = warehouse.checkpoint(KEYED_LEDGER.name)
    return start(parse_messages(messages, "TXN"), merge_batch, checkpoint, every)
