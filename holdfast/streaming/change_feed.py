"""Stream rows appended to a table and trigger retention runs on new transactions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.functions.times import utc_now
from holdfast.jobs.refresh import REFRESH_INTERVAL, refresh
from holdfast.jobs.retention import RetentionPolicy, run_retention
from holdfast.operators.scoring import STANDARD_RULES, ScoringRules
from holdfast.schemas import CONTACTS, TRANSACTIONS, TableSpec
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import BatchHandler, start


class ChangeFeed:
    """A per-consumer feed of the rows appended to a table, delivered once in arrival order."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec, consumer: str) -> None:
        self._table = warehouse.table(spec)
        self._checkpoint = warehouse.checkpoint(f"{spec.name}-{consumer}")

    def open(self) -> None:
        """Advance the checkpoint past existing rows without reading them. No-op if already open."""
        opened_marker = self._checkpoint / "_opened"
        if not opened_marker.exists():
            self.start(lambda df, batch: None).awaitTermination()
            opened_marker.create()

    def start(
        self, handler: BatchHandler, every: timedelta | None = None
    ) -> StreamingQuery:
        """Stream rows from the checkpoint, or from the beginning if the feed was never opened."""
        return start(self._table.stream(), handler, self._checkpoint, every)


def retain_on_new_transactions(
    warehouse: Warehouse,
    policy: RetentionPolicy,
    every: timedelta | None = REFRESH_INTERVAL,
    clock: Callable[[], datetime] = utc_now,
    rules: ScoringRules = STANDARD_RULES,
) -> StreamingQuery:
    """Refresh scores and run the retention job when new transactions arrive.

    Polls at the interval ``every``, or once if it is None. Empty batches skip scoring and model
    calls. Each run is named after its batch, so a later replay adds no contacts.
    """

    def process_batch(df: DataFrame, batch: str) -> None:
        if warehouse.table(CONTACTS).has(batch) or df.isEmpty():
            return
        as_of = clock()
        run_retention(
            warehouse, refresh(warehouse, as_of, rules).scores(), as_of, policy, batch
        )

    return ChangeFeed(warehouse, TRANSACTIONS, "retention").start(process_batch, every)
