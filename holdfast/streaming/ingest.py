"""Ingest the event feed into the transaction, log and customer tables.

Every message is routed to exactly one table: its target table, or the rejects table with a reason.
There is no watermark, so late data is never dropped.
"""

from __future__ import annotations

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from holdfast.jobs.parallel import run_in_parallel
from holdfast.operators.events import (
    ROUTES,
    accepted_rows,
    decode_messages,
    rejected_messages,
)
from holdfast.schemas import REJECTS, TableSpec
from holdfast.sources.feed import FLUSH_INTERVAL, is_topic, read_feed
from holdfast.sources.warehouse import Warehouse
from holdfast.streaming.runner import start

log = logging.getLogger(__name__)

CONSUMER = "ingest"

INGEST_LOG = TableSpec.of(
    "ingest_log", batch_name="string", target="string", row_count="bigint"
)


def ingest_feed(
    warehouse: Warehouse,
    feed: str,
    flush_interval: timedelta | None = FLUSH_INTERVAL,
    files_per_batch: int | None = None,
    consumer: str = CONSUMER,
) -> StreamingQuery:
    """Ingest a topic or directory. With no ``flush_interval``, process available data and stop.

    The checkpoint is stored in the warehouse under ``consumer``, which must be unique per feed. An
    interrupted batch is replayed on restart, and writes to each table are idempotent.
    """
    messages = read_feed(warehouse.spark, feed, flush_interval, files_per_batch)
    # Poll Kafka with no trigger delay, since the connector defers batches until a flush is due.
    every = timedelta(0) if flush_interval and is_topic(feed) else flush_interval
    return start(
        messages, partial(store_batch, warehouse), warehouse.checkpoint(consumer), every
    )


def store_batch(
    warehouse: Warehouse, messages: DataFrame, batch: str
) -> dict[str, int]:
    """Decode messages once, append them to their tables and return the row count per table."""
    cases = " ".join(
        f"WHEN '{route}' THEN '{spec.name}'" for route, spec in ROUTES.items()
    )
    decoded = decode_messages(messages).withColumns(
        {
            "target": F.expr(
                f"if(reason IS NULL, CASE route {cases} END, '{REJECTS.name}')"
            ),
            # Only rejects need the raw body, so null it out elsewhere to reduce the cache size.
            "body": F.expr("if(reason IS NULL, NULL, body)"),
        }
    )
    decoded.persist()
    try:
        counts_df = decoded.groupBy("target").agg(F.expr("count(*) AS row_count"))
        counts = dict(counts_df.collect())
        outputs = {
            spec: accepted_rows(decoded, route).drop("msg_offset")
            for route, spec in ROUTES.items()
        }
        outputs[REJECTS] = rejected_messages(decoded)
        outputs[INGEST_LOG] = counts_df.withColumn("batch_name", F.lit(batch))
        targets = [
            warehouse.table(spec)
            for spec in outputs
            if spec.name in {*counts, INGEST_LOG.name}
        ]
        run_in_parallel(
            warehouse.spark,
            lambda table: table.append(outputs[table.spec], batch),
            targets,
        )
    finally:
        decoded.unpersist()
    log.info("batch %s stored %s", batch, counts)
    return counts
