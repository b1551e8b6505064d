"""Run streaming queries that write each micro-batch through ``foreachBatch``."""

from __future__ import annotations

import signal
from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from holdfast.session import defaults
from holdfast.sources.folders import Folder
from holdfast.sources.tables import format_batch_name

# Receives a micro-batch and a batch name that is stable across replays after a restart.
BatchHandler = Callable[[DataFrame, str], object]

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: Folder,
    every: timedelta | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query with trigger interval ``every``; if None, process available data and stop.

    Batch names include the query id stored in the checkpoint, so a query started from a new
    checkpoint does not mistake its first batches for ones that are already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, format_batch_name(query_id, batch_id))

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    return writer.option("checkpointLocation", checkpoint.path).start()


def start_aggregation(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], bool],
    checkpoint: Folder,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start an aggregation in update mode. ``write_batch`` returns False if it skips a replay.

    State grows with the feed, so it is stored on disk in RocksDB unless the session overrides this.
    """

    def handle_batch(batch_df: DataFrame, batch_name: str) -> None:
        # Spark commits a batch's state only if the batch is evaluated.
        if not write_batch(batch_df, batch_name):
            batch_df.write.format("noop").mode("append").save()

    with defaults(stream.sparkSession, _ROCKSDB_SETTINGS):
        return start(stream, handle_batch, checkpoint, every, mode="update")


def window_start(checkpoint: Folder, start_time: datetime) -> datetime:
    """Return the ``start_time`` saved on the job's first run, as its state is tied to that window."""
    metadata_dir = checkpoint / "_first_start"
    if not metadata_dir.exists():
        with metadata_dir.publishing() as staging:
            staging.write_note("start", {"moment": start_time.isoformat()})
    return datetime.fromisoformat(metadata_dir.read_note("start")["moment"])


def run_until_stopped(query: StreamingQuery) -> bool:
    """Block until the query terminates. Return True if it was stopped on SIGINT or SIGTERM.

    Must be called from the main thread.
    """
    received_signals = []
    previous_handlers = {
        signum: signal.signal(
            signum, lambda received, frame: received_signals.append(received)
        )
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not query.awaitTermination(timeout=1):
            if received_signals:
                query.stop()
                return True
        return False
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
