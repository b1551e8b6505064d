"""Tests for message feeds backed by a Kafka topic, a Parquet directory or a JSONL directory."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from holdfast.operators.events import encode_messages
from holdfast.schemas import LOGS, MESSAGES
from holdfast.sources import feed
from holdfast.streaming.ingest import ingest_feed
from holdfast.streaming.runner import start
from holdfast.streaming.upserts import upsert_customers
from tests.support import (
    MINUTE,
    app_log,
    assert_results_equal,
    write_feed_messages,
    make_df,
    make_message_rows,
    collect_rows,
)

# Dummy broker address; no test connects to it.
TOPIC = "kafka://broker.invalid:9092/events"


def collect_batch_sizes(messages_df, checkpoint) -> list[int]:
    sizes = []
    start(
        messages_df, lambda batch_df, batch: sizes.append(batch_df.count()), checkpoint
    ).awaitTermination()
    return sizes


def test_consumer_starts_at_latest_offsets_with_bounded_batches():
    assert feed.consumer_options(TOPIC, feed.FLUSH_INTERVAL, cores=4) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "events",
        "startingOffsets": "latest",
        "minPartitions": "4",
        "maxOffsetsPerTrigger": "4000000",
        "minOffsetsPerTrigger": "500",
        "maxTriggerDelay": "5000ms",
    }


def test_draining_topic_omits_min_offsets_per_trigger():
    assert "minOffsetsPerTrigger" not in feed.consumer_options(TOPIC, None, cores=4)


def test_producer_uses_gzip_and_acks_all():
    options = feed.producer_options(TOPIC)
    assert (options["kafka.compression.type"], options["kafka.acks"]) == ("gzip", "all")


def test_kafka_url_requires_topic_name():
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        feed.producer_options("kafka://broker.invalid:9092")


def test_kafka_records_get_unique_offsets_and_utc_timestamps(spark):
    kafka_df = spark.sql(
        """SELECT *, binary('é') AS value, TIMESTAMP '2024-03-10 02:30:00Z' AS timestamp
           FROM VALUES (0, 5L), (1, 5L), (0, 6L) AS positions(partition, offset)"""
    )
    first, other_partition, second = collect_rows(feed.topic_messages(kafka_df))
    assert first["msg_offset"] < other_partition["msg_offset"] < second["msg_offset"]
    assert (first["received_at"], first["body"]) == (datetime(2024, 3, 10, 2, 30), "é")


def test_published_jsonl_is_compressed_and_can_be_ingested(spark, warehouse, tmp_path):
    logs_df = make_df(
        spark, LOGS, [app_log(page_url='/a\r\n"b" 柳'), app_log(error_code="")]
    )
    feed_uri = f"jsonl:{tmp_path / 'lines'}"
    messages_df = encode_messages({"LOG": logs_df})
    assert_results_equal(messages_df.select("key"), logs_df.selectExpr("log_id AS key"))
    assert [feed.publish(messages_df, feed_uri) for _ in range(2)] == [2, 0]
    assert {path.suffix for path in (tmp_path / "lines").rglob("part-*")} == {".gz"}
    ingest_feed(warehouse, feed_uri, flush_interval=None).awaitTermination()
    assert_results_equal(warehouse.table(LOGS).read(), logs_df)


def test_upsert_rejects_jsonl_feed_without_offsets(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="no offsets"):
        upsert_customers(warehouse, feed.read_feed(spark, f"jsonl:{tmp_path}"))


def test_backlog_is_split_into_batches_unless_ordering_is_required(
    spark, folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(feed, "BATCH_BYTES_PER_CORE", 1)
    backlog_dir = tmp_path / "backlog"
    for first_offset in (2, 0):
        write_feed_messages(backlog_dir, make_message_rows(["{}", "{}"], first_offset))
    assert collect_batch_sizes(
        feed.read_feed(spark, str(backlog_dir)), folder / "cut"
    ) == [2, 2]
    assert collect_batch_sizes(
        feed.read_feed(spark, str(backlog_dir), in_order=True), folder / "whole"
    ) == [4]


def test_archive_is_replayed_in_requested_number_of_batches(spark, folder):
    messages_df = make_df(spark, MESSAGES, make_message_rows(["{}"] * 600))
    replay_dir = (folder / "replay").path
    files_per_batch = feed.split_archive(messages_df, replay_dir, batches=3)
    sizes = collect_batch_sizes(
        feed.read_feed(spark, replay_dir, None, files_per_batch), folder / "position"
    )
    assert (len(sizes), sum(sizes)) == (3, 600)


def test_stream_started_on_small_backlog_parallelizes_large_batch(
    spark, folder, tmp_path
):
    def write_feed_files(num_files):
        for _ in range(num_files):
            write_feed_messages(
                tmp_path / "feed", make_message_rows([os.urandom(300_000).hex()])
            )

    partition_counts = []
    write_feed_files(1)
    messages_df = feed.read_feed(spark, str(tmp_path / "feed"))
    query = start(
        messages_df,
        lambda batch_df, _: partition_counts.append(batch_df.rdd.getNumPartitions()),
        folder,
        MINUTE / 20,
    )
    try:
        query.processAllAvailable()
        write_feed_files(32)
        query.processAllAvailable()
    finally:
        query.stop()
    assert max(partition_counts) >= min(8, spark.sparkContext.defaultParallelism)
