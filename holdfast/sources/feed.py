"""Read from and write to the event feed.

A feed is identified by a URI or path:

* ``kafka://host:9092/topic``, which requires Spark's Kafka connector on the classpath;
* ``jsonl:<folder>``, text files with one message per line, as written by ``publish``;
* any other path, Parquet files with the columns ``msg_offset``, ``received_at`` and ``body``.

Kafka only guarantees ordering within a partition. Producers must therefore key each message by its
record ID, as ``publish`` does, so that a correction supersedes the original record.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from holdfast.schemas import MESSAGES
from holdfast.sources.folders import Folder

# A consumer flushes once this many messages are pending or this interval has elapsed.
FLUSH_ROWS = 500
FLUSH_INTERVAL = timedelta(seconds=5)

# Per-core limits on micro-batch size when processing a backlog.
BATCH_BYTES_PER_CORE = 128 * 2**20
BATCH_MESSAGES_PER_CORE = 1_000_000

_KAFKA_PREFIX = "kafka://"
_JSONL_PREFIX = "jsonl:"
_MAX_TOPIC_PARTITIONS = 2**16


def is_topic(feed: str) -> bool:
    """Return whether the feed is a Kafka topic rather than a directory."""
    return feed.startswith(_KAFKA_PREFIX)


def read_feed(
    spark: SparkSession,
    feed: str,
    flush_interval: timedelta | None = None,
    files_per_batch: int | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Read the feed as a streaming DataFrame of ``msg_offset``, ``received_at`` and ``body``.

    File order does not imply offset order, so with ``in_order`` all pending files are read in a
    single micro-batch. JSONL feeds have no offsets.
    """
    reader = spark.readStream
    cores = spark.sparkContext.defaultParallelism
    if is_topic(feed):
        options = consumer_options(feed, flush_interval, cores)
        return topic_messages(reader.format("kafka").options(**options).load())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif not in_order:
        reader = reader.option("maxBytesPerTrigger", cores * BATCH_BYTES_PER_CORE)
    if feed.startswith(_JSONL_PREFIX):
        return reader.text(
            feed.removeprefix(_JSONL_PREFIX), recursiveFileLookup=True
        ).selectExpr(
            "NULL AS msg_offset",
            f"{_to_timestamp_ntz_sql('_metadata.file_modification_time')} AS received_at",
            "value AS body",
        )
    # The file source requires a directory or a glob. Using a glob also supports a single file.
    parent, separator, name = feed.rstrip("/").rpartition("/")
    return reader.schema(MESSAGES.ddl).parquet(f"{parent}{separator}{{{name}}}")


def require_offsets(messages: DataFrame) -> None:
    """Validate that the feed has offsets, for jobs that order or identify messages by offset."""
    if dict(messages.dtypes)["msg_offset"] == "void":
        raise ValueError("lines of text have no offsets; use a topic or Parquet files")


def split_archive(messages: DataFrame, folder: str, batches: int) -> int:
    """Copy archived messages to a directory for batched replay and return the files per batch.

    A batch can span multiple files, so a large archive is still read in parallel. Message order is
    not preserved.
    """
    files_per_batch = max(1, messages.rdd.getNumPartitions() // batches)
    messages.repartition(batches * files_per_batch).write.parquet(folder)
    return files_per_batch


def publish(messages: DataFrame, feed: str, name: str = "replay") -> int:
    """Write each ``body`` to a Kafka topic with its ``key``, or to a directory as gzipped text.

    Returns the number of messages written. Directory writes are atomic and idempotent per ``name``.
    Kafka writes are not idempotent, so a rerun produces duplicates.
    """
    observation = Observation()
    messages = messages.observe(observation, F.expr("count(*) AS messages"))
    if is_topic(feed):
        records = messages.selectExpr("key", "body AS value")
        records.write.format("kafka").options(**producer_options(feed)).save()
        return observation.get["messages"]
    output_dir = Folder(messages.sparkSession, feed.removeprefix(_JSONL_PREFIX)) / name
    if output_dir.exists():
        return 0
    with output_dir.publishing() as staging:
        # Gzip files are not splittable, so cap each file at the per-core batch size.
        writer = messages.select("body").write.option(
            "maxRecordsPerFile", BATCH_MESSAGES_PER_CORE
        )
        writer.mode("append").text(staging.path, compression="gzip")
    return observation.get["messages"]


def consumer_options(
    feed: str, flush_interval: timedelta | None, cores: int
) -> dict[str, str]:
    """Build Kafka source options that start from the latest offsets.

    With ``flush_interval``, batches trigger on message count or elapsed time. Large topic
    partitions are split across cores.
    """
    brokers, topic = _parse_kafka_url(feed)
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": "latest",
        "minPartitions": str(cores),
        "maxOffsetsPerTrigger": str(cores * BATCH_MESSAGES_PER_CORE),
    }
    if flush_interval:
        options["minOffsetsPerTrigger"] = str(FLUSH_ROWS)
        options["maxTriggerDelay"] = f"{flush_interval // timedelta(milliseconds=1)}ms"
    return options


def producer_options(feed: str) -> dict[str, str]:
    """Build Kafka sink options with gzip compression and acks from all in-sync replicas."""
    brokers, topic = _parse_kafka_url(feed)
    return {
        "kafka.bootstrap.servers": brokers,
        "topic": topic,
        "kafka.compression.type": "gzip",
        "kafka.acks": "all",
    }


def topic_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_offset`` is unique and ordered per partition."""
    return records.selectExpr(
        f"offset * {_MAX_TOPIC_PARTITIONS} + partition AS msg_offset",
        f"{_to_timestamp_ntz_sql('timestamp')} AS received_at",
        "string(value) AS body",
    )


def _parse_kafka_url(feed: str) -> tuple[str, str]:
    brokers, _, topic = feed.removeprefix(_KAFKA_PREFIX).partition("/")
    if not brokers or not topic:
        raise ValueError(f"a topic is written kafka://host:port/name, not {feed!r}")
    return brokers, topic


def _to_timestamp_ntz_sql(timestamp: str) -> str:
    elapsed = f"INTERVAL '0.000001' SECOND * unix_micros({timestamp})"
    return f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {elapsed}"
