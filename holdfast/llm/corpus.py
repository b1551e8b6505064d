"""Shared document and token definitions, and helpers for materializing intermediate tables."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import defaults
from holdfast.sources.folders import Folder, scratch_folder

# Words are delimited by ASCII whitespace; terms also by ASCII punctuation and control characters.
WORD = r"[^\x20\x09-\x0D]+"
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_BROADCAST_BYTES = 8 * 2**20
_BROADCAST_ROWS = 1_000_000
_STAGING_CONF = {
    # Shuffle files are no longer needed once a table is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each batch are held off-heap, and tasks process smaller chunks anyway.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # If a task that packs rows is retried with a different row order, the outputs must not mix.
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop null keys and keep the row with the greatest ``content`` for each ``key``.

    The check for duplicates shuffles only the keys.
    """
    rows = rows.where(F.col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(content, F.to_json(row_struct)))
    return rows.groupBy(key).agg(max_row.alias("chosen")).select("chosen.*")


def documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return one row per document with ``doc_id``, a non-null ``text`` and ``extra_cols``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_by_key(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), text, *extra_cols)
    )


def extract_terms(text: Column | str) -> Column:
    """Split a text into an array of lowercase terms."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), 0)


def count_matches(pattern: str, text: Column | str = "text") -> Column:
    """Count the matches of ``pattern``, such as ``WORD`` or ``TERM``, in a text."""
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def total_text_bytes(rows: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared scratch folder and read them back.

    The table survives executor loss and gives downstream plans accurate size statistics.
    """
    return _store(rows, scratch_folder(rows.sparkSession, purpose))


def materialize_for_join(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` that will be joined back to their source documents.

    They are broadcast if their measured count and size are within the thresholds, which avoids
    shuffling the texts. Otherwise the join shuffles the texts once, by id.
    """
    folder = scratch_folder(rows.sparkSession, purpose)
    materialized = _store(rows, folder)
    can_broadcast = (
        folder.size() <= _BROADCAST_BYTES and materialized.count() <= _BROADCAST_ROWS
    )
    return F.broadcast(materialized) if can_broadcast else materialized


def assign_ranges(rows: DataFrame, column: str) -> DataFrame:
    """Range-partition the rows about evenly by ``column``, and add the partition id ``range_no``."""
    partitioned = rows.repartitionByRange(column).withColumn(
        "range_no", F.spark_partition_id()
    )
    return materialize(partitioned, "ranges")


def staging_config(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that lowers memory and disk use for jobs that write their result."""
    return defaults(spark, _STAGING_CONF)


def _store(rows: DataFrame, folder: Folder) -> DataFrame:
    with staging_config(rows.sparkSession):
        return folder.store(rows)
