"""Index and search the error logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from holdfast.jobs.indexing import SearchIndex
from holdfast.operators import search
from holdfast.plans.inputs import (
    EXTRACT_TIME,
    ingest_archive,
    build_minimal_scores,
    scratch_warehouse,
)
from holdfast.schemas import LOGS, SEARCH_REQUESTS
from holdfast.sources.extracts import read_extract


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the searchable error logs with their attributes."""
    return search.search_corpus(read_extract(spark, data_dir, LOGS))


def search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the index, then return its postings, one row per document and term."""
    return search.document_postings(_build_index(spark, data_dir))


def search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's error logs to a stored index and return the updated term statistics."""
    warehouse = scratch_warehouse(spark, data_dir, LOGS)
    index = SearchIndex(warehouse)
    index.build()
    ingest_archive(warehouse, data_dir)
    term_stats = search.term_statistics(index.refresh())
    delta_stats = search.term_statistics(index.read(index.segments()[1:]))
    return term_stats.join(
        delta_stats.selectExpr("term", "doc_freq AS added"), "term", "left"
    ).selectExpr(
        "term", "doc_freq", "coalesce(added, 0) AS new_docs", "occurrences", "idf"
    )


def search_logs(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the ``limit`` most relevant error logs for each request's search text."""
    requests = read_extract(spark, data_dir, SEARCH_REQUESTS).select(
        "request_id", "search_text"
    )
    return search.search(_build_index(spark, data_dir), requests, limit).select(
        *search.HIT_COLUMNS
    )


def search_logs_filtered(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` most relevant error logs that match each request's filters."""
    requests = read_extract(spark, data_dir, SEARCH_REQUESTS)
    return search.search(_build_index(spark, data_dir), requests, limit).select(
        *search.HIT_COLUMNS
    )


def search_affected_customers(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Report customers with errors matching each search before ``as_of``, and their risk tiers."""
    requests = read_extract(spark, data_dir, SEARCH_REQUESTS)
    scores = build_minimal_scores(spark, data_dir, as_of)
    return search.affected_customers(
        _build_index(spark, data_dir), requests, scores, before=as_of
    )


def _build_index(spark: SparkSession, data_dir: str) -> search.Index:
    return SearchIndex(scratch_warehouse(spark, data_dir, LOGS)).build()
