"""Predefined queries that apply each operator to a full table in a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.capture_index import add_capture_history, merge_captures
from holdfast.llm.corpus import TERM, count_matches, documents
from holdfast.llm.decontamination import measure_contamination
from holdfast.llm.licenses import find_notices
from holdfast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from holdfast.llm.mixing import assign_cyclic_weights, mix_sources
from holdfast.llm.phrase_index import build_index
from holdfast.llm.similarity_join import JaccardJoin
from holdfast.llm.substring_dedup import remove_spans, find_repeated_spans
from holdfast.llm.toxicity import fit_toxicity, score_toxicity
from holdfast.llm.warc import read_archives, write_archives
from holdfast.sources.folders import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
# Pages have no timestamp, so all are archived with this fixed crawl time.
CRAWL_TIME = datetime(2024, 1, 31)
# Selects the 20% of documents whose labels are held out to evaluate accuracy.
HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").where(f"NOT ({HELD_OUT})")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a 1.5-epoch training mix."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped duplicate lines and a hash of the remaining text."""
    docs = documents(read_table(spark, data_dir, "documents"))
    return apply_bitmaps(docs, build_keep_bitmaps(docs)).selectExpr(
        "row.doc_id",
        "1L + octet_length(row.text) - octet_length(replace(row.text, '\\n')) AS n_lines",
        "n_dropped",
        "sha2(kept_text, 256) AS kept_sha256",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license phrase matches, labels and maximum notice coverage."""
    docs = documents(read_table(spark, data_dir, "documents"))
    agg_exprs = (
        "count_if(is_phrase) AS n_base",
        "min(first_word) FILTER (WHERE is_phrase) AS first_word",
        "max(first_word) FILTER (WHERE is_phrase) AS last_word",
        "array_join(sort_array(collect_set(label) FILTER (WHERE is_phrase)), ',') AS base_labels",
        "array_join(sort_array(collect_set(label)), ',') AS labels",
        "max(coverage) AS score",
    )
    notice_stats = find_notices(docs).groupBy("doc_id").agg(*map(F.expr, agg_exprs))
    return (
        docs.select("doc_id", count_matches(TERM).alias("n_words"))
        .join(notice_stats, "doc_id", "left")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's benchmark contamination by overlapping words and matched items."""
    docs = read_table(spark, data_dir, "documents")
    index = build_index(docs, scratch_folder(spark, "phrase-index"))
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and shingle-set equivalence class."""
    components = JaccardJoin(read_table(spark, data_dir, "documents")).components()
    return components.select("doc_id", "n_shingles", "component_id", "class_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training labels only and return each document's toxicity and toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',') AS offsets",
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and return each document's removed word count and remaining text hash."""
    docs = read_table(spark, data_dir, "documents")
    # Collapse whitespace. The pattern skips single spaces, which are too frequent to replace.
    normalized = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return remove_spans(docs, find_repeated_spans(docs)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized), 256).alias("kept_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC and return each record with its merged index position and history."""
    folder = scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder, CRAWL_TIME)
    return add_capture_history(merge_captures(read_archives(folder))).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "range_no",
        "place",
        "visit",
        "changed",
    )
