"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Texts = Mapping[int, str | None]

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "size",
    "score",
    "row",
    "keep",
    "copies",
    "copy_no",
    "spans",
    "block",
    "group",
    "count",
    "chosen",
    "kept_text",
    "n_words",
    "_key_hash",
    "_place",
    "dotted.name",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ÉCOLE école K İ 😀 x y \x00 \x85",
    "x" * 70_000,
)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    stems = ("w", "Wö", "longer-than-sixteen-bytes")
    return [
        f"{stems[n % 3]}{n}" for n in (rng.randrange(vocab_size) for _ in range(count))
    ]


def with_edge_case_texts(texts: list[str], seed: int = 0) -> dict[int, str | None]:
    """Add the edge-case texts and assign shuffled, sparse ids, including negative and extreme ones."""
    all_texts = [*texts, *EDGE_CASE_TEXTS]
    ids = [-(2**63), 2**63 - 1, *range(-21, 7 * len(all_texts), 7)][: len(all_texts)]
    random.Random(seed).shuffle(ids)
    return dict(zip(ids, all_texts, strict=True))


def table(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from the rows and a DDL schema."""
    if not rows:
        return spark.createDataFrame([], ddl)
    schema = spark.createDataFrame([], ddl).limit(0).toArrow().schema
    columns = [list(column) for column in zip(*rows, strict=True)]
    return spark.createDataFrame(pa.table(columns, schema=schema), ddl).coalesce(3)


def make_corpus_df(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create a corpus DataFrame with added edge cases that must not affect results.

    These are a row with a null id, a duplicate row, a duplicate id with null text, and columns
    whose names collide with the operators' internal columns.
    """
    rows = list(texts.items())
    for doc_id, text in [row for row in rows if row[1]][:1]:
        rows += [(None, text), (doc_id, text), (doc_id, None)]
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return table(spark, "doc_id bigint, text string", rows).selectExpr(
        "*", *extra_columns
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_sample_texts(data_dir: str) -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(data_dir, "documents")
    }


def collect_by_doc_id(df: DataFrame, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value, or a tuple of several. Assert that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    by_doc_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(by_doc_id) == len(rows), "a document has several rows"
    return by_doc_id
