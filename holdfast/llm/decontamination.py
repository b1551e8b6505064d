"""Measure how much of each training document is text from a benchmark."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.phrase_index import find_phrases, indexed_documents

_WORDS_COVERED = """aggregate(
    sort_array(spans),
    named_struct('words', 0L, 'reach', -1),
    (seen, span) -> named_struct(
        'words',
        seen.words + greatest(0, span.last_word - greatest(seen.reach, span.first_word - 1)),
        'reach',
        greatest(seen.reach, span.last_word))
).words"""


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_ratio: Fraction = Fraction(1, 20),
    max_gaps: int = 0,
) -> DataFrame:
    """Return ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` for each indexed document.

    A word is a hit if it lies inside a ``find_phrases`` match against ``benchmark``. A document is
    contaminated if it has hits and they make up at least ``min_hit_ratio`` of its words, so a
    document with no words is never contaminated. ``item_ids`` lists the distinct matching items,
    sorted as strings; an item with a null id contributes hits but is not listed. An empty benchmark
    produces no hits.
    """
    hits = (
        find_phrases(index, benchmark, window, max_gaps)
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.struct("first_word", "last_word")).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
        .selectExpr("doc_id", f"{_WORDS_COVERED} AS n_hit", "item_ids")
    )
    meets_threshold = (
        f"{min_hit_ratio.denominator} * n_hit >= {min_hit_ratio.numerator} * n_words"
    )
    return (
        indexed_documents(index)
        .join(hits, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            f"coalesce({meets_threshold}, false) AS contaminated",
        )
    )
