"""Find licence notices by diagonal voting, using only built-in Spark expressions.

Word n-grams from documents and templates are joined on their hash. A copy of a template produces
many hits on the same *diagonal*: the document position minus the template offset. An inserted or
deleted word shifts the remaining hits to a neighbouring diagonal. Only hits are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from holdfast.llm.corpus import documents, extract_terms
from holdfast.llm.license_templates import TEMPLATES, Template

# Above this total template length, use a shuffle join, where Spark splits skewed hash partitions.
_BROADCAST_CHARS = 8 * 2**20


def find_notices(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return one row per template match in each document, ignoring case and punctuation.

    Each row has the template's ``label`` and ``is_phrase``, the span's zero-based ``first_word``
    and ``last_word``, its ``votes``, and its ``coverage``: the fraction of the template's words
    covered by matching n-grams of ``ngram_size`` words. Overlapping notices are all reported.

    A null or empty text has no notices. See ``holdfast.llm`` for the handling of null or duplicate
    ids, extra columns and empty tables.
    """
    template_ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    widths = sorted(
        row.width for row in template_ngrams.select("width").distinct().collect()
    )
    if sum(len(template.text) for template in templates) <= _BROADCAST_CHARS:
        template_ngrams = F.broadcast(template_ngrams)
    hits = _build_rolling_ngrams(documents(docs), widths or [ngram_size]).join(
        template_ngrams, "hash"
    )
    return _verify_spans(_merge_diagonals(_count_diagonal_votes(hits)))


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return one row per template n-gram. A template shorter than ``ngram_size`` is one n-gram."""
    template_structs = (
        F.struct(
            *(F.lit(value).alias(name) for name, value in template._asdict().items())
        )
        for template in templates
    )
    return (
        spark.range(1, numPartitions=1)
        .select(
            F.posexplode(F.array(*template_structs)).alias("template_no", "template")
        )
        .select(
            "template_no", "template.*", extract_terms("template.text").alias("words")
        )
        .selectExpr(
            "* EXCEPT (text)",
            "size(words) AS template_words",
            f"least({int(ngram_size)}, size(words)) AS width",
        )
        .where("width > 0")
        .selectExpr(
            "* EXCEPT (words)",
            "posexplode(transform(sequence(1, template_words - width + 1),"
            " start -> array_join(slice(words, start, width), ' '))) AS (offset, expected)",
        )
        .withColumn("hash", F.xxhash64(F.split("expected", " ")))
    )


def _build_rolling_ngrams(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return the words starting at each ``position`` and their n-gram ``hash`` for each width."""

    def build_sliding_windows(words: Column) -> Column:
        return F.arrays_zip(
            *(F.slice(words, i + 1, F.size(words)) for i in range(max(widths)))
        )

    # The single-element array binds the words to a lambda variable, so each text is split only once.
    windows = F.transform(F.array(extract_terms("text")), build_sliding_windows)[0]
    words = [F.col("following")[str(i)] for i in range(max(widths))]
    hashes = F.array(*(F.xxhash64(*words[:width]) for width in widths))
    return docs.select(
        "doc_id", F.posexplode(windows).alias("position", "following")
    ).select("doc_id", "position", "following", F.explode(hashes).alias("hash"))


def _count_diagonal_votes(hits: DataFrame) -> DataFrame:
    """Count votes per diagonal and collect the offsets where the words match, not just the hashes."""
    ngram_text = "array_join(slice(array(following.*), 1, width), ' ')"
    template = F.struct(
        "template_no",
        "label",
        "is_phrase",
        "min_coverage",
        "max_shift",
        "template_words",
        "width",
    )
    return hits.groupBy(
        "doc_id", template.alias("template"), F.expr("position - offset AS diagonal")
    ).agg(
        F.count("*").alias("votes"),
        F.expr(f"collect_list(if({ngram_text} = expected, offset, NULL)) AS offsets"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals that are at most the template's ``max_shift`` apart into a span."""
    diagonal_window = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    starts_new_span = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("template.max_shift")
    return (
        diagonals.withColumn("apart", starts_new_span)
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy("doc_id", "template", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.expr("min(diagonal + array_min(offsets)) AS first_word"),
            F.expr(
                "max(diagonal + array_max(offsets) + template.width - 1) AS last_word"
            ),
            F.array_distinct(F.flatten(F.collect_set("offsets"))).alias("offsets"),
        )
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Keep the spans whose matched words meet their template's ``min_coverage``."""
    covered_offsets = (
        "transform(offsets, offset -> sequence(offset, offset + template.width - 1))"
    )
    covered_count = f"least(size(array_distinct(flatten({covered_offsets}))), last_word - first_word + 1)"
    return (
        spans.withColumn(
            "coverage", F.expr(f"{covered_count} / template.template_words")
        )
        .where("coverage >= template.min_coverage")
        .selectExpr(
            "doc_id",
            "template.label",
            "template.is_phrase",
            "bigint(first_word)",
            "bigint(last_word)",
            "votes",
            "coverage",
        )
    )
