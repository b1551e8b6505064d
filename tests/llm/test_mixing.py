"""Tests for capped source weighting and document sampling by inclusion probability."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from holdfast.llm.mixing import assign_cyclic_weights, mix_sources, repeat_documents
from holdfast.llm.queries import source_mix
from tests.llm.support import (
    make_corpus_df,
    collect_by_doc_id,
    read_sample_rows,
    table,
    with_edge_case_texts,
    split_words,
)


def compute_expected_targets(sizes: dict) -> dict:
    """Compute per-source targets by iteratively redistributing the excess of capped sources."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_valid_mix(mix_df, expected_docs: dict[int, tuple]) -> None:
    actual = collect_by_doc_id(
        mix_df, "source", "size", "source_size", "target", "taken"
    )
    assert {doc_id: row[:2] for doc_id, row in actual.items()} == expected_docs
    by_source = defaultdict(list)
    for source, *metrics in actual.values():
        by_source[source].append(metrics)
    sizes = {source: sum(row[0] for row in rows) for source, rows in by_source.items()}
    for source, target in compute_expected_targets(sizes).items():
        doc_sizes, source_sizes, targets, sampled_sizes = zip(
            *by_source[source], strict=True
        )
        assert set(source_sizes) == {sizes[source]}
        assert targets == pytest.approx([target] * len(targets))
        assert all(
            sampled in (0, size, 2 * size)
            for size, sampled in zip(doc_sizes, sampled_sizes, strict=True)
        )
        assert abs(sum(sampled_sizes) - target) <= max(doc_sizes) / 2 + 1e-6


def test_edge_case_and_skewed_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(1)
    texts = with_edge_case_texts(
        ["w " * int(rng.paretovariate(0.8) % 5000) for _ in range(600)]
    )
    names = ["hot"] * 5 + [None, "", "Z", "a", "é", "￿", "😀", "-"]
    source = F.get(F.lit(names), F.pmod("doc_id", len(names)).cast("int"))
    docs_df = make_corpus_df(spark, texts).withColumn("source", source)
    mix_df = mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    assert_valid_mix(
        mix_df,
        {
            doc_id: (names[doc_id % len(names)], len(split_words(texts[doc_id])))
            for doc_id in texts
        },
    )
    repartitioned_mix_df = mix_sources(
        docs_df.repartition(7), assign_cyclic_weights(docs_df, (5, 2, 1))
    )
    assert collect_by_doc_id(repartitioned_mix_df, "taken") == collect_by_doc_id(
        mix_df, "taken"
    )


def test_documents_are_sampled_in_proportion_to_priority(spark):
    docs_df = spark.range(12_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source"
    )
    priority = F.expr("array(0, 1, 3, 500)[doc_id % 4]")
    weights_df = table(
        spark, "source string, weight double", [("web", 1.0), ("absent", 9.0)]
    )
    mix_df = mix_sources(docs_df, weights_df, epochs=0.45, priority=priority)
    means = (
        mix_df.groupBy(priority.alias("level"))
        .avg("inclusion", "copies")
        .orderBy("level")
        .collect()
    )
    assert [row[1] for row in means] == pytest.approx([0, 0.2, 0.6, 1])
    assert [row[2] for row in means] == pytest.approx([0, 0.2, 0.6, 1], abs=0.02)
    assert sum(row[2] for row in means) == pytest.approx(1.8)


def test_repeats_only_weighted_sources_up_to_cap(spark):
    rows = [
        (1, "a b", "kept"),
        (2, None, "kept"),
        (3, "c " * 50, "unlisted"),
        (4, "d", "zero"),
    ]
    docs_df = table(spark, "doc_id bigint, text string, source string", rows)
    weights_df = table(
        spark, "source string, weight double", [("kept", 1.0), ("zero", 0.0)]
    )
    repeated_df = repeat_documents(docs_df, mix_sources(docs_df, weights_df)).select(
        "doc_id", "copy_no"
    )
    assert sorted(map(tuple, repeated_df.collect())) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_query_returns_valid_mix_on_sample_data(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents")
    expected = {
        row["doc_id"]: (row["source"], len(split_words(row["text"]))) for row in rows
    }
    assert_valid_mix(source_mix(spark, sample_dir), expected)
