"""Test that line deduplication drops exactly the same lines as a brute-force implementation."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from holdfast.llm import corpus as corpus_module
from holdfast.llm.corpus import documents
from holdfast.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from holdfast.llm.queries import deduplicated_lines
from tests.llm.support import (
    Texts,
    ascii_lower,
    make_corpus_df,
    digest,
    collect_by_doc_id,
    read_sample_texts,
    with_edge_case_texts,
)
from tests.support import settings


def brute_force_line_dedup(
    texts: Texts, min_documents: int = 3
) -> dict[int, tuple[int, int, str]]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = defaultdict(set)
    for doc_id in lines:
        for line in lines[doc_id]:
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_doc_ids = {
        line_key: max(doc_ids)
        for line_key, doc_ids in doc_ids_by_line.items()
        if len(line_key) >= 20 and len(doc_ids) >= min_documents
    }
    kept_lines = {
        doc_id: [
            line
            for line in lines[doc_id]
            if canonical_doc_ids.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id in lines
    }
    return {
        doc_id: (
            len(lines[doc_id]),
            len(lines[doc_id]) - len(kept_lines[doc_id]),
            "\n".join(kept_lines[doc_id]),
        )
        for doc_id in lines
    }


@pytest.mark.parametrize(("partitions", "min_documents"), [(1, 3), (37, 3), (37, 1)])
def test_dropped_lines_match_brute_force(spark, monkeypatch, partitions, min_documents):
    rng = random.Random(partitions)
    lines = [f"a line of some length, number {n}" for n in range(150)] + [
        "",
        "é" * 19,
        "é" * 20,
    ]
    lines += [
        "É" * 20,
        *["Hot Footer Of Every Page", " \thot footer of every page\r"] * 40,
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 7))) for _ in range(200)]
    texts = with_edge_case_texts([*texts, "only here, but a thousand times\n" * 1000])
    spark_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(corpus_module, "_BROADCAST_ROWS", 0)
    with settings(spark, spark_conf):
        docs = make_corpus_df(spark, texts)
        result = apply_bitmaps(
            documents(docs), build_keep_bitmaps(docs, min_documents=min_documents)
        )
        actual = collect_by_doc_id(
            result.select("row.doc_id", "*"), "n_dropped", "kept_text"
        )
    assert actual == {
        doc_id: row[1:]
        for doc_id, row in brute_force_line_dedup(texts, min_documents).items()
    }


def test_bitmap_run_length_encodes_kept_lines(spark):
    texts = {1: "a\nb\nmenu\nmenu\nc", 2: "menu", 3: "menu\nmenu", 4: None}
    bitmaps = build_keep_bitmaps(make_corpus_df(spark, texts), min_chars=4)
    assert collect_by_doc_id(bitmaps, "n_lines", "keep") == {
        1: (5, [(0, 2), (4, 1)]),
        2: (1, []),
    }


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    actual = collect_by_doc_id(
        deduplicated_lines(spark, sample_dir), "n_lines", "n_dropped", "kept_sha256"
    )
    expected = brute_force_line_dedup(read_sample_texts(sample_dir))
    assert actual == {
        doc_id: (*row[:2], digest(row[2])) for doc_id, row in expected.items()
    }
