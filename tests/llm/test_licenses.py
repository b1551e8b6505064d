"""Test exact counting of license phrases and fuzzy matching of reworded notices."""

from __future__ import annotations

import random

from holdfast.llm.license_templates import TEMPLATES, notice_template, phrase_template
from holdfast.llm.licenses import find_notices
from holdfast.llm.queries import license_labels
from tests.llm.support import (
    make_corpus_df,
    collect_by_doc_id,
    generate_words,
    read_sample_texts,
    terms_of,
    with_edge_case_texts,
)

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def brute_force_license_stats(text: str | None) -> tuple:
    words = terms_of(text)
    matches = [
        (start, label)
        for phrase, label in zip(
            map(str.split, LICENSE_PHRASES), LICENSE_PHRASES.values(), strict=True
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_counts_every_phrase_and_preserves_its_label(spark, sample_dir, tmp_path):
    rng = random.Random(7)
    fragments = [
        "CC",
        "cc-by",
        "by",
        "General\nPublic",
        "license",
        "all rights",
        "RESERVED.",
        "é",
        "_",
    ]
    synthetic_texts = [
        rng.choice([" ", "", "/"]).join(rng.choices(fragments, k=12))
        for _ in range(200)
    ]
    texts = with_edge_case_texts(
        [*synthetic_texts, "cc by " * 5000, *read_sample_texts(sample_dir).values()]
    )
    make_corpus_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = license_labels(spark, str(tmp_path))
    actual = collect_by_doc_id(result, *result.columns[1:])
    assert {doc_id: row[:5] for doc_id, row in actual.items()} == {
        doc_id: brute_force_license_stats(texts[doc_id]) for doc_id in texts
    }
    for *_, base_labels, labels, score in actual.values():
        assert set(base_labels.split(",")) <= {"", *labels.split(",")}
        assert 0.8 <= score <= 1 if labels else score == 0


def test_notice_matches_as_one_span_despite_inserted_and_missing_words(spark):
    notices = [template for template in TEMPLATES if template.max_shift]
    filler = generate_words(random.Random(1), 30, 2)
    texts = {}
    expected = {}
    for doc_id, template in enumerate(notices):
        words = terms_of(template.text)
        edited = [*words[:8], "of", "Example", "Ltd", *words[8:14], *words[15:]]
        texts[doc_id] = " ".join([*filler, *edited, *filler])
        texts[100 + doc_id] = " ".join([*words[:12], *filler, *words[12:]])
        expected[doc_id] = (template.label, 30, 29 + len(edited))
    matches = find_notices(make_corpus_df(spark, texts), notices)
    assert collect_by_doc_id(matches, "label", "first_word", "last_word") == expected


def test_accepts_single_word_and_empty_templates(spark):
    templates = [
        phrase_template("proprietary", "Confidential"),
        notice_template("nothing", "..."),
    ]
    matches = find_notices(
        make_corpus_df(spark, {1: "Strictly CONFIDENTIAL!", 2: "open"}), templates
    )
    assert collect_by_doc_id(matches, "label", "first_word", "coverage") == {
        1: ("proprietary", 1, 1.0)
    }
