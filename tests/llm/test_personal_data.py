"""Tests for PII detection: exact matches for validated patterns, and a model for contextual PII.

All addresses, numbers and keys in this module are synthetic.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from holdfast.llm.boosting import apply_trees, fit_trees, trees_to_sql
from holdfast.llm.personal_data import find_personal_data, fit_detector, redact
from tests.llm.support import (
    make_corpus_df,
    collect_by_doc_id,
    read_sample_texts,
    table,
    with_edge_case_texts,
)
from tests.support import values

ANNOTATED_SCHEMA = "doc_id bigint, text string, spans array<struct<kind: string, start: int, end: int>>"


def passes_luhn(digits: str) -> bool:
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value, digits: 16 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 8 <= len(digits) <= 15),
}


def find_validated_spans(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def generate_examples(seed: int, count: int) -> list[tuple]:
    """Generate annotated examples of PII and lookalikes that differ only in context or format."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        key = f"7{rng.getrandbits(156):039x}"
        number = f"{rng.randrange(10**9):09d}"
        kind, context, value = rng.choice(
            [
                ("secret", "token ", key),
                (None, "commit ", key),
                ("national_id", "SSN ", number),
                (None, "order ", number),
                ("phone", "", f"({number[:3]}) 555-{number[5:]}"),
                (None, "", f"20{number[:2]}-01-1{number[2]}"),
            ]
        )
        prefix = "é😀 word " * rng.randrange(4) + context
        spans = [(kind, len(prefix), len(prefix + value))] if kind else None
        rows.append((doc_id, f"{prefix}{value} and so on", spans))
    return rows


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(table(spark, ANNOTATED_SCHEMA, generate_examples(1, 600)))


def test_validated_spans_match_reference_patterns(spark, detector, sample_dir):
    rng = random.Random(6)
    fragments = [
        "4111 1111-1111 1111",
        "+1 (555) ",
        "a@b.c",
        "_x@y",
        "1.2",
        ".255",
        ".0256",
        ".007",
    ]
    fragments += [" ", "-", ".", "0", "555-0100", "é", "😀", "\n", "@", "+"]
    synthetic_texts = ["".join(rng.choices(fragments, k=14)) for _ in range(1500)]
    long_texts = [
        "7" * 8000,
        "1 " * 100_000,
        "a@" + "b." * 50_000,
        "é 10.0.0.1 " * 3000,
    ]
    texts = with_edge_case_texts(
        [*synthetic_texts, *long_texts, *read_sample_texts(sample_dir).values()]
    )
    spans_df = find_personal_data(make_corpus_df(spark, texts), detector).where(
        "certain"
    )
    expected = sorted(
        (doc_id, *span)
        for doc_id in texts
        for span in find_validated_spans(texts[doc_id])
    )
    assert values(spans_df, "doc_id", "kind", "start", "end") == expected


def test_scans_megabyte_of_repeated_characters_in_linear_time(spark, detector):
    texts = dict(
        enumerate(f"{char * 10**6} a@b.example" for char in ("7", "x", "+", ":", "="))
    )
    spans_df = find_personal_data(make_corpus_df(spark, texts), detector).where(
        "certain"
    )
    assert collect_by_doc_id(spans_df, "start") == dict.fromkeys(texts, 10**6 + 1)


def test_model_predicts_correct_spans_on_held_out_examples(spark, detector):
    rows = generate_examples(2, 300)
    spans_df = find_personal_data(table(spark, ANNOTATED_SCHEMA, rows), detector)
    expected = [(doc_id, *spans[0]) for doc_id, _, spans in rows if spans]
    assert values(spans_df, "doc_id", "kind", "start", "end") == expected


def test_redaction_replaces_only_detected_spans(spark, detector):
    texts = {
        1: "😀 a@b.example, SSN 123456789 é",
        2: "10.0.0.1@b.example",
        3: "clean",
        4: None,
    }
    docs_df = make_corpus_df(spark, texts)
    redacted = collect_by_doc_id(
        redact(docs_df, find_personal_data(docs_df, detector)), "text"
    )
    assert redacted == {
        1: "😀 <EMAIL>, SSN <NATIONAL_ID> é",
        2: "<EMAIL>",
        3: "clean",
        4: "",
    }


def test_untrained_detector_returns_only_validated_spans(spark):
    untrained_detector = fit_detector(table(spark, ANNOTATED_SCHEMA, []))
    spans_df = find_personal_data(
        make_corpus_df(spark, {1: "a@b.example SSN 123456789"}), untrained_detector
    )
    assert values(spans_df, "kind") == ["email"]


def test_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(0).integers(0, 9, (400, 2)).astype(float)
    labels = (features[:, 0] > 2) ^ (features[:, 1] > 5)
    trees = fit_trees(features, labels)
    assert list(apply_trees(trees, features) > 0) == list(labels)
    features_df = table(spark, "a double, b double", features.tolist())
    sql_scores = values(
        features_df.selectExpr(f"{trees_to_sql(trees, ['a', 'b'])} AS total"), "total"
    )
    assert sql_scores == pytest.approx(sorted(apply_trees(trees, features)))
