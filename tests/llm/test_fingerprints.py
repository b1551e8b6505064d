"""Test that fingerprints ignore common and rare words and separate near-duplicates from other texts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdfast.llm import fingerprints
from holdfast.llm.fingerprints import (
    fingerprint,
    build_idf_lexicon,
    fingerprint_similarity,
)
from tests.llm.support import (
    make_corpus_df,
    collect_by_doc_id,
    table,
    terms_of,
    with_edge_case_texts,
)
from tests.support import settings, values

TEXTS = [
    " ".join(
        [
            "the",
            *(f"w{rng.randrange(9000)}" for _ in range(rng.choice([40, 200, 1500]))),
        ]
    )
    for rng in map(random.Random, range(200))
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_idf_lexicon(
        make_corpus_df(spark, with_edge_case_texts(TEXTS)), max_idf=math.log(50)
    )


def compute_similarities(spark, lexicon, pairs: list[tuple]) -> list[float]:
    left, right = (
        fingerprint(make_corpus_df(spark, dict(enumerate(texts))), lexicon).toDF(
            "doc_id", name
        )
        for name, texts in zip(("left", "right"), zip(*pairs, strict=True), strict=True)
    )
    scores = collect_by_doc_id(
        left.join(right, "doc_id").withColumn(
            "near", fingerprint_similarity("left", "right")
        ),
        "near",
    )
    return [scores[doc_id] for doc_id in range(len(pairs))]


def test_lexicon_selects_terms_within_document_frequency_range(spark, lexicon):
    texts = with_edge_case_texts(TEXTS).values()
    doc_freqs = Counter(term for text in texts for term in set(terms_of(text)))
    terms_in_range = [
        (term,) for term, count in doc_freqs.items() if 10 <= len(texts) / count <= 50
    ]
    expected = table(spark, "term string", terms_in_range).select(
        F.xxhash64("term").alias("term")
    )
    assert values(lexicon, "term") == values(expected, "term")


def test_similarity_ignores_order_case_and_out_of_lexicon_words(spark, lexicon):
    reworded = " ".join([*reversed(TEXTS[0].upper().split()[1:]), "unheard-of"])
    pairs = [
        (TEXTS[0], reworded),
        (None, ""),
        ("only rare", "only rare"),
        ("only rare", "the"),
        ("a", ""),
    ]
    assert compute_similarities(spark, lexicon, pairs) == [1, 1, 1, 0, 0]


def test_copies_with_a_quarter_replaced_score_higher_than_unrelated_texts(
    spark, lexicon
):
    unrelated_pairs = list(zip(TEXTS, TEXTS[1:], strict=False))
    edited_pairs = [
        (text, text[: len(text) * 3 // 4] + other[: len(text) // 4])
        for text, other in unrelated_pairs
    ]
    scores = compute_similarities(spark, lexicon, edited_pairs + unrelated_pairs)
    edited_scores = scores[: len(edited_pairs)]
    unrelated_scores = scores[len(edited_pairs) :]
    assert sum(score > max(unrelated_scores) for score in edited_scores) >= 0.9 * len(
        edited_scores
    )
    assert 0 <= min(scores) and max(scores) < 1


@pytest.mark.parametrize("new_words", [1, 30])
def test_detects_near_duplicates_that_make_up_a_third_of_the_corpus(spark, new_words):
    # Synthetic data: copies of one text, half of them with the ending taken from another text.
    words = [f"copied{index}" for index in range(200)]
    original = " ".join(words)
    near_duplicates = [
        " ".join(words[:-new_words] + text.split()[-new_words:]) for text in TEXTS[:50]
    ]
    skewed_lexicon = build_idf_lexicon(
        make_corpus_df(
            spark, dict(enumerate([*TEXTS, *near_duplicates, *[original] * 50]))
        )
    )
    duplicate_pairs = [(original, text) for text in near_duplicates] + list(
        zip(near_duplicates, near_duplicates[1:], strict=False)
    )
    unrelated_pairs = list(zip(near_duplicates, TEXTS[50:], strict=False))
    scores = compute_similarities(
        spark, skewed_lexicon, duplicate_pairs + unrelated_pairs
    )
    assert min(scores[: len(duplicate_pairs)]) > max(scores[len(duplicate_pairs) :])


def test_fingerprints_are_unchanged_when_lexicon_is_too_large_to_broadcast(
    spark, lexicon, monkeypatch
):
    docs = make_corpus_df(spark, with_edge_case_texts(TEXTS[:20]))
    expected = collect_by_doc_id(fingerprint(docs, lexicon), "signatures")
    monkeypatch.setattr(fingerprints, "_BROADCAST_TERMS", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert collect_by_doc_id(fingerprint(docs, lexicon), "signatures") == expected
