"""Tests that substring deduplication exactly matches a brute-force sliding-window reference."""

from __future__ import annotations

import random

import pytest

from holdfast.llm.queries import deduplicated_substrings
from holdfast.llm.substring_dedup import remove_spans, find_repeated_spans
from tests.llm.support import (
    Texts,
    make_corpus_df,
    digest,
    collect_by_doc_id,
    generate_words,
    read_sample_texts,
    with_edge_case_texts,
    split_words,
)


def brute_force_substring_dedup(
    texts: Texts, window: int
) -> dict[int, tuple[int, int, list[str]]]:
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = split_words(texts[doc_id]), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result[doc_id] = len(words), len(removed_positions), retained_words
    return result


def generate_repetitive_texts(seed: int) -> Texts:
    rng = random.Random(seed)
    passages = [generate_words(rng, length) for length in (19, 20, 21, 60, 9)]
    texts = []
    for _ in range(150):
        parts = [
            passages[3],
            *rng.choices(passages, k=2),
            generate_words(rng, 30),
            generate_words(rng, 3),
        ]
        words = [word for part in rng.sample(parts, rng.randrange(6)) for word in part]
        texts.append(
            "".join(word + rng.choice([" ", " ", "\n", " \t "]) for word in words)
        )
    return with_edge_case_texts(
        [*texts, *texts[:5], "again " * 3000, " ".join(generate_words(rng, 900, 2))],
        seed,
    )


@pytest.mark.parametrize(
    ("window", "bucket_bytes"), [(20, 2**22), (20, 2000), (3, 500), (1, 2**22)]
)
def test_removed_words_match_brute_force(spark, window, bucket_bytes):
    texts = generate_repetitive_texts(window + bucket_bytes)
    docs_df = make_corpus_df(spark, texts)
    result_df = remove_spans(
        docs_df, find_repeated_spans(docs_df, window, bucket_bytes)
    )
    actual = collect_by_doc_id(result_df, "n_words", "n_removed", "text")
    assert {
        doc_id: (*row[:2], split_words(row[2])) for doc_id, row in actual.items()
    } == brute_force_substring_dedup(texts, window)


def test_preserves_whitespace_in_retained_text(spark):
    docs_df = make_corpus_df(
        spark, {1: "a b c", 2: " é\na  b\tc\n\nz ", 3: "y\na b c ", 4: None}
    )
    texts = collect_by_doc_id(
        remove_spans(docs_df, find_repeated_spans(docs_df, window=3)), "text"
    )
    assert texts == {1: "a b c", 2: " é\nz ", 3: "y\n", 4: ""}


@pytest.mark.parametrize("texts", [{}, {1: None, 2: "too short"}])
def test_empty_or_short_input_has_no_repeated_spans(spark, texts):
    assert find_repeated_spans(make_corpus_df(spark, texts)).isEmpty()


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    result_df = deduplicated_substrings(spark, sample_dir)
    expected = brute_force_substring_dedup(read_sample_texts(sample_dir), 20)
    assert collect_by_doc_id(result_df, "n_words", "n_removed", "kept_sha256") == {
        doc_id: (*row[:2], digest(" ".join(row[2]))) for doc_id, row in expected.items()
    }
