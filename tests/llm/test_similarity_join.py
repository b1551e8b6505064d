"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.divide_skip import InvertedList, merge_skip
from holdfast.llm.queries import near_duplicate_components
from holdfast.llm.similarity_join import JaccardJoin
from tests.llm.support import (
    Texts,
    ascii_lower,
    make_corpus_df,
    collect_by_doc_id,
    generate_words,
    read_sample_texts,
    with_edge_case_texts,
    split_words,
)


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(" ".join(words[start : start + width]) for start in starts)


def brute_force_similarity_join(
    texts: Texts, width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> tuple:
    """Return each document's shingle count, class and component, and each link's similarity."""
    shingle_sets = {doc_id: shingles(texts[doc_id], width) for doc_id in sorted(texts)}
    representatives: dict[frozenset, int] = {}
    class_ids = {
        doc_id: representatives.setdefault(ngrams, doc_id) if ngrams else doc_id
        for doc_id, ngrams in shingle_sets.items()
    }
    links, component_ids = {}, dict(class_ids)
    for (left, left_id), (right, right_id) in combinations(representatives.items(), 2):
        overlap = len(left & right)
        if overlap and overlap >= threshold * (
            union_size := len(left) + len(right) - overlap
        ):
            links[left_id, right_id] = overlap / union_size
            to_merge = {component_ids[left_id], component_ids[right_id]}
            component_ids |= {
                doc_id: min(to_merge)
                for doc_id, old_id in component_ids.items()
                if old_id in to_merge
            }
    return {
        doc_id: (len(shingle_sets[doc_id]), class_ids[doc_id], component_ids[doc_id])
        for doc_id in shingle_sets
    }, links


def generate_near_duplicates(seed: int) -> Texts:
    """Generate near-duplicate clusters and chains around the threshold, many with boilerplate."""
    rng, texts = random.Random(seed), []
    boilerplate = generate_words(rng, 25)
    for cluster_size in (60, 25, 8, 3, 2, 2, 1, 1):
        words = generate_words(
            rng, rng.randrange(5, 150)
        ) + boilerplate * rng.randrange(2)
        for _ in range(cluster_size):
            variant = list(words)
            for _ in range(rng.randrange(4)):
                position = rng.randrange(len(variant))
                variant[position : position + rng.randrange(2)] = generate_words(
                    rng, rng.randrange(2), 3
                )
            texts.append(rng.choice([" ", "\n", "  "]).join(variant))
            words = variant if rng.random() < 0.3 else words
    texts += [
        " ".join(boilerplate + generate_words(rng, n_extra)) for n_extra in range(12)
    ]
    return with_edge_case_texts(
        [*texts, "a b", "A  B", "a b c", "a a a a a a", "a a a a a"], seed
    )


def collect_components(join: JaccardJoin) -> dict:
    return collect_by_doc_id(
        join.components(), "n_shingles", "class_id", "component_id"
    )


@pytest.mark.parametrize(
    ("seed", "width", "threshold", "shard_postings"),
    [
        (1, 5, Fraction(3, 4), 2**18),
        (2, 5, Fraction(3, 4), 300),
        (3, 2, Fraction(1, 2), 1),
    ],
)
def test_links_and_components_match_brute_force(
    spark, seed, width, threshold, shard_postings
):
    texts = generate_near_duplicates(seed)
    expected_components, expected_links = brute_force_similarity_join(
        texts, width, threshold
    )
    join = JaccardJoin(
        make_corpus_df(spark, texts), width, threshold, 20_000, shard_postings
    )
    assert collect_components(join) == expected_components
    actual_links = [
        ((row.low, row.high), row.jaccard) for row in join.links().collect()
    ]
    assert sorted(actual_links) == sorted(expected_links.items())


def test_threshold_is_inclusive_and_empty_sets_never_match(spark):
    texts = {
        1: "a b c d e f g",
        2: "a b c d e f g h",
        3: "a b c d e f",
        4: "",
        5: None,
        6: " ",
    }
    components = collect_by_doc_id(
        JaccardJoin(make_corpus_df(spark, texts)).components(), "component_id"
    )
    assert components == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}


def test_empty_table_has_no_components(spark):
    assert collect_components(JaccardJoin(make_corpus_df(spark, {}))) == {}


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    result_df = near_duplicate_components(spark, sample_dir)
    expected, _ = brute_force_similarity_join(read_sample_texts(sample_dir))
    assert (
        collect_by_doc_id(result_df, "n_shingles", "class_id", "component_id")
        == expected
    )


@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 15), min_size=1), st.integers(1, 4)),
        max_size=8,
    ),
    st.integers(1, 10),
    st.lists(st.booleans(), max_size=16),
)
def test_merge_skip_matches_brute_force_counts(
    posting_lists, min_count, candidate_mask
):
    counts = Counter(
        member for members, weight in posting_lists for member in list(members) * weight
    )
    expected = [
        (n, counts[n])
        for n, is_candidate in enumerate(candidate_mask)
        if is_candidate and counts[n] >= min_count
    ]
    inverted_lists = [
        InvertedList(sorted(members), weight) for members, weight in posting_lists
    ]
    assert (
        list(merge_skip(inverted_lists, min_count, bytearray(candidate_mask)))
        == expected
    )
