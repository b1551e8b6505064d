"""Test that the positional index finds exactly the same matches as a brute-force search."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from holdfast.llm.decontamination import measure_contamination
from holdfast.llm.phrase_index import (
    build_index,
    find_phrases,
    indexed_documents,
    open_index,
)
from holdfast.llm.queries import benchmark_overlap
from tests.llm.support import (
    Texts,
    make_corpus_df,
    digest,
    collect_by_doc_id,
    generate_words,
    read_sample_rows,
    read_sample_texts,
    table,
    terms_of,
    with_edge_case_texts,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force_matches(
    texts: Texts, items: list[tuple], window: int, max_gaps: int
) -> list[tuple]:
    by_first_word = defaultdict(list)
    for item_id, text in set(items):
        words = terms_of(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_id_str = None if item_id is None else str(item_id)
            by_first_word[words[start]].append(
                (item_id_str, start, words[start : start + window])
            )
    matches = []
    for doc_id, words in zip(texts, map(terms_of, texts.values()), strict=True):
        for first, word in enumerate(words):
            for item_id, start, phrase in by_first_word.get(word, ()):
                lookahead = enumerate(
                    words[first : first + len(phrase) + max_gaps], first
                )
                positions = [
                    next((pos for pos, token in lookahead if token == term), None)
                    for term in phrase
                ]
                if (last := positions[-1]) is not None:
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            start,
                            first,
                            last,
                            last - first + 1 - len(phrase),
                        )
                    )
    return matches


@pytest.mark.parametrize(
    ("window", "max_gaps", "block_bytes"), [(4, 0, 2**20), (5, 3, 300)]
)
def test_phrase_search_matches_brute_force(
    spark, folder, window, max_gaps, block_bytes
):
    rng = random.Random(window)
    texts = with_edge_case_texts(
        [", ".join(generate_words(rng, rng.randrange(60), 5)) for _ in range(80)]
    )
    items = [(n, " ".join(generate_words(rng, n, 6))) for n in range(12)]
    items += [
        items[3],
        (3, "ONE"),
        (None, "école"),
        (20, None),
        (21, "?!"),
        (22, "x" * 70_000),
    ]
    build_index(make_corpus_df(spark, texts), folder, segment_bytes=3000)
    index = open_index(folder)
    items = items if block_bytes > 300 else items[:-1]
    matches = find_phrases(
        index, table(spark, ITEMS_SCHEMA, items), window, max_gaps, block_bytes
    )
    assert Counter(map(tuple, matches.collect())) == Counter(
        brute_force_matches(texts, items, window, max_gaps)
    )
    word_counts = collect_by_doc_id(indexed_documents(index), "n_words")
    assert word_counts == {
        doc_id: len(terms_of(text)) for doc_id, text in texts.items()
    }


def test_flags_five_percent_overlap_and_never_matches_across_documents(spark, folder):
    texts = {
        1: "x " * 38 + "a b",
        2: "x " * 39 + "a b",
        3: "a",
        4: "b",
        5: None,
        6: "A, b c a b",
    }
    index = build_index(make_corpus_df(spark, texts), folder)
    result = measure_contamination(
        index, table(spark, ITEMS_SCHEMA, [(9, "a b"), (10, "b c")])
    )
    assert collect_by_doc_id(result, "n_hit", "item_ids", "contaminated") == {
        1: (2, ["9"], True),
        2: (2, ["9"], False),
        **dict.fromkeys([3, 4, 5], (0, [], False)),
        6: (5, ["10", "9"], True),
    }
    assert set(
        collect_by_doc_id(
            measure_contamination(index, table(spark, ITEMS_SCHEMA, [])), "n_hit"
        ).values()
    ) == {0}


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    hit_positions = defaultdict(set)
    item_ids = defaultdict(set)
    for doc_id, item_id, _, first, last, _ in brute_force_matches(texts, items, 13, 0):
        hit_positions[doc_id].update(range(first, last + 1))
        item_ids[doc_id].add(item_id)
    word_counts = {doc_id: len(terms_of(text)) for doc_id, text in texts.items()}
    result = benchmark_overlap(spark, sample_dir)
    assert collect_by_doc_id(result, *result.columns[1:]) == {
        doc_id: (
            n_words,
            len(hit_positions[doc_id]),
            len(item_ids[doc_id]),
            digest(",".join(sorted(item_ids[doc_id]))),
            20 * len(hit_positions[doc_id]) >= n_words > 0,
        )
        for doc_id, n_words in word_counts.items()
    }
