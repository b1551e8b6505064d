"""Tests that the toxicity tagger has exact CRF marginals and generalizes to unseen documents."""

from __future__ import annotations

import random
from itertools import product
from zlib import crc32

import numpy as np
import pytest

from holdfast.llm.chain_crf import forward_backward
from holdfast.llm.queries import HELD_OUT, read_table, toxicity_scores
from holdfast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    make_corpus_df,
    collect_by_doc_id,
    generate_words,
    read_sample_rows,
    table,
    with_edge_case_texts,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Made-up insults.
INSULTS = ("grolsnik", "vümpel", "zarg")


def generate_labelled_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        words = generate_words(rng, rng.randrange(5, 200))
        toxic = int(rng.random() < 0.2)
        for _ in range(toxic * rng.randrange(2, 5)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((" ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_texts(1, 400)
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(rows)]
    texts = {doc_id: text for doc_id, (text, _) in enumerate(rows)} | {-1: None}
    labels += [labels[0], (-1, 1), (5, None), (None, 1), (9999, 1)]
    return fit_toxicity(
        make_corpus_df(spark, texts),
        table(spark, LABELS_SCHEMA, labels),
        300,
        steps=100,
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 4, (500, 7))
    couplings = np.tile([0, *[1.7] * 6], (500, 1))
    tags = np.array(list(product((0, 1), repeat=7)))
    pairs = tags[:, :-1] * tags[:, 1:]
    weights = np.exp(log_odds @ tags.T + couplings[:, 1:] @ pairs.T)
    weights /= weights.sum(axis=1, keepdims=True)
    unary_marginals, pairwise_marginals = forward_backward(
        log_odds.ravel(), couplings.ravel()
    )
    assert unary_marginals.reshape(500, 7) == pytest.approx(weights @ tags)
    assert np.append(pairwise_marginals, 0).reshape(500, 7)[:, :-1] == pytest.approx(
        weights @ pairs
    )


def test_classifies_unseen_documents_and_scores_edge_cases_as_non_toxic(spark, model):
    labels_by_text = dict(generate_labelled_texts(2, 200)) | {
        " ".join(generate_words(random.Random(3), 300_000)): 0
    }
    texts = with_edge_case_texts(list(labels_by_text))
    scores = collect_by_doc_id(
        score_toxicity(make_corpus_df(spark, texts), model), "score"
    )
    assert {doc_id: round(score) for doc_id, score in scores.items()} == {
        doc_id: labels_by_text.get(text, 0) for doc_id, text in texts.items()
    }


def test_spans_locate_toxic_words_by_code_point_offset(spark, model):
    texts = {1: "ééé", 2: "😀 Wö1 Vümpel, zarg! w3 w6 é grolsnik", 3: "zarg w3"}
    spans = collect_by_doc_id(
        score_toxicity(make_corpus_df(spark, texts), model), "spans"
    )
    actual = {
        doc_id: [texts[doc_id][span.start : span.end] for span in spans[doc_id]]
        for doc_id in texts
    }
    assert actual == {1: [], 2: ["Vümpel, zarg", "grolsnik"], 3: ["zarg"]}


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2, 1)]])
def test_model_trained_without_toxic_words_predicts_non_toxic(spark, labels):
    docs_df = make_corpus_df(spark, {1: "zarg", 2: ""})
    untrained_model = fit_toxicity(docs_df, table(spark, LABELS_SCHEMA, labels))
    assert (
        max(
            collect_by_doc_id(
                score_toxicity(docs_df, untrained_model), "score"
            ).values()
        )
        < 0.5
    )


def test_query_meets_precision_and_recall_thresholds_on_held_out_split(
    spark, large_dir
):
    actual = collect_by_doc_id(
        toxicity_scores(spark, large_dir), "held_out", "predicted"
    )
    assert all(
        held_out == (crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, (held_out, _) in actual.items()
    )
    labels = [
        row for row in read_sample_rows(large_dir, "labels") if actual[row["doc_id"]][0]
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], actual[row["doc_id"]][1]) for row in labels]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.95 and y_pred[y_true == 1].mean() >= 0.85


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    read_table(spark, sample_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label_expr = f"if({HELD_OUT}, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        collect_by_doc_id(toxicity_scores(spark, data_dir), "score")
        for data_dir in (sample_dir, str(tmp_path))
    ]
    assert scores[0] == pytest.approx(scores[1])
