"""Score documents for toxicity and locate the toxic spans.

Labels are document-level, so word-level labels are inferred first from words that occur in toxic
documents but rarely in clean ones. A conditional random field learns to tag those words, and
logistic regression maps its marginals to a document score. Scoring is one scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    counts_to_offsets,
    distinct,
    list_array,
    parent_indices,
    run_offsets,
)
from holdfast.llm.chain_crf import STEM_BYTES, ChainCrf
from holdfast.llm.corpus import TERM, documents, materialize
from holdfast.llm.logistic import fit_logistic, sigmoid
from holdfast.llm.words import (
    PassageHashes,
    Words,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)
from holdfast.operators.relational import union_by_name

_BATCH_BYTES = 128 * 2**10
_DOCUMENT_BITS = 16
# Minimum precision and gain for a cue. Gain is toxic documents covered minus a cost for clean ones.
_MIN_CUE_PRECISION = 0.9
_MIN_CUE_GAIN = 1.9
_CLEAN_DOCUMENT_COST = 2
# Limit on the expected number of false positives among cues selected on precision alone.
_FALSE_CUES = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A word tagger and the calibration weights that map its marginals to a document score."""

    tagger: ChainCrf
    calibration: np.ndarray

    def assess(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return the toxicity ``score`` and toxic ``spans`` for each text."""
        words = split_words(texts, TERM, fold_case=True)
        marginals = self.tagger.marginals(words)
        score = sigmoid(
            _build_document_features(words, marginals) @ self.calibration
        ) * (words.counts > 0)
        return pa.StructArray.from_arrays(
            [score, _extract_toxic_spans(words, marginals)], ["score", "spans"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6000,
    max_bytes: int = 12 * 2**20,
    steps: int = 300,
) -> ToxicityModel:
    """Train a model on ``labels`` (``doc_id``, and ``toxic`` as 0 or 1), using only text features.

    Training uses a deterministic sample of whole documents, class-balanced if there are enough,
    capped at ``max_documents`` and ``max_bytes`` of text. Null labels and labels for unknown
    documents are ignored, and conflicting labels resolve to toxic. If no word is predictive of
    several toxic documents, all scores are near 0.
    """
    if max_documents > 2**_DOCUMENT_BITS:
        raise ValueError(f"at most {2**_DOCUMENT_BITS} documents can be sampled")
    sample = _sample_by_label(
        documents(docs), labels, max_documents // 2, max_bytes // 2
    )
    is_toxic = sample["toxic"].to_numpy()
    chunks = iter_text_chunks(sample.combine_chunks().to_batches(), _BATCH_BYTES)
    batches = [
        split_words(to_utf8_bytes(chunk["text"]), TERM, fold_case=True)
        for chunk in chunks
    ]
    if not is_toxic.any() or not len(cues := _select_toxic_cues(batches, is_toxic)):
        return ToxicityModel(ChainCrf(), np.array([-9.0, 0, 0, 0]))
    tagged_batches = [
        (words, np.isin(_hash_cues(words), cues).any(axis=0)) for words in batches
    ]
    tagger = ChainCrf.fit(tagged_batches, steps)
    features = np.concatenate(
        [_build_document_features(words, tagger.marginals(words)) for words in batches]
    )
    return ToxicityModel(tagger, fit_logistic(features, is_toxic))


def predict_toxicity(
    spark: SparkSession, model: ToxicityModel, text: Column | str = "text"
) -> Column:
    """Return a struct column with the text's toxicity ``score`` (0 to 1) and toxic ``spans``.

    A span is a run of words with toxic probability of at least 0.5. It has ``start`` and exclusive
    ``end`` offsets in code points, and the maximum ``probability`` of its words. Text that is null
    or has no words scores 0.
    """
    # Broadcast plain values only: an object's class would have to be installed on the executors.
    broadcast_params = spark.sparkContext.broadcast(
        (vars(model.tagger), model.calibration)
    )

    @F.arrow_udf(
        "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
    )
    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tagger_params, calibration = broadcast_params.value
        scorer = ToxicityModel(ChainCrf(**tagger_params), calibration)
        for texts in batches:
            chunks = iter_text_chunks([pa.record_batch({"text": texts})])
            yield pa.concat_arrays(
                [scorer.assess(to_utf8_bytes(chunk["text"])) for chunk in chunks]
            )

    return assess(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``score`` and ``spans``, as computed by ``predict_toxicity``.

    See ``holdfast.llm`` for the handling of null or duplicate ids, extra columns and empty tables.
    """
    prediction = predict_toxicity(docs.sparkSession, model).alias("verdict")
    return documents(docs).select("doc_id", prediction).select("doc_id", "verdict.*")


def _sample_by_label(
    docs: DataFrame,
    labels: DataFrame,
    max_docs_per_label: int,
    max_bytes_per_label: int,
) -> pa.Table:
    """Return a stratified sample, ordered by ``doc_id`` hash, within the per-label limits."""
    valid_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
        .join(docs, "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
    )
    sampled_labels = union_by_name(
        valid_labels.where(F.col("toxic") == is_toxic)
        .orderBy("draw")
        .limit(max_docs_per_label)
        for is_toxic in (True, False)
    )
    sampled_docs = materialize(
        docs.join(F.broadcast(sampled_labels), "doc_id"), "toxicity-sample"
    )
    remaining_bytes = {True: max_bytes_per_label, False: max_bytes_per_label}
    selected_hashes = []
    sizes = sampled_docs.select("draw", "toxic", F.octet_length("text")).collect()
    for id_hash, is_toxic, size in sorted(sizes):
        if size <= remaining_bytes[is_toxic]:
            remaining_bytes[is_toxic] -= size
            selected_hashes.append(f"{id_hash}L")
    return (
        sampled_docs.where(f"draw IN ({', '.join(selected_hashes) or 'NULL'})")
        .toArrow()
        .sort_by("draw")
    )


def _hash_cues(words: Words) -> np.ndarray:
    """Hash each word's stems and the full word, reserving bits for a document index."""
    hashes_by_type = (*map(words.hashes, STEM_BYTES[1:]), words.hashes())
    return np.array(
        [
            (hashes >> _DOCUMENT_BITS + 2 << 2) + cue_type
            for cue_type, hashes in enumerate(hashes_by_type)
        ]
    )


def _select_toxic_cues(batches: Sequence[Words], is_toxic: np.ndarray) -> np.ndarray:
    """Select the cues (words and stems) that predict toxic documents.

    Cues with statistically significant precision and frequency are always selected. The rest are
    selected greedily, halving a document's weight for each selected cue it contains. This avoids
    selecting a rare word just because it co-occurs with known toxic words.
    """
    cues, doc_freq, doc_idx = _build_cue_postings(batches)
    n_toxic = np.add.reduceat(
        is_toxic[doc_idx], counts_to_offsets(doc_freq)[:-1], dtype=np.int64
    )
    base_rate = np.count_nonzero(is_toxic[doc_idx]) / max(len(doc_idx), 1)
    is_candidate = (n_toxic >= _MIN_CUE_GAIN) & (
        n_toxic >= _MIN_CUE_PRECISION * doc_freq
    )
    doc_idx = doc_idx[np.repeat(is_candidate, doc_freq)]
    candidate_idx = parent_indices(doc_freq[is_candidate])
    cost = _CLEAN_DOCUMENT_COST * (doc_freq - n_toxic)[is_candidate]

    doc_weights = is_toxic / _count_near_duplicates(batches)
    gains = np.bincount(candidate_idx, doc_weights[doc_idx]) - cost
    is_significant = base_rate ** np.maximum(gains, 0) * len(cues) < _FALSE_CUES
    is_selected = np.zeros(len(gains), dtype=bool)
    while len(gains) and gains[best := gains.argmax()] >= _MIN_CUE_GAIN:
        is_selected[best] = True
        doc_weights[doc_idx[candidate_idx == best]] /= 2
        gains = np.where(
            is_selected, 0, np.bincount(candidate_idx, doc_weights[doc_idx]) - cost
        )
    return cues[is_candidate][is_selected | is_significant]


def _build_cue_postings(
    batches: Sequence[Words],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct cues, their document frequencies and their concatenated posting lists."""
    postings, doc_offset = [], 0
    for words in batches:
        doc_idx = (doc_offset + parent_indices(words.counts)).view(np.uint64)
        postings.append(
            distinct((_hash_cues(words) << _DOCUMENT_BITS | doc_idx).ravel())
        )
        doc_offset += len(words.counts)
    postings = np.sort(np.concatenate(postings))
    bounds = run_offsets(postings >> _DOCUMENT_BITS)
    return (
        postings[bounds[:-1]] >> _DOCUMENT_BITS,
        np.diff(bounds),
        postings.astype(np.uint16),
    )


def _count_near_duplicates(batches: Sequence[Words], width: int = 8) -> np.ndarray:
    """Count the documents sharing each document's MinHash, to weight near-duplicates as one."""
    min_hashes = []
    for words in batches:
        doc_idx = parent_indices(words.counts)
        first = np.arange(len(words.starts))
        end = np.minimum(first + width, words.bounds[1:][doc_idx])
        is_shingle = (end - first == width) | (first == words.bounds[doc_idx])
        min_hashes.append(np.full(len(words.counts), 2**64 - 1, dtype=np.uint64))
        np.minimum.at(
            min_hashes[-1],
            doc_idx[is_shingle],
            PassageHashes(words).of(first[is_shingle], end[is_shingle]),
        )
    _, cluster_idx, sizes = np.unique(
        np.concatenate(min_hashes), return_inverse=True, return_counts=True
    )
    return sizes[cluster_idx]


def _build_document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, max marginal, and expected toxic word count and share."""
    doc_idx = parent_indices(words.counts)
    max_marginal = np.zeros(len(words.counts))
    np.maximum.at(max_marginal, doc_idx, marginals)
    # Square the marginals so that small values do not accumulate over a very long clean text.
    expected_count = np.bincount(doc_idx, marginals**2, minlength=len(max_marginal))
    percent = 100 * expected_count / np.maximum(words.counts, 1)
    return np.column_stack(
        [
            np.ones_like(max_marginal),
            max_marginal,
            np.log1p(expected_count),
            np.tanh(percent),
        ]
    )


def _extract_toxic_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    """Return each text's spans of consecutive words with a marginal of at least 0.5."""
    toxic_idx = np.flatnonzero(marginals >= 0.5)
    doc_idx = np.searchsorted(words.bounds, toxic_idx, side="right") - 1
    runs = run_offsets(doc_idx, toxic_idx - np.arange(len(toxic_idx)))
    doc_idx, first, last = (
        doc_idx[runs[:-1]],
        toxic_idx[runs[:-1]],
        toxic_idx[runs[1:] - 1],
    )
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )
    text_start, start, end = (
        offset - np.searchsorted(continuation_offsets, offset)
        for offset in (
            words.text_starts[doc_idx],
            words.starts[first],
            words.ends[last],
        )
    )
    probability = np.maximum.reduceat(marginals[toxic_idx], runs[:-1])
    spans = pa.StructArray.from_arrays(
        [start - text_start, end - text_start, probability],
        ["start", "end", "probability"],
    )
    return list_array(spans, np.searchsorted(doc_idx, np.arange(len(words.bounds))))
