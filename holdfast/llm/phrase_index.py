"""A positional inverted index of a corpus, with exact phrase and proximity search.

The index is partitioned by document: each row is a *segment* with the postings for a few megabytes
of whole documents. Building it requires no shuffle, and frequent terms do not create hot keys.
Terms are stored as 64-bit hashes of their bytes after ASCII lowercasing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    Batches,
    counts_to_offsets,
    distinct,
    list_array,
    parent_indices,
    pack_pairs,
    concat_ranges,
    sort_with_order,
    unpack_pairs,
)
from holdfast.llm.corpus import (
    TERM,
    documents,
    staging_config,
    materialize,
    total_text_bytes,
)
from holdfast.llm.words import (
    CHUNK_BYTES,
    slices_by_size,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)
from holdfast.operators.relational import union_by_name
from holdfast.session import defaults
from holdfast.sources.folders import Folder

# ``terms`` holds sorted 64-bit hashes. The posting list lengths and the concatenated posting lists
# are 32-bit integers. Positions are relative to the segment, not to each document.
_SEGMENT_SCHEMA = (
    "doc_ids array<bigint>, n_words array<bigint>, "
    "terms binary, list_lengths binary, positions binary"
)
_MATCH_SCHEMA = "doc_id bigint, item_id string, item_word int, first_word int, last_word int, n_gaps int"
# Segment rows are large, and by default Spark would decode thousands per batch.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2",
}
# Write one page per segment to limit writer buffering. Hashes and positions do not compress.
_SMALL_PAGE_OPTIONS = {
    "compression": "none",
    "parquet.block.row.count.limit": 8,
    "parquet.page.row.count.limit": 1,
    "parquet.page.size.row.check.min": 1,
    "parquet.column.statistics.enabled": False,
    "parquet.enable.dictionary": False,
}
_CANDIDATE_BATCH_SIZE = 2**19


def build_index(
    docs: DataFrame, folder: Folder, segment_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Index every term in ``docs``, write the index to the new ``folder``, and return it.

    A null or empty text is indexed as a document with no words. See ``holdfast.llm`` for the
    handling of null or duplicate ids, extra columns and empty tables.
    """
    segments = documents(docs).mapInArrow(
        lambda batches: map(_build_segment, iter_text_chunks(batches, segment_bytes)),
        _SEGMENT_SCHEMA,
    )
    with staging_config(folder.spark), folder.publishing() as staging:
        segments.write.options(**_SMALL_PAGE_OPTIONS).parquet(
            staging.path, mode="append"
        )
    return open_index(folder)


def open_index(folder: Folder) -> DataFrame:
    """Read the segments written by ``build_index``."""
    return folder.scan(_SEGMENT_SCHEMA, [folder])


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's ``doc_id`` and ``n_words`` without reading the postings."""
    return index.selectExpr("inline(arrays_zip(doc_ids, n_words)) AS (doc_id, n_words)")


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_gaps: int = 0,
    block_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Find every in-order occurrence of ``window`` consecutive words of an item in a document.

    ``items`` has ``item_id`` and ``text``. An item shorter than ``window`` forms a single window,
    and an item with no words matches nothing. A match may contain up to ``max_gaps`` intervening
    words in total. Item ids may be null or duplicated; each distinct row is searched separately.

    Returns one row per window and start position: ``item_word`` is the window's offset in the item,
    ``first_word`` and ``last_word`` bound the shortest match from that position, and ``n_gaps`` is
    0 for an exact match. Word positions are 0-based.

    Items are broadcast in blocks of about ``block_bytes``, with one index scan per block.
    """
    spark = index.sparkSession
    items = (
        items.selectExpr("string(item_id)", "string(text)")
        .where("text IS NOT NULL")
        .distinct()
    )
    n_blocks = max(1, math.ceil(total_text_bytes(items) / block_bytes))
    results = []
    for block_no in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_no)
        # Broadcast plain values: a custom class would have to be installed on the executors.
        phrases = spark.sparkContext.broadcast(
            vars(_Phrases.of(block.toArrow(), window))
        )
        matches = index.mapInArrow(
            partial(_search, phrases=phrases, max_gaps=max_gaps), _MATCH_SCHEMA
        )
        with defaults(spark, _SMALL_BATCH_CONF):
            results.append(materialize(matches, "phrase-matches"))
        phrases.destroy()
    return union_by_name(results)


@dataclass(frozen=True)
class _Phrases:
    """Sliding windows over items. Window ``w`` is ``words[first[w]:first[w] + length[w]]``."""

    item_ids: pa.Array
    vocabulary: np.ndarray
    words: np.ndarray
    item: np.ndarray
    item_word: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        tokens = split_words(to_utf8_bytes(items["text"]), TERM, fold_case=True)
        vocabulary, words = np.unique(tokens.hashes(), return_inverse=True)
        length = np.minimum(tokens.counts, window)
        n_windows = np.where(length > 0, tokens.counts - length + 1, 0)
        item = parent_indices(n_windows)
        item_word = concat_ranges(0, n_windows)
        item_ids = items["item_id"].combine_chunks()
        first = tokens.bounds[item] + item_word
        return cls(item_ids, vocabulary, words, item, item_word, first, length[item])


class _Postings:
    """A segment's posting lists for a vocabulary, with terms identified by vocabulary index."""

    def __init__(self, segment: pa.RecordBatch, vocabulary: np.ndarray) -> None:
        terms = np.frombuffer(segment["terms"][0].as_buffer(), np.uint64)
        lengths = np.frombuffer(segment["list_lengths"][0].as_buffer(), np.int32)
        positions = np.frombuffer(segment["positions"][0].as_buffer(), np.int32)
        term_idx = np.minimum(np.searchsorted(terms, vocabulary), len(terms) - 1)
        self.lengths = np.where(terms[term_idx] == vocabulary, lengths[term_idx], 0)
        self._bounds = counts_to_offsets(self.lengths)
        self._positions = positions[
            concat_ranges(counts_to_offsets(lengths)[term_idx], self.lengths)
        ]
        self._sorted = np.append(
            pack_pairs(parent_indices(self.lengths), self._positions),
            np.uint64(2**64 - 1),
        )

    def of(self, terms: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of ``terms``."""
        return self._positions[concat_ranges(self._bounds[terms], self.lengths[terms])]

    def next_from(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position, or ``2**32 - 1`` if none."""
        term, position = unpack_pairs(
            self._sorted[np.searchsorted(self._sorted, pack_pairs(terms, positions))]
        )
        return np.where(term == terms, position, 2**32 - 1)


def _build_segment(chunk: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(to_utf8_bytes(chunk["text"]), TERM, fold_case=True)
    encoded = pa.array(words.hashes()).dictionary_encode()
    terms, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    term_idx, positions = sort_with_order(inverse[encoded.indices.to_numpy()])
    list_offsets = np.array([0, len(chunk)])
    return pa.record_batch(
        {
            "doc_ids": list_array(chunk["doc_id"], list_offsets),
            "n_words": list_array(words.counts, list_offsets),
            "terms": [terms.tobytes()],
            "list_lengths": [np.bincount(term_idx).astype(np.int32).tobytes()],
            "positions": [positions.astype(np.int32).tobytes()],
        }
    )


def _search(batches: Batches, phrases: Broadcast, max_gaps: int) -> Batches:
    queries = _Phrases(**phrases.value)
    for segment in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        doc_ids = segment["doc_ids"].flatten()
        doc_bounds = counts_to_offsets(segment["n_words"].flatten().to_numpy())
        if not doc_bounds[-1] or not len(queries.first):
            continue
        postings = _Postings(segment, queries.vocabulary)
        for window, first, last in _iter_matches(postings, queries, max_gaps):
            doc_idx = np.searchsorted(doc_bounds, first, side="right") - 1
            columns = {
                "doc_id": doc_ids.take(doc_idx),
                "item_id": queries.item_ids.take(queries.item[window]),
                "item_word": queries.item_word[window].astype(np.int32),
                "first_word": (first - doc_bounds[doc_idx]).astype(np.int32),
                "last_word": (last - doc_bounds[doc_idx]).astype(np.int32),
                "n_gaps": (last - first + 1 - queries.length[window]).astype(np.int32),
            }
            yield pa.record_batch(columns).filter(last < doc_bounds[doc_idx + 1])


def _iter_matches(
    postings: _Postings, phrases: _Phrases, max_gaps: int
) -> Iterator[tuple]:
    """Yield matches in bounded batches of (window indices, first positions, last positions)."""
    cum_missing = counts_to_offsets(postings.lengths[phrases.words] == 0)
    windows = np.flatnonzero(
        cum_missing[phrases.first + phrases.length] == cum_missing[phrases.first]
    )
    # One row per window, rarest term first. Short windows are padded with their last term.
    offsets = np.minimum(
        np.arange(phrases.length.max()), phrases.length[windows, None] - 1
    )
    phrase_terms = phrases.words[phrases.first[windows, None] + offsets]
    freq_order = np.argsort(postings.lengths[phrase_terms], axis=1)
    offsets, terms = (
        np.take_along_axis(matrix, freq_order, axis=1)
        for matrix in (offsets, phrase_terms)
    )

    counts = postings.lengths[terms[:, 0]]
    for batch in slices_by_size(counts * (max_gaps + 1), _CANDIDATE_BATCH_SIZE):
        row = parent_indices(counts[batch]) + batch.start
        first = (postings.of(terms[batch, 0]) - offsets[row, 0])[:, None] - np.arange(
            max_gaps + 1
        )
        row, first = unpack_pairs(distinct(pack_pairs(row[:, None], first)[first >= 0]))
        for rank in range(1, terms.shape[1]):
            expected = first + offsets[row, rank]
            in_range = (
                postings.next_from(terms[row, rank], expected) <= expected + max_gaps
            )
            row, first = row[in_range], first[in_range]
        length = phrases.length[windows[row]]
        last = _find_earliest_ends(postings, phrase_terms[row], length, first)
        is_match = last - first < length + max_gaps
        yield windows[row[is_match]], first[is_match], last[is_match]


def _find_earliest_ends(
    postings: _Postings, terms: np.ndarray, length: np.ndarray, first: np.ndarray
) -> np.ndarray:
    """Return each row's earliest match end when starting at ``first``, or ``2**32 - 1`` if none."""
    last = np.where(postings.next_from(terms[:, 0], first) == first, first, 2**32 - 1)
    for offset in range(1, terms.shape[1]):
        next_position = postings.next_from(
            terms[:, offset], np.minimum(last + 1, 2**32 - 1)
        )
        last = np.where(offset < length, next_position, last)
    return last
