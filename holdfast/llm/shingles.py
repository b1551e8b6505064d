"""Build each document's set of word shingles, ordered by corpus-wide document frequency.

Documents are hash-partitioned into blocks. Each block sends one pre-aggregated count per distinct
shingle to the bucket that sums it, and receives the totals. Even the most frequent shingle costs
only one entry per block, and postings for shingles unique to one document are never shuffled.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    counts_to_offsets,
    distinct,
    list_array,
    mix64,
    parent_indices,
    pack_pairs,
    concat_ranges,
    run_offsets,
    sort_with_order,
    unpack_pairs,
)
from holdfast.llm.corpus import WORD, documents, materialize
from holdfast.llm.words import PassageHashes, split_words, to_utf8_bytes

_SHINGLE_SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, signature binary, shared array<bigint>"
)
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
_ROW_BYTES = 64
_LEVELS_PER_DOUBLING = 6


def build_shingle_sets(
    docs: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per document: ``n_shingles``, the set's 128-bit ``signature``, and ``shared``.

    ``shared`` holds the 64-bit hashes of shingles that may also occur in other documents, in a
    consistent global order, rarest first. It is empty if there are too few to reach ``threshold``,
    and for all but the smallest id among documents with identical sets within a block.
    """
    docs = documents(docs)
    n_bytes = docs.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        n_bytes // block_bytes + 1, docs.sparkSession.sparkContext.defaultParallelism
    )
    block = F.pmod(F.xxhash64("doc_id"), n_blocks)
    # Both consumers of the blocks reuse this exchange, so the texts are shuffled only once.
    blocks = docs.withColumn("block", block).repartition("block").groupBy("block")

    def build_requests(texts: pa.Table) -> pa.Table:
        return _Block(texts, width).requests(n_blocks)

    def build_ordered_sets(texts: pa.Table, responses: pa.Table) -> pa.Table:
        return _Block(texts, width).ordered_sets(responses, threshold)

    requests = blocks.applyInArrow(
        build_requests, "block bigint, bucket bigint, keys binary, counts binary"
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _aggregate_log_counts, "block bigint, bucket bigint, levels binary"
    )
    cogrouped = blocks.cogroup(responses.groupBy("block"))
    return materialize(
        cogrouped.applyInArrow(build_ordered_sets, _SHINGLE_SET_SCHEMA), "shingle-sets"
    )


class _Block:
    """One block's shingle sets, as pairs of a document index and an index into sorted ``shingles``."""

    def __init__(self, texts: pa.Table, width: int) -> None:
        texts = texts.sort_by("doc_id")
        self.number = texts["block"][0].as_py()
        self.doc_ids = texts["doc_id"]
        doc_idx, hashes = _shingle_hashes(to_utf8_bytes(texts["text"]), width)
        self.shingles, shingle_idx = np.unique(hashes, return_inverse=True)
        doc_idx, shingle_idx = unpack_pairs(distinct(pack_pairs(doc_idx, shingle_idx)))
        self.sizes = np.bincount(doc_idx, minlength=len(texts))
        self.signatures = _signatures(self.shingles[shingle_idx], self.sizes)
        is_first = np.zeros(len(texts), dtype=bool)
        is_first[np.unique(self.signatures, return_index=True)[1]] = True
        self.owner = doc_idx[is_first[doc_idx]]
        self.place = shingle_idx[is_first[doc_idx]]

    def requests(self, n_buckets: int) -> pa.Table:
        """Return one row per bucket, with its shingle keys and their counts in this block.

        The high 32 bits of a hash select the bucket, and the low 32 bits are the key. Colliding
        keys are counted together, which can only overestimate a frequency, and does so
        consistently across blocks.
        """
        buckets = (self.shingles >> 32) * np.uint64(n_buckets) >> 32
        keys = self.shingles.astype(np.uint32)
        counts = np.minimum(np.bincount(self.place), 255).astype(np.uint8)
        offsets = run_offsets(buckets)
        return pa.table(
            {
                "block": np.full(len(offsets) - 1, self.number),
                "bucket": buckets[offsets[:-1]].view(np.int64),
                "keys": _split_to_binary(keys, offsets),
                "counts": _split_to_binary(counts, offsets),
            }
        )

    def ordered_sets(self, responses: pa.Table, threshold: Fraction) -> pa.Table:
        """Return the ``build_shingle_sets`` output rows for this block."""
        level = _concat_from_binary(responses.sort_by("bucket")["levels"], np.uint8)[
            self.place
        ]
        n_shared = np.bincount(self.owner[level > 0], minlength=len(self.sizes))
        meets_threshold = (
            n_shared * threshold.denominator >= self.sizes * threshold.numerator
        )
        keep_mask = (level > 0) & meets_threshold[self.owner]
        order = np.argsort(
            pack_pairs(self.owner[keep_mask], level[keep_mask]), kind="stable"
        )
        shared = self.shingles[self.place[keep_mask][order]].view(np.int64)
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_shingles": self.sizes,
                "signature": pa.array(self.signatures.tolist(), pa.binary()),
                "shared": list_array(
                    shared, counts_to_offsets(n_shared * meets_threshold)
                ),
            }
        )


def _shingle_hashes(texts: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's document index and hash. A text under ``width`` words is one shingle."""
    words = split_words(texts, WORD, fold_case=True)
    length = np.minimum(words.counts, width)
    counts = np.where(length > 0, words.counts - length + 1, 0)
    doc_idx = parent_indices(counts)
    starts = concat_ranges(words.bounds[:-1], counts)
    return doc_idx, PassageHashes(words).of(starts, starts + length[doc_idx])


def _signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 16-byte signature per set from two independent sums of its shingle hashes."""
    sums = np.zeros((len(sizes), 2), dtype=np.uint64)
    for half, values in enumerate((shingles, mix64(shingles))):
        sums[sizes > 0, half] = np.add.reduceat(
            values, counts_to_offsets(sizes)[:-1][sizes > 0]
        )
    return sums.view("V16")[:, 0]


def _aggregate_log_counts(requests: pa.Table) -> pa.Table:
    """Return the log-scaled total count of every key in each request. A total of 1 maps to 0."""
    keys, order = sort_with_order(_concat_from_binary(requests["keys"], np.uint32))
    key_offsets = run_offsets(keys)
    counts = _concat_from_binary(requests["counts"], np.uint8)[order]
    totals = np.add.reduceat(counts, key_offsets[:-1], dtype=np.int64)
    levels = np.empty(len(keys), dtype=np.uint8)
    levels[order] = np.repeat(
        _LEVELS_PER_DOUBLING * np.log2(totals), np.diff(key_offsets)
    )
    row_offsets = counts_to_offsets(
        [len(counts) for counts in to_utf8_bytes(requests["counts"])]
    )
    return requests.select(["block", "bucket"]).append_column(
        "levels", _split_to_binary(levels, row_offsets)
    )


def _split_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [values[a:b].tobytes() for a, b in pairwise(offsets.tolist())], pa.binary()
    )


def _concat_from_binary(buffers: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(to_utf8_bytes(buffers)), dtype)
