"""Remove passages that occur earlier in the corpus, using super-k-mer partitioning.

A window's *minimiser* is the minimum hash of its word n-grams. Identical windows have the same
minimiser, so they land in the same bucket. Consecutive windows usually share a minimiser and are
shuffled as a single string, a *super-k-mer*. Each bucket's windows are then sorted and compared
byte for byte.

Skew from common passages is limited in three ways. Super-k-mers are deduplicated map-side, so only
the earliest copy's text is shuffled. Buckets that would still be too large are split by window
hash. Finally, each bucket deduplicates its super-k-mers incrementally on the reduce side.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    Batches,
    rows_to_batches,
    iter_groups,
    list_array,
    mix64,
    parent_indices,
    concat_ranges,
    run_offsets,
    sort_with_order,
)
from holdfast.llm.corpus import WORD, materialize_for_join, documents, total_text_bytes
from holdfast.llm.words import (
    PassageHashes,
    Words,
    slices_by_size,
    split_words,
    iter_text_chunks,
    to_utf8_bytes,
)

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MINIMISER_WORDS = 4
# Approximate number of super-k-mers that contain each word.
_REPLICATION = 3
# Split at most this many of the largest buckets. Any other holds under 1/N of all windows.
_MAX_SKEWED_BUCKETS = 2**20
# ``strings`` is compressed, with one line per super-k-mer. An empty line marks a known duplicate.
_PACKET_SCHEMA = (
    "bucket bigint, doc_ids array<bigint>, starts array<int>, windows array<int>, "
    "size bigint, strings binary"
)
# Merge intervals: with starts and ends sorted separately, a start after the previous end is a gap.
_UNION_OF_SPANS = (
    "filter(firsts, (first, n) -> n = 0 OR first > get(ends, n - 1)) AS first",
    "filter(ends, (end, n) -> coalesce(get(firsts, n + 1) > end, true)) AS end",
)


def find_repeated_spans(
    docs: DataFrame, window: int = 20, bucket_bytes: int = 6 * 2**20
) -> DataFrame:
    """Return ``spans`` (``first`` and ``end`` word offsets) for each document with duplicate text.

    A window is ``window`` consecutive words, split on ASCII whitespace and compared exactly. It is
    a duplicate if the same words start earlier, either in a document with a smaller id or in the
    same document. Spans cover the duplicates and are zero-based, end-exclusive, sorted and
    disjoint. ``bucket_bytes`` limits task memory without affecting the result.

    Text that is null or shorter than a window has no duplicates. See ``holdfast.llm`` for the
    handling of null or duplicate ids, extra columns and empty tables.
    """
    docs = documents(docs)
    sc = docs.sparkSession.sparkContext
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(
        _REPLICATION * total_text_bytes(docs) // bucket_bytes, 4 * n_partitions
    )
    scan = partial(_WindowScan, window=window, n_buckets=n_buckets)
    skewed_buckets = sc.broadcast(
        _find_skewed_buckets(docs, scan, window, bucket_bytes)
    )
    find_duplicates = partial(
        _find_bucket_repeats, window=window, fold_bytes=3 * bucket_bytes
    )
    spans = (
        docs.mapInArrow(
            partial(_emit_packets, scan=scan, divided=skewed_buckets), _PACKET_SCHEMA
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_duplicates, "doc_id bigint, first int, end int")
        .groupBy("doc_id")
        .agg(
            *(
                F.sort_array(F.collect_list(name)).alias(f"{name}s")
                for name in ("first", "end")
            )
        )
        .selectExpr("doc_id", *_UNION_OF_SPANS)
        .select("doc_id", F.arrays_zip("first", "end").alias("spans"))
    )
    return materialize_for_join(spans, "repeated-spans")


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's ``n_words``, ``n_removed`` and ``text`` with its spans removed.

    Whitespace following a removed word is also removed. All other characters are preserved.
    """
    joined = documents(docs).join(spans, "doc_id", "left")
    return joined.mapInArrow(
        lambda batches: map(_remove_chunk_spans, iter_text_chunks(batches)),
        "doc_id bigint, n_words bigint, n_removed bigint, text string",
    )


@dataclass(frozen=True)
class _SuperKmers:
    """Runs of ``windows`` consecutive windows, starting at word offset ``starts`` in a document."""

    doc_ids: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    strings: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> _SuperKmers:
        return _SuperKmers(*(column[rows] for column in vars(self).values()))

    @classmethod
    def joined(cls, parts: list[_SuperKmers]) -> _SuperKmers:
        """Concatenate ``parts`` and sort by document id and start offset."""
        columns = zip(*(vars(part).values() for part in parts), strict=True)
        combined = cls(*map(np.concatenate, columns))
        return combined[np.lexsort((combined.starts, combined.doc_ids))]

    def are_repeats(self) -> np.ndarray:
        """Return a mask of rows that are known duplicates or match an earlier row's string."""
        first_seen = {b"": -1}
        first_rows = [
            first_seen.setdefault(string, row)
            for row, string in enumerate(self.strings)
        ]
        return np.array(first_rows) != np.arange(len(first_rows))


class _WindowScan:
    """The sliding windows in a chunk of documents, bucketed by minimiser."""

    def __init__(self, chunk: pa.RecordBatch, window: int, n_buckets: int) -> None:
        chunk = chunk.sort_by("doc_id")
        self.window = window
        self.n_buckets = n_buckets
        self.doc_ids = chunk["doc_id"].to_numpy()
        self.words = split_words(
            list(map(_normalise_whitespace, to_utf8_bytes(chunk["text"]))), WORD
        )
        self.hashes = PassageHashes(self.words)
        self.owner, self.first = _enumerate_windows(self.words, window)
        width = min(_MINIMISER_WORDS, window)
        ngram_starts = np.arange(max(len(self.words.starts) - width + 1, 0))
        minimisers = _sliding_minimum(
            self.hashes.of(ngram_starts, ngram_starts + width), window - width + 1
        )
        self.bucket = (mix64(minimisers[self.first]) % np.uint64(n_buckets)).view(
            np.int64
        )

    def loads(self) -> dict[int, int]:
        """Return the bytes per bucket, assuming every window is shuffled separately."""
        sizes = (
            self.words.ends[self.first + self.window - 1]
            - self.words.starts[self.first]
        )
        run_starts = run_offsets(self.bucket)[:-1]
        buckets, bucket_idx = np.unique(self.bucket[run_starts], return_inverse=True)
        totals = np.bincount(bucket_idx, np.add.reduceat(sizes, run_starts)).astype(
            np.int64
        )
        return dict(zip(buckets.tolist(), totals.tolist(), strict=True))

    def divide(self, buckets: np.ndarray, split_counts: np.ndarray) -> None:
        """Split ``buckets`` (sorted ascending) into ``split_counts`` sub-buckets by window hash."""
        skewed_idx = np.flatnonzero(np.isin(self.bucket, buckets))
        window_hashes = self.hashes.of(
            self.first[skewed_idx], self.first[skewed_idx] + self.window
        ).view(np.int64)
        salt = (
            window_hashes
            % split_counts[np.searchsorted(buckets, self.bucket[skewed_idx])]
        )
        self.bucket[skewed_idx] += salt * self.n_buckets

    def packets(self) -> pa.RecordBatch:
        """Pack the super-k-mers into one row per bucket."""
        bounds = run_offsets(self.owner, self.bucket)
        run_starts = bounds[:-1]
        window_counts = np.diff(bounds)
        doc_idx = self.owner[run_starts]
        first = self.first[run_starts]
        bucket = self.bucket[run_starts]
        strings = np.array(
            self.words.passages(first, first + window_counts + self.window - 1), object
        )
        kmers = _SuperKmers(
            self.doc_ids[doc_idx],
            first - self.words.bounds[doc_idx],
            window_counts,
            strings,
        )
        # Known duplicates need no text comparison, so any bucket can emit their spans.
        is_duplicate = kmers.are_repeats()
        strings[is_duplicate], bucket[is_duplicate] = b"", mix64(
            kmers.doc_ids[is_duplicate]
        ) % np.uint64(self.n_buckets)

        order = np.argsort(bucket, kind="stable")
        kmers, bounds = kmers[order], run_offsets(bucket[order])
        texts = [
            b"\n".join(kmers.strings[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        codec = pa.Codec("zstd")
        return pa.record_batch(
            {
                "bucket": bucket[order][bounds[:-1]],
                "doc_ids": list_array(kmers.doc_ids, bounds),
                "starts": list_array(kmers.starts.astype(np.int32), bounds),
                "windows": list_array(kmers.windows.astype(np.int32), bounds),
                "size": pa.array(map(len, texts), pa.int64()),
                "strings": pa.array(
                    (codec.compress(text, True) for text in texts), pa.binary()
                ),
            }
        )


Scanner = Callable[[pa.RecordBatch], _WindowScan]


def _find_skewed_buckets(
    docs: DataFrame, scan: Scanner, window: int, bucket_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the sorted ids and split counts of buckets several times the typical size.

    Shuffling windows separately repeats each word ``window`` times, so a typical bucket would
    need ``window / _REPLICATION`` splits.
    """
    schema = pa.schema([("bucket", pa.int64()), ("load", pa.int64())])

    def sum_bucket_sizes(batches: Batches) -> Batches:
        sizes: Counter[int] = Counter()
        for chunk in iter_text_chunks(batches):
            sizes.update(scan(chunk).loads())
        return rows_to_batches(sizes.items(), schema)

    bucket_sizes = docs.mapInArrow(sum_bucket_sizes, "bucket bigint, load bigint")
    skewed_buckets = (
        bucket_sizes.groupBy("bucket")
        .agg(F.ceil(F.sum("load") / bucket_bytes).alias("parts"))
        .where(F.col("parts") > max(window, _REPLICATION))
        .orderBy(F.desc("parts"), "bucket")
        .limit(_MAX_SKEWED_BUCKETS)
    )
    return tuple(
        column.to_numpy()
        for column in skewed_buckets.toArrow().sort_by("bucket").columns
    )


def _emit_packets(batches: Batches, scan: Scanner, divided: Broadcast) -> Batches:
    for windows in map(scan, iter_text_chunks(batches)):
        windows.divide(*divided.value)
        yield windows.packets()


def _find_bucket_repeats(batches: Batches, window: int, fold_bytes: int) -> Batches:
    """Yield each bucket's duplicate spans, deduplicating the buffer after every ``fold_bytes``."""
    for bucket in iter_groups(batches, "bucket"):
        buffer, pending_bytes = [], 0
        for kmers in _unpack_packets(bucket, fold_bytes):
            buffer.append(kmers)
            pending_bytes += sum(map(len, kmers.strings)) + len(kmers.strings)
            if pending_bytes > fold_bytes:
                buffer, pending_bytes = [
                    (yield from _deduplicate_kmers(buffer, window))
                ], 0
        yield _find_repeated_windows(
            (yield from _deduplicate_kmers(buffer, window)), window
        )


def _unpack_packets(bucket: Batches, target_bytes: int) -> Iterator[_SuperKmers]:
    """Decompress a bucket's packets into super-k-mers, about ``target_bytes`` at a time."""
    codec = pa.Codec("zstd")
    for batch in bucket:
        for row_slice in slices_by_size(batch["size"].to_numpy(), target_bytes):
            packets = batch[row_slice]
            texts = map(
                codec.decompress,
                to_utf8_bytes(packets["strings"]),
                packets["size"].to_pylist(),
            )
            numeric_columns = (
                packets[name].flatten().to_numpy()
                for name in ("doc_ids", "starts", "windows")
            )
            yield _SuperKmers(
                *numeric_columns, np.array(b"\n".join(texts).split(b"\n"), object)
            )


def _deduplicate_kmers(
    parts: list[_SuperKmers], window: int
) -> Generator[pa.RecordBatch, None, _SuperKmers]:
    """Yield the spans of fully duplicated super-k-mers and return the remaining super-k-mers."""
    kmers = _SuperKmers.joined(parts)
    is_duplicate = kmers.are_repeats()
    yield _build_span_batch(
        kmers.doc_ids[is_duplicate],
        kmers.starts[is_duplicate],
        kmers.windows[is_duplicate],
        window,
    )
    return kmers[~is_duplicate]


def _find_repeated_windows(kmers: _SuperKmers, window: int) -> pa.RecordBatch:
    """Return spans of windows identical to an earlier one. ``kmers`` must be in corpus order."""
    words = split_words(kmers.strings, WORD)
    kmer_idx, first = _enumerate_windows(words, window)
    # Sort by hash to filter out unique windows, then sort the remaining candidates by their bytes.
    hashes, order = sort_with_order(
        PassageHashes(words).of(first, first + window) >> 32
    )
    counts = np.diff(run_offsets(hashes))
    is_candidate = np.repeat(counts > 1, counts)
    hashes = hashes[is_candidate]
    order = order[is_candidate]
    texts = pa.array(
        words.passages(first[order], first[order] + window), pa.large_binary()
    )
    candidates = pa.record_batch(
        {"hash": hashes, "text": texts, "window": order}
    ).sort_by([("hash", "ascending"), ("text", "ascending"), ("window", "ascending")])
    is_duplicate = pc.equal(candidates["text"][1:], candidates["text"][:-1])
    duplicate_idx = np.sort(candidates["window"][1:].filter(is_duplicate).to_numpy())

    kmer_idx = kmer_idx[duplicate_idx]
    first = first[duplicate_idx]
    bounds = run_offsets(kmer_idx, first - np.arange(len(first)))
    kmer_idx = kmer_idx[bounds[:-1]]
    first = first[bounds[:-1]]
    starts = kmers.starts[kmer_idx] + first - words.bounds[kmer_idx]
    return _build_span_batch(kmers.doc_ids[kmer_idx], starts, np.diff(bounds), window)


def _build_span_batch(
    doc_ids: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, window: int
) -> pa.RecordBatch:
    first = starts.astype(np.int32)
    end = (starts + window_counts + window - 1).astype(np.int32)
    return pa.record_batch({"doc_id": doc_ids, "first": first, "end": end})


def _enumerate_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every window."""
    counts = np.maximum(words.counts - window + 1, 0)
    return parent_indices(counts), concat_ranges(words.bounds[:-1], counts)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of every ``width`` consecutive values by doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _normalise_whitespace(text: bytes) -> bytes:
    normalised = text.translate(_WHITESPACE_TO_SPACE)
    return b" ".join(normalised.split()) if b"  " in normalised else normalised


def _remove_chunk_spans(chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = to_utf8_bytes(chunk["text"])
    words = split_words(texts, WORD)
    spans = chunk["spans"].flatten()
    n_words = len(words.starts)
    offset = np.repeat(
        words.bounds[:-1], chunk["spans"].value_lengths().fill_null(0).to_numpy()
    )
    start_counts, end_counts = (
        np.bincount(offset + spans.field(name).to_numpy(), minlength=n_words + 1)
        for name in ("first", "end")
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    doc_idx = parent_indices(words.counts)

    # Each removed range extends to the start of the next word, or to the end of the text.
    text_ends = words.text_starts[1:] - 1
    retained_offsets = {
        doc: [words.text_starts[doc]] for doc in np.unique(doc_idx[is_removed]).tolist()
    }
    for first, end in pairwise(run_offsets(doc_idx, is_removed).tolist()):
        if is_removed[first]:
            doc = doc_idx[first]
            next_start = (
                words.starts[end] if end < words.bounds[doc + 1] else text_ends[doc]
            )
            retained_offsets[doc] += words.starts[first], next_start
    for doc, bounds in retained_offsets.items():
        byte_ranges = batched([*bounds, text_ends[doc]], 2)
        texts[doc] = b"".join(words.data[start:stop] for start, stop in byte_ranges)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_words": words.counts,
            "n_removed": np.bincount(doc_idx[is_removed], minlength=len(texts)),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )
