"""Tokenize and hash a few megabytes of text without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.arrays import (
    Batches,
    counts_to_offsets,
    mix64,
    concat_ranges,
    run_offsets,
)

CHUNK_BYTES = 2 * 2**20

_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64)
# An odd base for polynomial hashes, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 2**64)


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts, with words indexed consecutively across the batch.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``text_starts[t]`` and
    contains the words in the range ``[bounds[t], bounds[t + 1])``.
    """

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix`` bytes."""
        lengths = self.ends - self.starts
        if prefix:
            lengths = np.minimum(lengths, prefix)
        hashes = mix64(self._eight_bytes(self.starts, lengths)) + lengths.view(
            np.uint64
        )
        long_idx = np.flatnonzero(lengths > 8)
        if len(long_idx):
            n_blocks = (lengths[long_idx] - 1) // 8
            word_idx = np.repeat(long_idx, n_blocks)
            offsets = 8 * concat_ranges(1, n_blocks)
            blocks = self._eight_bytes(
                self.starts[word_idx] + offsets, lengths[word_idx] - offsets
            )
            block_hashes = mix64(mix64(blocks) + offsets.view(np.uint64))
            hashes[long_idx] += np.add.reduceat(
                block_hashes, counts_to_offsets(n_blocks)[:-1]
            )
        return mix64(hashes)

    def passages(self, first: np.ndarray, end: np.ndarray) -> list[bytes]:
        """Return the bytes spanned by each word range ``[first, end)``."""
        data = self.data
        spans = zip(
            self.starts[first].tolist(), self.ends[end - 1].tolist(), strict=True
        )
        return [data[start:stop] for start, stop in spans]

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return sliding_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]


class PassageHashes:
    """Polynomial rolling hash that uses prefix sums to hash any word range in constant time."""

    def __init__(self, words: Words) -> None:
        hashes = words.hashes()
        powers = np.cumprod(np.full(len(hashes), _BASE, dtype=np.uint64))
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )
        self._inverses = np.cumprod(
            np.full(len(hashes), _INVERSE_BASE, dtype=np.uint64)
        )

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each word range ``[first, end)``."""
        return mix64((self._sums[end] - self._sums[first]) * self._inverses[first])


def split_words(texts: Sequence[bytes], pattern: str, fold_case: bool = False) -> Words:
    """Tokenize ``texts`` into words matching ``pattern``.

    The pattern must be a repeated character class that includes all non-ASCII characters.
    ``fold_case`` lowercases ASCII letters only.
    """
    word_byte_table = bytes(bool(re.match(pattern, chr(code))) for code in range(256))
    data = b" ".join([b"", *texts, b" " * 8])
    if fold_case:
        data = data.lower()
    word_mask = np.frombuffer(data.translate(word_byte_table), dtype=bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = counts_to_offsets([len(text) + 1 for text in texts]) + 1
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert an Arrow string column to UTF-8 bytes. The column must not contain nulls."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices, each with a total size of at most ``limit`` plus one item."""
    chunk_ids = counts_to_offsets(sizes)[:-1] // limit
    return [slice(*bounds) for bounds in pairwise(run_offsets(chunk_ids).tolist())]


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]
