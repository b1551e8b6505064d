"""NumPy and Arrow helpers for vectorized operations on variable-length lists."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LOW_32_MASK = 2**32 - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_offsets(sorted_values)[:-1]]


def pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Pack pairs of uint32 values into uint64 values, preserving their sort order."""
    return high.astype(np.uint64) << 32 | low.astype(np.uint64)


def unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split packed pairs into their high and low 32-bit values."""
    return (pairs >> 32).view(np.int64), (pairs & _LOW_32_MASK).view(np.int64)


def sort_with_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stably sorted uint32 keys and their original indices. Much faster than argsort."""
    return unpack_pairs(np.sort(pack_pairs(keys, np.arange(len(keys)))))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of an Arrow list column and the length of each list."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy()


def batches_to_rows(batches: Batches) -> Iterator[tuple]:
    """Yield the rows of record batches as tuples. Numeric columns must not contain nulls."""
    for batch in batches:
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        yield from zip(*columns, strict=True)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 4096
) -> Batches:
    """Convert tuples to record batches of up to ``batch_size`` rows."""
    for chunk in batched(rows, batch_size):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), schema=schema)


def iter_groups(batches: Batches, key: str) -> Iterator[Batches]:
    """Stream the groups of a partition that is sorted by the integer column ``key``."""
    slices = (
        (batch[key][start].as_py(), batch[start:end])
        for batch in batches
        for start, end in pairwise(run_offsets(batch[key].to_numpy()).tolist())
    )
    for _, group in groupby(slices, itemgetter(0)):
        yield map(itemgetter(1), group)
