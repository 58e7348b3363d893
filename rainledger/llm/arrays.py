"""NumPy utilities for reading Arrow batches, tokenizing text and hashing words."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Chunks of this size keep the intermediate arrays within the CPU cache.
CHUNK_BYTES = 1 << 19

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word byte offsets and hashes. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    stops: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    _, bounds = flatten(texts)
    chunk_starts = np.flatnonzero(
        np.diff(bounds[:-1] // chunk_bytes, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def partial_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from ``columns``, filling the remaining schema fields with nulls."""
    num_rows = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(num_rows, field.type) for field in schema}
    return pa.RecordBatch.from_pydict(null_columns | columns, schema)


def ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of ``counts[i]`` values that begin at ``starts[i]``, ``step`` apart."""
    offsets = (np.cumsum(counts) - counts) * step
    return np.repeat(starts - offsets, counts) + np.arange(0, counts.sum() * step, step)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_starts(values)]


def eight_byte_keys(data: np.ndarray, dtype: str = "<u8", spare: int = 0) -> np.ndarray:
    """Read a zero-padded 8-byte integer at each byte offset, followed by ``spare`` zero keys."""
    padded = np.concatenate([data, np.zeros(spare + 8, np.uint8)])
    return np.ndarray(len(data) + spare, dtype, padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_sequences(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each non-empty slice of ``values``."""
    lengths = stops - starts
    indices = ranges(starts, lengths)
    return _sum_position_hashes(
        values[indices], np.repeat(stops, lengths) - indices, lengths
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_words(data: np.ndarray, bounds: np.ndarray, is_separator: np.ndarray) -> Words:
    """Split each text on separator bytes and return the word offsets and 64-bit hashes."""
    can_start = np.append(True, is_separator)
    can_end = np.append(is_separator, True)
    can_start[bounds] = can_end[bounds] = True
    starts = np.flatnonzero(can_start[:-1] & ~is_separator)
    stops = np.flatnonzero(can_end[1:] & ~is_separator) + 1

    block_counts = (stops - starts + 7) >> 3
    block_starts = ranges(starts, block_counts, 8)
    bytes_left = np.repeat(stops, block_counts) - block_starts
    blocks = (
        eight_byte_keys(data)[block_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    return Words(
        starts,
        stops,
        _sum_position_hashes(blocks, bytes_left, block_counts),
        np.searchsorted(starts, bounds),
    )


def _sum_position_hashes(
    values: np.ndarray, positions: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Hash each value with its position, then sum consecutive groups of sizes ``counts``."""
    hashes = mix64(values + positions.view(np.uint64) * GOLDEN_GAMMA)
    return np.diff(np.cumsum(hashes)[np.cumsum(counts) - 1], prepend=np.uint64(0))
