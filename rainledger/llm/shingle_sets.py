"""Hashed word shingle sets for documents, and the global shingle ordering shared by all tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rainledger.llm.arrays import (
    GOLDEN_GAMMA,
    distinct,
    find_words,
    flatten,
    is_space,
    mix64,
    iter_chunk_slices,
    ranges,
)


@dataclass(frozen=True)
class CommonShingles:
    """Sorted table of the most frequent shingles, with each one's count and leader (first set).

    The global ordering is by count, then hash; unlisted shingles have a count of 0. Any ordering
    yields the same matches, but this one stops boilerplate from generating candidate pairs.
    """

    shingles: np.ndarray
    counts: np.ndarray
    leaders: np.ndarray

    def look_up(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the count and leader of each shingle, or 0 for both if it is not in the table."""
        counts, leaders = np.zeros((2, len(shingles)), np.int64)
        matched, positions = locate(shingles, self.shingles)
        counts[matched], leaders[matched] = (
            self.counts[positions],
            self.leaders[positions],
        )
        return counts, leaders


def locate(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the values found in a sorted table, and their positions in it."""
    positions = np.searchsorted(table, values)
    matched = np.flatnonzero(positions < len(table))
    matched = matched[table[positions[matched]] == values[matched]]
    return matched, positions[matched]


def find_frequent_values(values: np.ndarray, min_count: int) -> np.ndarray:
    """Return the sorted values that occur at least ``min_count`` times (must be 2 or more)."""
    values = np.sort(values)
    shifted = values[min_count - 1 :]
    return distinct(shifted[shifted == values[: len(shifted)]])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words has one shingle, and a text with no words has none.
    """
    for chunk_slice in iter_chunk_slices(texts):
        data, bounds = flatten(pc.ascii_lower(texts[chunk_slice]))
        words = find_words(data, bounds, is_space(data))
        word_counts = np.diff(words.bounds)
        # Zero-pad each text so that a short one still forms a full shingle.
        offsets = words.bounds[:-1] + np.arange(len(word_counts)) * width
        padded = np.zeros(len(words.hashes) + len(word_counts) * width, np.uint64)
        padded[ranges(offsets, word_counts)] = words.hashes
        hashes = padded
        for shift in range(1, width):
            hashes = hashes[:-1] * GOLDEN_GAMMA + padded[shift:]
        hashes = mix64(hashes).view(np.int64)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        for offset, count in zip(
            offsets.tolist(), shingle_counts.tolist(), strict=True
        ):
            yield distinct(hashes[offset : offset + count])
