"""Suffix sorting within a single bucket."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rainledger.llm.arrays import eight_byte_keys, ranges


def multikey_quicksort(
    data: np.ndarray, positions: np.ndarray, max_depth: int
) -> np.ndarray:
    """Argsort the suffixes of ``data`` at ``positions`` by their first ``max_depth`` bytes.

    Uses Bentley and Sedgewick's algorithm with eight-byte keys. Each partition is split around a
    pivot key into smaller, equal and larger suffixes, and only the equal ones advance to their
    next key. All partitions at the same recursion level are split in one vectorized step.
    """
    byte_keys = eight_byte_keys(data, ">u8", spare=max_depth)
    rng = np.random.default_rng(0)
    order = np.arange(len(positions))
    low, size, depth = np.array([[0], [len(positions)], [0]])
    while (unsorted := (size > 1) & (depth < max_depth)).any():
        low = low[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        slots = ranges(low, size)
        suffix_idx = order[slots]
        keys = byte_keys[positions[suffix_idx] + np.repeat(depth, size)].astype(
            np.uint64
        )
        pivots = np.repeat(keys[np.cumsum(size) - 1 - rng.integers(size)], size)
        split_ids = (
            np.repeat(3 * np.arange(len(low)), size)
            + (keys >= pivots)
            + (keys > pivots)
        )
        order[slots] = suffix_idx[np.argsort(split_ids, kind="stable")]

        split_sizes = np.bincount(split_ids, minlength=3 * len(low)).reshape(-1, 3)
        low = (low[:, None] + np.cumsum(split_sizes, axis=1) - split_sizes).ravel()
        depth = (depth[:, None] + [0, 8, 0]).ravel()
        size = split_sizes.ravel()
    return order


def common_prefix_lengths(
    data: np.ndarray, positions: np.ndarray, max_depth: int
) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one, capped at ``max_depth``."""
    padded = np.concatenate([data, np.zeros(max_depth + 1, np.uint8)])
    prefixes = sliding_window_view(padded, max_depth + 1)[positions]
    differs = np.ones(prefixes.shape, bool)
    np.not_equal(prefixes[1:, :-1], prefixes[:-1, :-1], out=differs[1:, :-1])
    return differs.argmax(axis=1)
