"""A prefix tree of ordered sets for batched Jaccard similarity search."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from fractions import Fraction

import numpy as np


@dataclass
class _Node:
    """A trie node with the tokens on its incoming ``edge`` and the ids of the sets that end here.

    ``smallest`` is the minimum set size in the subtree, and ``longest`` is its maximum path length.
    """

    edge: np.ndarray
    smallest: int
    longest: int
    children: dict[int, _Node] = field(default_factory=dict)
    members: list[int] = field(default_factory=list)


class SetTrie:
    """A trie that stores each set as a path of small integer token ids in ascending order.

    A path may omit tokens that appear in no probe, so each set's full size is passed separately.
    Non-branching chains of nodes are compressed into a single edge.
    """

    def __init__(self, paths: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._sizes = sizes
        self._tokens = _token_count(paths)
        self._root = _Node(np.zeros(0, np.int64), int(sizes.max(initial=0)), 0)
        for set_id, path in enumerate(paths):
            self._insert(set_id, path, int(sizes[set_id]))

    def _insert(self, set_id: int, path: np.ndarray, size: int) -> None:
        node, suffix = self._root, path
        while True:
            length = min(len(suffix), len(node.edge))
            prefix_length = int(
                np.append(node.edge[:length] != suffix[:length], True).argmax()
            )
            if prefix_length < len(node.edge):
                child = replace(node, edge=node.edge[prefix_length:])
                node.edge, node.members = node.edge[:prefix_length], []
                node.children = {int(child.edge[0]): child}
            node.smallest, node.longest = min(node.smallest, size), max(
                node.longest, len(path)
            )
            suffix = suffix[prefix_length:]
            if not len(suffix):
                node.members.append(set_id)
                return
            node = node.children.setdefault(
                int(suffix[0]), _Node(suffix, size, len(path))
            )

    def similar(
        self, paths: Sequence[np.ndarray], sizes: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of probes (rows) and stored sets (columns) meeting a Jaccard ``threshold``.

        The overlap along an edge is computed once for all sets below it. A subtree is pruned for a
        probe once too few tokens remain, in the probe or on the longest path, to allow a match.
        """
        vocab_size = max(self._tokens, _token_count(paths))
        lengths = np.array([len(path) for path in paths])
        probe_ids = np.repeat(np.arange(len(paths)), lengths)
        token_ids = np.concatenate(paths)
        has_token = np.zeros((vocab_size, len(paths)), bool)
        has_token[token_ids, probe_ids] = True
        keys = probe_ids * vocab_size + token_ids
        ends = np.cumsum(lengths)

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        matches = np.zeros((len(paths), len(self._sizes)), bool)
        stack = [(self._root, 0, np.arange(len(paths)), np.zeros(len(paths), np.int64))]
        while stack:
            node, depth, active, overlap = stack.pop()
            if len(node.edge):
                depth += len(node.edge)
                overlap = overlap + has_token[node.edge].take(active, axis=1).sum(
                    axis=0
                )
                remaining = ends[active] - keys.searchsorted(
                    active * vocab_size + node.edge[-1], "right"
                )
                max_overlap = overlap + np.minimum(remaining, node.longest - depth)
                can_match = meets_threshold(max_overlap, sizes[active] + node.smallest)
                active, overlap = active[can_match], overlap[can_match]
            if len(active):
                for set_id in node.members:
                    matches[active, set_id] = meets_threshold(
                        overlap, sizes[active] + self._sizes[set_id]
                    )
                stack += [
                    (child, depth, active, overlap) for child in node.children.values()
                ]
        return matches


def _token_count(paths: Sequence[np.ndarray]) -> int:
    return 1 + max((int(path[-1]) for path in paths if len(path)), default=0)
