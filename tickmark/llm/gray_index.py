"""A tree index over Gray-ordered fingerprints for Hamming-distance search.

Fingerprints that are adjacent in Gray order tend to share many bits. Each node stores the bits
common to all fingerprints in its subtree, excluding those stored by an ancestor. A search therefore
counts each differing bit once per subtree and prunes the subtree as soon as the distance exceeds
the threshold. Based on Tang et al., "Efficient processing of Hamming-distance-based
similarity-search queries over MapReduce" (2015).
"""

from typing import NamedTuple

import numpy as np

_FAN_OUT = 4


class _Level(NamedTuple):
    span: int
    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the index of each unsigned 64-bit code in the reflected Gray code sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


class GrayIndex:
    """A search tree over one or more runs of fingerprints, each sorted by Gray rank."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.levels: list[_Level] = []
        span = 1
        masks = ~np.zeros_like(fingerprints)
        patterns = fingerprints
        while len(patterns) > 1:
            group_starts = np.arange(0, len(patterns), _FAN_OUT)
            common_ones = np.bitwise_and.reduceat(patterns & masks, group_starts)
            common_bits = common_ones | np.bitwise_and.reduceat(
                ~patterns & masks, group_starts
            )
            parent_masks = np.repeat(common_bits, _FAN_OUT)[: len(masks)]
            self.levels.insert(0, _Level(span, masks & ~parent_masks, patterns))
            span = span * _FAN_OUT
            masks = common_bits
            patterns = common_ones

    def later_neighbours(
        self, queries: np.ndarray, stops: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query index `i` with all `j` within `max_distance` where `i < j < stops[i]`."""
        nodes = np.zeros_like(queries)
        distances = np.zeros_like(queries)
        for span, masks, patterns in self.levels:
            children = nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)
            after_query = (children + 1) * span > queries[:, None] + 1
            rows, branches = np.nonzero(
                after_query & (children * span < stops[queries, None])
            )
            queries = queries[rows]
            nodes = children[rows, branches]
            diff_bits = (self.fingerprints[queries] ^ patterns[nodes]) & masks[nodes]
            distances = distances[rows] + np.bitwise_count(diff_bits)
            in_range = distances <= max_distance
            queries = queries[in_range]
            nodes = nodes[in_range]
            distances = distances[in_range]
        return queries, nodes
