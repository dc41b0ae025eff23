"""Executor-side steps of the MinHash join: count collisions, then verify on the full sets.

A tile is a bounded group of rows with the same `tile` number. Target rows (`is_target`) are
compared with the remaining rows, the probes. If `is_inner` is set, probes are also compared with
each other.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickmark.llm.arrays import distinct, concat_ranges, union_sets

# Low bits kept per signature value (b-bit MinHash). Equal values always match and unequal ones
# rarely do, so truncation only adds a few candidates and lets a posting hold its whole signature.
_SKETCH_BITS = 4
_PAIRS_PER_BATCH = 1 << 16
_WORDS_PER_BATCH = 1 << 20


class Match(NamedTuple):
    """Minimum Jaccard similarity for a link, and minimum signature collisions for a candidate."""

    similarity: Fraction
    collisions: int


def sketch(signature: np.ndarray) -> np.ndarray:
    """Pack the low bits of a signature's values into 64-bit words, one bit plane at a time."""
    planes = (
        signature.astype(np.uint8) >> np.arange(_SKETCH_BITS, dtype=np.uint8)[:, None]
    )
    return np.packbits(planes & 1).view(np.int64)


def count_collisions(left: Column, right: Column) -> Column:
    """Count the signature positions at which two sketches match."""
    words_per_plane = (F.size(left) / _SKETCH_BITS).cast("int")

    def add_collisions(count: Column, word_index: Column) -> Column:
        indices = (
            word_index + plane * words_per_plane for plane in range(_SKETCH_BITS)
        )
        plane_diffs = (left[index].bitwiseXOR(right[index]) for index in indices)
        mismatch_bits = reduce(lambda acc, diff: acc.bitwiseOR(diff), plane_diffs)
        return count + F.bit_count(F.bitwise_not(mismatch_bits))

    return F.aggregate(
        F.sequence(F.lit(0), words_per_plane - 1), F.lit(0), add_collisions
    )


def wanted_blocks(match: Match, postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (set id, block) pairs where the block holds a candidate for the set."""
    blocks, block_indices = np.unique(postings["block"].to_numpy(), return_inverse=True)
    pair_keys = np.empty(0, np.int64)
    for left, right in _iter_candidate_pairs(match, postings):
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        pair_keys = distinct(
            np.concatenate([pair_keys, src * len(blocks) + block_indices[dst]])
        )
    return (
        postings["id"].to_numpy()[pair_keys // len(blocks)],
        blocks[pair_keys % len(blocks)],
    )


def confirmed_links(match: Match, tiles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Verify candidates on their full sets and return a spanning forest of the confirmed links."""
    _, starts = np.unique(tiles["tile"].to_numpy(), return_index=True)
    bounds = pairwise([*starts.tolist(), len(tiles)])
    roots = np.concatenate(
        [start + _cluster_tile(match, tiles[start:stop]) for start, stop in bounds]
    )
    ids = tiles["id"].to_numpy()
    is_non_root = ids != ids[roots]
    return ids[is_non_root], ids[roots][is_non_root]


def _iter_candidate_pairs(
    match: Match, rows: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row pairs that have enough collisions and differ in cluster (`clan`)."""
    words = rows["sketch"].combine_chunks().flatten().to_numpy()
    planes = words.view(np.uint64).reshape(len(rows), _SKETCH_BITS, -1).T.copy()
    cluster_ids = rows["clan"].to_numpy()
    for left, right in _merge_with_size_filter(match.similarity, rows):
        is_cross_cluster = cluster_ids[left] != cluster_ids[right]
        left = left[is_cross_cluster]
        right = right[is_cross_cluster]
        collisions = np.zeros(len(left), np.int32)
        for word in planes:
            mismatch_bits = np.bitwise_or.reduce(word[:, left] ^ word[:, right])
            collisions += np.bitwise_count(~mismatch_bits)
        is_candidate = collisions >= match.collisions
        yield left[is_candidate], right[is_candidate]


def _merge_with_size_filter(
    similarity: Fraction, rows: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort-merge each tile's probes and targets, pruning pairs whose set sizes rule out a match."""
    _, tile_indices = np.unique(rows["tile"].to_numpy(), return_inverse=True)
    stride = 1 << 32
    keys = (2 * tile_indices + rows["is_target"].to_numpy()) * stride + rows[
        "size"
    ].to_numpy()
    order = np.argsort(keys)
    keys = keys[order]
    probes = np.flatnonzero(~rows["is_target"].to_numpy()[order])
    sizes = keys[probes] % stride
    base_keys = keys[probes] - sizes
    min_sizes = -(-sizes * similarity.numerator // similarity.denominator)
    max_sizes = np.minimum(
        sizes * similarity.denominator // similarity.numerator, stride - 1
    )

    is_inner = rows["is_inner"].to_numpy()[order[probes]]
    self_join_stops = np.where(
        is_inner, keys.searchsorted(base_keys + max_sizes, "right"), probes + 1
    )
    starts = np.concatenate(
        [probes + 1, keys.searchsorted(base_keys + stride + min_sizes)]
    )
    stops = np.concatenate(
        [self_join_stops, keys.searchsorted(base_keys + stride + max_sizes, "right")]
    )
    probes = np.tile(order[probes], 2)
    counts = stops - starts
    batch_starts = np.flatnonzero(
        np.diff(np.cumsum(counts) // _PAIRS_PER_BATCH, prepend=-1)
    ).tolist()
    for batch in map(slice, batch_starts, [*batch_starts[1:], None]):
        yield np.repeat(probes[batch], counts[batch]), order[
            concat_ranges(starts[batch], counts[batch])
        ]


def _cluster_tile(match: Match, tile: pa.Table) -> np.ndarray:
    """Map each row of a tile to the lowest row index connected to it by confirmed links."""
    roots = np.arange(len(tile))
    sizes = tile["size"].to_numpy()
    bitsets = _build_bitsets(tile)
    batch_size = _WORDS_PER_BATCH // bitsets.shape[1] + 1
    for candidates in _iter_candidate_pairs(match, tile):
        for offset in range(0, len(candidates[0]), batch_size):
            left, right = (
                indices[offset : offset + batch_size] for indices in candidates
            )
            is_disjoint = roots[left] != roots[right]
            left = left[is_disjoint]
            right = right[is_disjoint]
            intersection = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
                axis=1, dtype=np.int64
            )
            union = sizes[left] + sizes[right] - intersection
            is_match = (
                intersection * match.similarity.denominator
                >= union * match.similarity.numerator
            )
            union_sets(roots, left[is_match], right[is_match])
    return roots


def _build_bitsets(tile: pa.Table) -> np.ndarray:
    """Encode each row's set as a bitset over the shingles that occur in at least two rows."""
    shingles = tile["shingles"].combine_chunks().flatten().to_numpy()
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[shingle_ids]
    row_indices = np.repeat(np.arange(len(tile)), tile["size"].to_numpy())[is_shared]
    bit_indices = np.cumsum(counts > 1, dtype=np.uint64)[shingle_ids[is_shared]]
    bitsets = np.zeros((len(tile), bit_indices.max(initial=0) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets, (row_indices, bit_indices // 64), np.uint64(1) << bit_indices % 64
    )
    return bitsets
