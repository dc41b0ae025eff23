"""N-best path search over the subword segmentation lattices of a batch of words.

A forward Viterbi pass computes the best score of every prefix. Those scores are an exact heuristic
for a backward A* search, which therefore finds complete paths in score order (Nagata, "A
stochastic Japanese morphological analyzer using a forward-DP backward-A* N-best search
algorithm", 1994). Scores are integers so that ties are exact.

Edges are materialised for one chunk of characters at a time, and scores carry over between chunks.
Retained memory is about 23 bytes per character, regardless of word length.
"""

import heapq
from array import array
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd

NO_PIECE = -1
NO_RUNNER_UP = np.iinfo(np.int64).max

CHUNK_SIZE = 1 << 15

_CODE_POINT_BITS = 21
# Number of steps vectorised across all words before falling back to a scalar loop.
_VECTORISED_STEPS = 40


class Edge(NamedTuple):
    """A vocabulary piece covering the character range `[start, stop)`."""

    start: int
    stop: int
    id: int


type Detours = tuple[Edge, ...]


class Trie:
    """A trie of vocabulary pieces, with their ids and scores, supporting vectorised traversal."""

    def __init__(self, pieces: Mapping[str, tuple[int, int]], fallback_score: int):
        prefixes = sorted(
            {piece[:size] for piece in pieces for size in range(len(piece) + 1)}
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        transitions = [
            node_by_prefix[text[:-1]] << _CODE_POINT_BITS | ord(text[-1])
            for text in prefixes[1:]
        ]
        self._steps = pd.Index(transitions)
        self.pieces = {tuple(map(ord, piece)): entry for piece, entry in pieces.items()}
        self.fallback = NO_PIECE, fallback_score
        self.longest = max(map(len, pieces))
        self.ids, self.scores = np.array(
            [pieces.get(p, self.fallback) for p in prefixes]
        ).T.copy()

    def step(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Advance each node by one character. Node 0 is the root and also signals no match."""
        return self._steps.get_indexer(nodes << _CODE_POINT_BITS | characters) + 1


class Lattice:
    """The best incoming edge at each position of concatenated words, and the resulting best paths.

    Every character has a single-character edge, with id `NO_PIECE` if it is out of vocabulary. Ties
    are broken in favour of the shortest edge. Arrays are indexed by an edge's last character.
    """

    def __init__(
        self,
        characters: np.ndarray,
        bounds: np.ndarray,
        trie: Trie,
        chunk_size: int = CHUNK_SIZE,
    ):
        self.characters = characters
        self.bounds = bounds
        self._trie = trie
        size = len(characters)
        # Best score of each word prefix. The last slot represents the empty prefix.
        self._scores = np.full(size + 1, -NO_RUNNER_UP)
        self._scores[-1] = 0
        self._lengths = np.zeros(size, np.uint16)
        self._rivals = np.full(size, NO_RUNNER_UP)
        self.ids = np.zeros(size, np.int32)
        for begin in range(0, size, chunk_size):
            self._forward(begin, min(begin + chunk_size, size))
        self.on_path = self._backtrack()
        self.word_scores = self._scores[bounds[1:] - 1]

    def leads(self) -> np.ndarray:
        """Return the score margin between each word's best and second-best paths."""
        edge_ends = np.flatnonzero(self.on_path)
        return np.minimum.reduceat(
            self._rivals[edge_ends], edge_ends.searchsorted(self.bounds[:-1])
        )

    def next_best(
        self, start: int, stop: int, count: int
    ) -> Iterator[tuple[int, Detours]]:
        """Yield up to `count` next-best paths between two word boundaries, using backward A*.

        A hypothesis consists of its accumulated loss, which is the exact A* estimate, and its
        *detours*, the edges it takes instead of the best ones. Best edges have zero loss, so they
        are followed without being pushed onto the heap.
        """
        heap, margins = [], self._rivals.data
        loss, position, detours = 0, stop, ()
        for remaining in range(count, 0, -1):
            for edge_end in heapq.nsmallest(
                remaining, self._walk(start, position), margins.__getitem__
            ):
                for edge_loss, edge in self._other_edges(edge_end):
                    heapq.heappush(
                        heap, (loss + edge_loss, edge.start, (*detours, edge))
                    )
            if not heap:
                return
            loss, position, detours = heapq.heappop(heap)
            yield loss, detours

    def departures(
        self, detours: Detours
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (start, last character indices, ids) for each span that leaves the best path."""
        pending = {edge.stop: edge for edge in detours}
        lengths = self._lengths.data
        on_path = self.on_path.data
        best_ids = self.ids.data
        while pending:
            position = max(pending)
            edge_ends = array("q")
            ids = array("i")
            while not edge_ends or (position and not on_path[position - 1]):
                edge_ends.append(edge_end := position - 1)
                position, _, piece_id = pending.pop(
                    position,
                    (position - lengths[edge_end], position, best_ids[edge_end]),
                )
                ids.append(piece_id)
            yield position, np.array(edge_ends)[::-1], np.array(ids)[::-1]

    def _forward(self, begin: int, end: int) -> None:
        """Run the forward Viterbi pass over edges whose last character is in `[begin, end)`."""
        window_start = max(begin - self._trie.longest + 1, 0)
        best_scores = self._scores
        positions = np.arange(window_start, end)
        offsets = (
            positions - self.bounds[self.bounds.searchsorted(positions, "right") - 1]
        )
        matches = _find_edges(self.characters[window_start:end], offsets, self._trie)
        edge_ends, lengths, nodes = (
            column[matches[0] >= begin - window_start] for column in matches
        )
        end_offsets = offsets[edge_ends]
        edge_ends = edge_ends + window_start
        scores = self._trie.scores[nodes]
        prev_ends = np.where(lengths > end_offsets, -1, edge_ends - lengths)

        steps = np.minimum(end_offsets, _VECTORISED_STEPS).astype(np.uint8)
        order = np.argsort(steps, kind="stable")
        step_bounds = (
            steps[order]
            .searchsorted(range(min(steps.max() + 2, _VECTORISED_STEPS + 1)))
            .tolist()
        )
        for edges in (order[start:stop] for start, stop in pairwise(step_bounds)):
            np.maximum.at(
                best_scores,
                edge_ends[edges],
                best_scores[prev_ends[edges]] + scores[edges],
            )
        tail_edges = order[step_bounds[-1] :]
        best_view = best_scores.data
        tail_edges = tail_edges[np.argsort(edge_ends[tail_edges], kind="stable")]
        for edge_end, prev_end, score in zip(
            edge_ends[tail_edges].data,
            prev_ends[tail_edges].data,
            scores[tail_edges].data,
        ):
            if (path_score := best_view[prev_end] + score) > best_view[edge_end]:
                best_view[edge_end] = path_score

        losses = best_scores[edge_ends] - best_scores[prev_ends] - scores
        zero_loss_edges = np.flatnonzero(losses == 0)
        best_edges = np.full(end - begin, NO_RUNNER_UP)
        np.minimum.at(best_edges, edge_ends[zero_loss_edges] - begin, zero_loss_edges)
        self._lengths[begin:end], self.ids[begin:end] = (
            lengths[best_edges],
            self._trie.ids[nodes[best_edges]],
        )
        losses[best_edges] = NO_RUNNER_UP
        np.minimum.at(self._rivals, edge_ends, losses)

    def _backtrack(self) -> np.ndarray:
        on_path = np.zeros(len(self.characters), bool)
        starts = self.bounds[:-1]
        positions = self.bounds[1:]
        for _ in range(_VECTORISED_STEPS):
            on_path[positions - 1] = True
            positions = positions - self._lengths[positions - 1]
            starts, positions = (
                starts[positions > starts],
                positions[positions > starts],
            )
        for start, position in zip(starts.tolist(), positions.tolist()):
            on_path[np.fromiter(self._walk(start, position), np.int64)] = True
        return on_path

    def _walk(self, start: int, position: int) -> Iterator[int]:
        """Backtrack to the word boundary `start`, yielding each best edge's last character index."""
        lengths = self._lengths.data
        while position > start:
            yield position - 1
            position -= lengths[position - 1]

    def _other_edges(self, edge_end: int) -> Iterator[tuple[int, Edge]]:
        """Recompute the edges ending at a character and yield all but the best as (loss, edge)."""
        stop = edge_end + 1
        best_scores = self._scores.data
        trie = self._trie
        word_start = int(self.bounds[self.bounds.searchsorted(edge_end, "right") - 1])
        suffix = tuple(
            self.characters[max(word_start, stop - trie.longest) : stop].tolist()
        )
        for length in range(1, len(suffix) + 1):
            piece = trie.pieces.get(
                suffix[-length:], trie.fallback if length == 1 else None
            )
            if piece and length != self._lengths[edge_end]:
                prefix_score = (
                    best_scores[edge_end - length] if stop - length > word_start else 0
                )
                yield best_scores[edge_end] - prefix_score - piece[1], Edge(
                    stop - length, stop, piece[0]
                )


def _find_edges(
    characters: np.ndarray, offsets: np.ndarray, trie: Trie
) -> tuple[np.ndarray, ...]:
    """Return last character indices, lengths and nodes of all in-word pieces, shortest first."""
    edge_ends = np.arange(len(characters))
    nodes = trie.step(np.zeros_like(edge_ends), characters)
    has_next_char = np.append(offsets[1:] > 0, False)
    matches = [(edge_ends, np.ones_like(edge_ends), nodes)]
    while len(active := np.flatnonzero((nodes > 0) & has_next_char[edge_ends])):
        edge_ends = edge_ends[active] + 1
        nodes = trie.step(nodes[active], characters[edge_ends])
        matched = np.flatnonzero(trie.ids[nodes] != NO_PIECE)
        matches.append(
            (
                edge_ends[matched],
                np.full_like(matched, len(matches) + 1),
                nodes[matched],
            )
        )
    return tuple(map(np.concatenate, zip(*matches)))
