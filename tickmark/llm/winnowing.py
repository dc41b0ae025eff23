"""Winnowing fingerprints for word sequences, and extension of their matches into shared spans.

Winnowing selects the k-gram with the minimum hash in each sliding window of words. Two texts that
share a window therefore share a fingerprint at the same offset in that window (Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tickmark.llm.arrays import (
    HASH_MULTIPLIER,
    group_windows_by_anchor,
    concatenated,
    split_at_offsets,
    concat_ranges,
)

# Lowercases A-Z and maps every non-alphanumeric ASCII character to zero.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
).lower()
_PAIRS_PER_BLOCK = 1 << 18


class WordHashes(NamedTuple):
    """The 64-bit word hashes of a batch of texts, with the offsets that delimit each text."""

    hashes: np.ndarray
    bounds: np.ndarray


class Fingerprints(NamedTuple):
    """Selected k-gram hashes (`values`), text indices (`owners`) and word offsets (`places`)."""

    values: np.ndarray
    owners: np.ndarray
    places: np.ndarray

    def take(self, indexer: np.ndarray) -> "Fingerprints":
        """Select or reorder fingerprints by boolean mask or index array."""
        return Fingerprints(*(column[indexer] for column in self))


def tokenize_and_hash(texts: pa.Array) -> WordHashes:
    """Split texts into runs of alphanumeric or non-ASCII characters, lowercase A-Z and hash."""
    data, bounds = concatenated(texts)
    normalized = np.frombuffer(data.translate(_NORMALIZATION_TABLE), np.uint8)
    # Insert a zero separator so that words do not merge across text boundaries.
    normalized = np.insert(normalized, bounds, 0)
    in_word = normalized != 0
    word_edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    offsets = np.concatenate([[0], np.cumsum(word_edges[1::2] - word_edges[::2])])
    words = split_at_offsets(normalized[in_word], offsets).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
    )
    text_offsets = np.searchsorted(word_edges[::2], bounds + np.arange(len(bounds)))
    return WordHashes(hashes[words.indices.to_numpy()], text_offsets)


def winnow(words: WordHashes, window: int) -> Fingerprints:
    """Select the minimum k-gram hash in every run of `window` consecutive words of a text."""
    return _select_fingerprints(words, window)[0]


def winnow_with_windows(
    words: WordHashes, window: int
) -> tuple[Fingerprints, pa.ListArray]:
    """Return the `winnow` fingerprints and the hashes of the windows that selected each one."""
    fingerprints, starts, counts = _select_fingerprints(words, window)
    hashes = _hash_kgrams(words, window)[concat_ranges(starts, counts)].view(np.int64)
    return fingerprints, pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), hashes
    )


def _select_fingerprints(
    words: WordHashes, window: int
) -> tuple[Fingerprints, np.ndarray, np.ndarray]:
    k = _kgram_size(window)
    kgrams = _hash_kgrams(words, k)
    text_ids, starts, stops, positions = group_windows_by_anchor(
        kgrams, words.bounds, window, window - k + 1
    )
    return (
        Fingerprints(kgrams[positions], text_ids, positions),
        starts,
        stops - starts - window + 1,
    )


def _hash_kgrams(words: WordHashes, k: int) -> np.ndarray:
    kgrams = words.hashes
    for shift in range(1, k):
        kgrams = kgrams[:-1] * HASH_MULTIPLIER + words.hashes[shift:]
    return kgrams


def _kgram_size(window: int) -> int:
    return (window + 1) // 2


class ItemIndex:
    """Benchmark item fingerprints, indexed by window size (capped at each item's word count)."""

    def __init__(self, texts: pa.Array, window: int):
        self.words = tokenize_and_hash(texts)
        window_sizes = np.minimum(np.diff(self.words.bounds), window)
        self.fingerprints: dict[int, Fingerprints] = {}
        for size in np.unique(window_sizes[window_sizes > 0]).tolist():
            selected = winnow(self.words, size)
            selected = self._without_echoes(
                selected.take(window_sizes[selected.owners] == size), size
            )
            self.fingerprints[size] = selected.take(np.argsort(selected.values))

    def _without_echoes(self, fingerprints: Fingerprints, window: int) -> Fingerprints:
        """Deduplicate an item's fingerprints that have identical context, as in repetitive text."""
        hashes, bounds = self.words
        start = bounds[fingerprints.owners]
        stop = bounds[fingerprints.owners + 1]
        context_hashes = fingerprints.owners.astype(np.uint64)
        for shift in range(_kgram_size(window) - window, window):
            positions = fingerprints.places + shift
            word_hashes = hashes.take(positions, mode="clip") * (
                (start <= positions) & (positions < stop)
            )
            context_hashes = context_hashes * HASH_MULTIPLIER + word_hashes
        return fingerprints.take(np.unique(context_hashes, return_index=True)[1])

    def shared_spans(self, words: WordHashes) -> Iterator[np.ndarray]:
        """Yield batches of (text, item, start, stop) rows that cover every shared window."""
        for window, item_fingerprints in self.fingerprints.items():
            for text_hits, item_hits in _join_fingerprints(
                winnow(words, window), item_fingerprints
            ):
                k = _kgram_size(window)
                starts = text_hits.places - self._agreement(
                    words, text_hits, item_hits, -1, window - k
                )
                stops = text_hits.places + self._agreement(
                    words, text_hits, item_hits, +1, window
                )
                spans = np.column_stack(
                    [text_hits.owners, item_hits.owners, starts, stops]
                )
                yield spans[stops - starts >= window]

    def _agreement(
        self,
        words: WordHashes,
        text_hits: Fingerprints,
        item_hits: Fingerprints,
        direction: int,
        max_words: int,
    ) -> np.ndarray:
        """Count consecutive matching words from each hit in `direction`, up to `max_words`.

        The limit is the furthest that a window containing the hit's k-gram can extend.
        """
        bound_offset, word_offset = (1, 0) if direction > 0 else (0, -1)
        available_words = np.minimum(
            np.abs(words.bounds[text_hits.owners + bound_offset] - text_hits.places),
            np.abs(
                self.words.bounds[item_hits.owners + bound_offset] - item_hits.places
            ),
        )
        lengths = np.zeros_like(available_words)
        active = np.arange(len(available_words))
        for step in range(max_words):
            active = active[available_words[active] > step]
            shift = word_offset + direction * step
            text_hashes = words.hashes[text_hits.places[active] + shift]
            active = active[
                text_hashes == self.words.hashes[item_hits.places[active] + shift]
            ]
            lengths[active] += 1
        return lengths


def _join_fingerprints(
    left: Fingerprints, right: Fingerprints
) -> Iterator[tuple[Fingerprints, Fingerprints]]:
    """Inner join fingerprints on hash value, in bounded batches. `right` must be sorted."""
    starts = np.searchsorted(right.values, left.values)
    has_match = right.values.take(starts, mode="clip") == left.values
    left = left.take(has_match)
    starts = starts[has_match]
    stops = np.searchsorted(right.values, left.values, "right")
    pair_ends = np.cumsum(stops - starts)
    total_pairs = int(pair_ends[-1]) if len(pair_ends) else 0
    for batch_start in range(0, total_pairs, _PAIRS_PER_BLOCK):
        pair_idx = np.arange(
            batch_start, min(batch_start + _PAIRS_PER_BLOCK, total_pairs)
        )
        left_idx = np.searchsorted(pair_ends, pair_idx, "right")
        yield left.take(left_idx), right.take(
            stops[left_idx] - (pair_ends[left_idx] - pair_idx)
        )
