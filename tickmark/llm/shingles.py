"""Word hashing, word shingle sets and MinHash signatures."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tickmark.llm.arrays import HASH_MULTIPLIER, concatenated, distinct

_IS_WORD_BYTE = bytes(not bytes([value]).isspace() for value in range(256))
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_WORD_BYTES = 32
_SHINGLES_PER_BLOCK = 2048
_HALF_BITS = np.uint64(32)


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of the distinct shingles in each binary text.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    data, bounds = concatenated(texts)
    hashes, bounds = hash_words(data.lower(), bounds)
    for start, stop in pairwise(bounds.tolist()):
        width = min(shingle_words, max(stop - start, 1))
        shingles = hashes[start : stop - width + 1]
        for shift in range(1, width):
            shingles = (
                _mix_hashes(shingles) + hashes[start + shift : stop - width + 1 + shift]
            )
        yield distinct(shingles)


def find_word_boundaries(
    data: bytes, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and stop offsets in concatenated texts, splitting on ASCII whitespace."""
    in_word = np.frombuffer(b"\0%b\0" % data.translate(_IS_WORD_BYTE), bool)
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def hash_words(data: bytes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of concatenated texts and the word offsets that delimit each text.

    Hashing is vectorized, eight bytes at a time, for words up to `_MAX_VECTORIZED_WORD_BYTES`.
    """
    starts, stops = find_word_boundaries(data, bounds)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    lengths = stops - starts

    def update_hashes(
        state: np.ndarray, offsets: np.ndarray, remaining: np.ndarray
    ) -> np.ndarray:
        return _mix_hashes(
            _mix_hashes(
                state + (uint64_view[offsets] & _BYTE_MASKS[np.minimum(remaining, 8)])
            )
        )

    hashes = update_hashes(lengths.view(np.uint64) * HASH_MULTIPLIER, starts, lengths)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_WORD_BYTES, 8):
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + offset, lengths[pending] - offset
        )
        pending = pending[lengths[pending] > offset + 8]
    long_words = map(
        data.__getitem__, map(slice, starts[pending].data, stops[pending].data)
    )
    hashes[pending] = np.fromiter(map(xxh3_64_intdigest, long_words), np.uint64)
    return hashes ^ (hashes >> _HALF_BITS), starts.searchsorted(bounds)


def signature(shingles: np.ndarray, coordinates: int) -> np.ndarray:
    """Return the minimum shingle under each of `coordinates` fixed random permutations."""
    min_shingles = shingles[:0]
    for start in range(0, len(shingles), _SHINGLES_PER_BLOCK):
        # Keep the shingles sorted so that rank ties are broken the same way in every set.
        candidates = np.concatenate(
            [np.sort(min_shingles), shingles[start : start + _SHINGLES_PER_BLOCK]]
        )
        ranks = _permutation_multipliers(coordinates) * (
            _mix_hashes(candidates) >> _HALF_BITS
        ).astype(np.uint32)
        min_shingles = candidates[ranks.argmin(axis=1)]
    return min_shingles


@cache
def _permutation_multipliers(coordinates: int) -> np.ndarray:
    """Generate odd multipliers, each of which defines a permutation of the 32-bit integers."""
    multipliers = [
        xxh3_64_intdigest(b"", seed) >> 32 | 1 for seed in range(coordinates)
    ]
    return np.array(multipliers, np.uint32)[:, None]


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> _HALF_BITS)) * HASH_MULTIPLIER
