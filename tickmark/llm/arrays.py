"""NumPy and Arrow array utilities for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: long, stop: long>>"

# Fibonacci hashing: multiplying by 2**64 / golden ratio gives well-mixed high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_BLOCK = 1 << 15


def iter_batch_slices(values: pa.Array, batch_size: int) -> Iterator[slice]:
    """Slice a text or list array into batches of about `batch_size` bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    sizes = length_fn(values).fill_null(0).to_numpy()
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    batch_starts = np.flatnonzero(np.diff(offsets // batch_size, prepend=-1)).tolist()
    return map(slice, batch_starts, [*batch_starts[1:], len(values)])


def split_at_offsets(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the byte ranges between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenated(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def sliding_window_minimizers(
    values: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the minimizer (the value with the smallest hash, leftmost on ties) of each window.

    For each run of windows sharing a minimizer, returns the first window's index and the
    minimizer's position.
    """
    run_starts = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    previous = -1
    for offset in range(0, len(values) - width + 1, _WINDOWS_PER_BLOCK):
        hashes = (
            values[offset : offset + _WINDOWS_PER_BLOCK + width - 1] * HASH_MULTIPLIER
        )
        minima = (hashes & ~_LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
        covered_width = 1
        while covered_width < width:
            step = min(covered_width, width - covered_width)
            minima = np.minimum(minima[:-step], minima[step:])
            covered_width += step
        min_positions = (minima & _LOW_32_BITS_MASK).view(np.int64) + offset
        changes = np.flatnonzero(np.diff(min_positions, prepend=previous) != 0)
        run_starts.append(changes + offset)
        positions.append(min_positions[changes])
        previous = min_positions[-1]
    return np.concatenate(run_starts), np.concatenate(positions)


def group_windows_by_anchor(
    values: np.ndarray, offsets: np.ndarray, length: int, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows of concatenated texts that share an anchor.

    A window covers `length` positions in one text. Its anchor is the minimizer of the first
    `width`. Returns the text index, start, stop and anchor position of each run of windows.
    """
    run_starts, positions = sliding_window_minimizers(values, width)
    splits = np.sort(
        np.concatenate([run_starts, offsets, np.maximum(offsets - length + 1, 0)])
    )
    starts = splits[:-1]
    stops = splits[1:] + length - 1
    text_indices = np.searchsorted(offsets[:-1], starts, "right") - 1
    is_valid = (starts < splits[1:]) & (stops <= offsets[text_indices + 1])
    anchors = positions[np.searchsorted(run_starts, starts[is_valid], "right") - 1]
    return text_indices[is_valid], starts[is_valid], stops[is_valid], anchors


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def wrapping_powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """Raise `base` to non-negative exponents, returning int64 values that wrap on overflow."""
    return np.power(np.uint64(base), exponents.astype(np.uint64)).view(np.int64)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each index pair in place, using each set's smallest index as its root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    merged = []
    for start, stop in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = merged[-1][0], stop
    return merged


def outside[Text: (str, bytes, list)](
    text: Text, spans: list[tuple[int, int]]
) -> list[Text]:
    """Return the segments of a text before, between and after the given merged spans."""
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]
