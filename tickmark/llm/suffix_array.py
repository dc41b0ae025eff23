"""Find the maximal repeats in a bucket of fragments using an enhanced suffix array.

The bottom-up traversal follows Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays" (2004).
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple


class Fragment(NamedTuple):
    """A span of text and the byte offset (`lead`) of the anchor shared by its bucket."""

    data: bytes
    lead: int


class Repeat(NamedTuple):
    """A string that cannot be extended without losing one of its (fragment, offset) occurrences."""

    text: bytes
    places: list[tuple[int, int]]


def maximal_repeats(
    fragments: Sequence[Fragment], min_length: int, step: int = 1
) -> Iterator[Repeat]:
    """Yield the maximal repeats of at least `min_length` bytes.

    `min_length` must be large enough that every repeat covers the anchor. Texts consist of
    `step`-byte symbols, which are never split.
    """
    suffix_array = _build_suffix_array(fragments, min_length, step)
    suffixes = [suffix for suffix, _ in suffix_array]
    positions = [position for _, position in suffix_array]
    lcp = list(map(partial(common_prefix, step), suffixes, suffixes[1:]))
    preceding = [
        fragments[index].data[offset - step : offset] if offset else None
        for index, offset in positions
    ]
    for length, start, stop in _left_diverse_intervals(lcp, preceding, min_length):
        yield Repeat(suffixes[start][:length], positions[start:stop])


def defining_repeats(
    fragments: Sequence[Fragment], min_length: int, step: int
) -> list[Repeat]:
    """Return the maximal repeats that contain a `min_length`-byte window occurring only in them.

    This limits the output to at most one repeat per repeated window, whereas a large group of
    near-duplicates can have a maximal repeat for every pair of edits.
    """

    def iter_windows(text: bytes) -> Iterator[bytes]:
        return (
            text[i : i + min_length] for i in range(0, len(text) - min_length + 1, step)
        )

    repeats = list(maximal_repeats(fragments, min_length, step))
    if len(repeats) < 2:
        return repeats
    window_counts = Counter(
        window for data, _ in fragments for window in iter_windows(data)
    )
    return [
        repeat
        for repeat in repeats
        if len(repeat.places) in map(window_counts.get, iter_windows(repeat.text))
    ]


def _build_suffix_array(
    fragments: Sequence[Fragment], min_length: int, step: int
) -> list[tuple[bytes, tuple[int, int]]]:
    """Sort the suffixes at which a maximal repeat could start.

    Reading left from the anchor, two fragments match up to a branch point. A repeat that starts
    anywhere else can be extended to the left, so the other suffixes need not be sorted.
    """
    left_contexts = sorted(
        data[:anchor_offset][::-1] for data, anchor_offset in fragments
    )
    branch_depths = set(
        map(partial(common_prefix, step), left_contexts, left_contexts[1:])
    )
    return sorted(
        (data[anchor_offset - depth :], (index, anchor_offset - depth))
        for index, (data, anchor_offset) in enumerate(fragments)
        for depth in branch_depths
        if 0 <= anchor_offset - depth <= len(data) - min_length
    )


def _left_diverse_intervals(
    lcp: Sequence[int], preceding: Sequence[bytes | None], min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree in post-order using a stack.

    `lcp[i]` is the length of the longest common prefix of suffixes i and i + 1, and `preceding[i]`
    is the symbol before suffix i. Every interval is right-maximal. It is yielded as
    (length, start, stop) if the symbols preceding its suffixes are not all equal.
    """
    open_intervals = [(min_length - 1, 0)]
    last_change = 0
    for stop, length in enumerate([*lcp, 0], start=1):
        start = stop - 1
        length = max(length, min_length - 1)
        while open_intervals[-1][0] > length:
            closed_length, start = open_intervals.pop()
            if last_change > start:
                yield closed_length, start, stop
        if length > open_intervals[-1][0]:
            open_intervals.append((length, start))
        if stop < len(preceding) and (
            preceding[stop] is None or preceding[stop] != preceding[stop - 1]
        ):
            last_change = stop


def common_prefix(step: int, one: bytes, other: bytes) -> int:
    """Return the byte length of the longest common prefix, rounded down to whole symbols."""
    size = min(len(one), len(other))
    diff_bits = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return (size - (diff_bits.bit_length() + 7) // 8) // step * step
