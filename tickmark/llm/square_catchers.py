"""Online detection of periodic runs in a stream of words.

Whenever a block of 2**k words is completed, a catcher is registered at its end. For twice the
block's length, it checks for squares (two adjacent, equal word sequences) centered on that
position. A run of three or more periods has squares centered on more consecutive positions than
its period, so it always crosses a catcher that stays active long enough. Based on Kosolobov,
"Online detection of repetitions with backtracking" (2015).

About two catchers of each size are active at a time, and each comparison takes constant time, so n
words take O(n log n) steps in the worst case. Typical prose takes one dictionary lookup per word.
"""

from collections.abc import Hashable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

# Sequences of up to this many words are compared directly, longer ones by polynomial hash.
_DIRECT_COMPARE_WORDS = 32
_HASH_MODULUS = 2**127 - 1
_HASH_BASE = 0x6A09E667F3BCC908B2FB1366EA957D3E


class PeriodicRun(NamedTuple):
    """A span of words with smallest period `period` that cannot be extended in either direction."""

    start: int
    period: int
    length: int


def detect_runs(
    stream: Iterable[Hashable], min_length: int, min_periods: int
) -> Iterator[PeriodicRun]:
    """Yield each run of at least `min_length` words and `min_periods` (>= 3) periods as it ends."""
    min_block_size = 1 << ((min_length // 3 + 1).bit_length() - 1)
    buffer = _WordBuffer()
    words = buffer.words
    catchers = {}
    active_runs = []
    for stop, word in enumerate(chain(stream, [object()]), start=1):
        words.append(word)
        if active_runs:
            for start, period in [
                run for run in active_runs if words[-1 - run[1]] != word
            ]:
                active_runs.remove((start, period))
                if (length := stop - 1 - start) >= max(
                    min_length, min_periods * period
                ):
                    yield PeriodicRun(start, period, length)
        # Both halves of a square end in the same word, so only that word can trigger a catcher.
        if word in catchers:
            catchers[word] = [
                end
                for end in catchers[word]
                if stop - end < 2 * _aligned_block_size(end)
            ]
            for end in catchers[word]:
                period = stop - end
                if not _is_covered_by_active_run(
                    active_runs, end - period, period
                ) and buffer.ends_in_square(period):
                    active_runs.append((buffer.periodic_from(period), period))
        if stop % min_block_size == 0:
            catchers.setdefault(word, []).append(stop)


def _aligned_block_size(end: int) -> int:
    """Return the size of the largest aligned power-of-two block that ends at `end`."""
    return end & -end


def _is_covered_by_active_run(
    active_runs: list[tuple[int, int]], square_start: int, square_period: int
) -> bool:
    """Return whether a square is part of an active run, whose period then divides the square's."""
    for start, period in active_runs:
        if start <= square_start and period <= square_period:
            return True
    return False


class _WordBuffer:
    """The words read so far, with prefix hashes computed lazily to verify long squares."""

    def __init__(self):
        self.words = []
        self._numbers = {}
        self._prints = [0]

    def ends_in_square(self, period: int) -> bool:
        words, stop = self.words, len(self.words)
        middle = stop - period
        start = stop - 2 * period
        compare_length = min(period, _DIRECT_COMPARE_WORDS)
        if start < 0 or words[start] != words[middle]:
            return False
        if words[middle - compare_length : middle] != words[stop - compare_length :]:
            return False
        return compare_length == period or self._print(start, middle) == self._print(
            middle, stop
        )

    def periodic_from(self, period: int) -> int:
        """Extend the trailing square to the left while its period holds, and return its start."""
        words = self.words
        start = len(self.words) - 2 * period
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        return start

    def _print(self, start: int, stop: int) -> int:
        prefix_hashes = self._prints
        word_ids = self._numbers
        for word in self.words[len(prefix_hashes) - 1 : stop]:
            prefix_hashes.append(
                (
                    prefix_hashes[-1] * _HASH_BASE
                    + word_ids.setdefault(word, len(word_ids))
                )
                % _HASH_MODULUS
            )
        return (
            prefix_hashes[stop]
            - prefix_hashes[start] * pow(_HASH_BASE, stop - start, _HASH_MODULUS)
        ) % _HASH_MODULUS
