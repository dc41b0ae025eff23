"""A priority queue that spills to storage to bound a task's memory usage."""

import heapq
import pickle
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched, count

from pyarrow.fs import FileSystem

# At this limit, all runs are merged into one. Together, their read buffers hold about another
# `capacity` items.
_MAX_SPILL_RUNS = 32


class SpillingQueue:
    """Min-priority queue of tuples that spills sorted runs to `spill_dir` beyond `capacity`.

    The directory is accessed through Arrow filesystems, and only on spill. Each run has a unique
    file name, so attempts of the same task cannot collide, and is deleted once it has been read.
    """

    def __init__(self, capacity: int, spill_dir: str):
        self._capacity = capacity
        self._folder = spill_dir.replace("s3a://", "s3://", 1)
        self._items: list[tuple] = []
        self._heads: list[tuple[tuple, int, Iterator[tuple]]] = []
        self._serials = count()

    def push(self, item: tuple) -> None:
        """Add an item."""
        heapq.heappush(self._items, item)
        if len(self._items) <= self._capacity:
            return
        if len(self._heads) < _MAX_SPILL_RUNS:
            spilled, self._items = sorted(self._items), []
        else:
            spilled = iter(self.pop, None)
        self._advance(self._stored(spilled))

    def peek(self) -> tuple | None:
        """Return the smallest item, or None if the queue is empty."""
        if self._least_is_spilled():
            return self._heads[0][0]
        return self._items[0] if self._items else None

    def pop(self) -> tuple | None:
        """Remove and return the smallest item, or None if the queue is empty."""
        if not self._least_is_spilled():
            return heapq.heappop(self._items) if self._items else None
        item, _, run = heapq.heappop(self._heads)
        self._advance(run)
        return item

    def _least_is_spilled(self) -> bool:
        return bool(self._heads) and (
            not self._items or self._heads[0][0] < self._items[0]
        )

    def _advance(self, run: Iterator[tuple]) -> None:
        if (item := next(run, None)) is not None:
            heapq.heappush(self._heads, (item, next(self._serials), run))

    def _stored(self, items: Iterable[tuple]) -> Iterator[tuple]:
        filesystem, spill_dir = FileSystem.from_uri(self._folder)
        filesystem.create_dir(spill_dir)
        path = f"{spill_dir}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(path) as stream:
            for block in batched(items, self._capacity // _MAX_SPILL_RUNS + 1):
                pickle.dump(block, stream)
            pickle.dump((), stream)
        return _read_and_delete(filesystem, path)


def _read_and_delete(filesystem: FileSystem, path: str) -> Iterator[tuple]:
    with filesystem.open_input_stream(path) as stream:
        while block := pickle.load(stream):
            yield from block
    filesystem.delete_file(path)
