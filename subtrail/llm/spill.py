"""Arrays and priority queues that spill to disk when they exceed a task's memory budget.

Like Spark's own spill files, the files live in the executor's local directories and are private to
one task attempt. They are anonymous, so they are removed when it ends, and a retry creates its own.
"""

import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple, Self

import numpy as np


class Workspace(NamedTuple):
    """A memory budget: each array or queue keeps at most ``memory_bytes`` in memory."""

    memory_bytes: int

    @property
    def chunk(self) -> int:
        """The number of elements to process at a time."""
        return max(2, self.memory_bytes // 256)

    def chunks(self, count: int) -> Iterator[slice]:
        return (
            slice(i, min(i + self.chunk, count)) for i in range(0, count, self.chunk)
        )

    def zeros(self, count: int, dtype: type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it exceeds the budget."""
        if count * np.dtype(dtype).itemsize <= self.memory_bytes:
            return np.zeros(count, dtype)
        with _create_spill_file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=count))


class GrowingArray:
    """A dynamic array that is allocated from a workspace and grows on append."""

    def __init__(self, space: Workspace, dtype: type):
        self._space = space
        self._store = np.zeros(0, dtype)
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self._store):
            resized = self._space.zeros(2 * end, self._store.dtype)
            resized[: self.size] = self.values
            self._store = resized
        self._store[self.size : end] = values
        self.size = end

    @property
    def values(self) -> np.ndarray:
        return self._store[: self.size]


class BucketQueue:
    """A disk-backed priority queue of 64-bit items, for a small range of integer priorities.

    Items with the same priority keep their insertion order and are popped in chunks from either
    end. Each segment of items is stored as an array while in memory, and as a ``range`` of item
    offsets into the spill file once spilled.
    """

    def __init__(self, space: Workspace):
        self._space = space
        self._buckets: dict[int, deque[np.ndarray | range]] = defaultdict(deque)
        self._bytes_held = 0
        self._file: BinaryIO | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._buckets.clear()
        if self._file:
            self._file.close()

    def push(self, priority: int, items: np.ndarray) -> None:
        self._buckets[priority].extend(
            items[chunk].copy() for chunk in self._space.chunks(len(items))
        )
        self._bytes_held += items.nbytes
        if self._bytes_held > self._space.memory_bytes:
            self._spill()

    def drain(
        self, priority: int, *, newest_first: bool = False
    ) -> Iterator[np.ndarray]:
        """Pop all items with the given priority, including any pushed during iteration."""
        bucket = self._buckets[priority]
        while bucket:
            batch, count = [], 0
            while bucket and count < self._space.chunk:
                items = self._load(bucket.pop() if newest_first else bucket.popleft())
                batch.append(items[::-1] if newest_first else items)
                count += len(items)
            yield np.concatenate(batch)

    def _load(self, segment: np.ndarray | range) -> np.ndarray:
        if isinstance(segment, range):
            self._file.seek(8 * segment.start)
            return np.frombuffer(self._file.read(8 * len(segment)), np.int64)
        self._bytes_held -= segment.nbytes
        return segment

    def _spill(self) -> None:
        self._file = self._file or _create_spill_file()
        for bucket in self._buckets.values():
            buffered = deque()
            while bucket and not isinstance(bucket[-1], range):
                buffered.appendleft(bucket.pop())
            if buffered:
                start = self._file.seek(0, os.SEEK_END) // 8
                spilled = range(
                    start, start + self._file.write(np.concatenate(buffered)) // 8
                )
                bucket.extend(
                    spilled[chunk] for chunk in self._space.chunks(len(spilled))
                )
        self._bytes_held = 0


def _create_spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)
