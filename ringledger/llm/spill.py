"""Arrays and priority queues that spill to disk when they exceed their share of a task's memory.

Spill files are anonymous temporary files in the executor's Spark local directories. Each is private to
the task attempt that wrote it and is deleted when that attempt ends, so task retries are safe.
"""

import os
import tempfile
from collections import defaultdict, deque
from typing import BinaryIO

import numpy as np


def spillable_array(size: int, dtype: np.dtype, memory_bytes: int) -> np.ndarray:
    """Allocate a zero-filled array, backed by a memory-mapped file if it exceeds `memory_bytes`."""
    if size * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(size, dtype)
    with _spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class SpillingQueue:
    """A priority queue of 64-bit tuples with small integer priorities that preserves insertion order per priority.

    Tuples are pushed and popped in batches. Once the buffers exceed `memory_bytes`, they are all appended to a
    spill file, so disk I/O consists of long sequential writes and reads.
    """

    def __init__(self, memory_bytes: int):
        self._memory_bytes = memory_bytes
        self._held_bytes = 0
        self._held: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._extents: dict[int, deque[range]] = defaultdict(deque)
        self._file: BinaryIO | None = None

    def __enter__(self) -> "SpillingQueue":
        return self

    def __exit__(self, *exc_info) -> None:
        if self._file:
            self._file.close()

    def push(self, priority: int, tuples: np.ndarray) -> None:
        """Add a batch of tuples with the given priority."""
        self._held[priority].append(tuples.copy())
        self._held_bytes += tuples.nbytes
        if self._held_bytes > self._memory_bytes:
            self._spill()

    def pop(self, priority: int, count: int, newest_first: bool = False) -> np.ndarray:
        """Remove and return about `count` tuples with the given priority, or all of them if fewer remain."""
        buffered = self._held[priority]
        extents = self._extents[priority]
        chunks = [np.empty(0, np.int64)]
        step = -1 if newest_first else 1
        while count > 0 and (buffered or extents):
            if buffered and (newest_first or not extents):
                tuples = buffered.pop() if newest_first else buffered.popleft()
                self._held_bytes -= tuples.nbytes
            else:
                extent = (extents.pop() if newest_first else extents.popleft())[::step]
                to_read = extent[:count][::step]
                remaining = extent[count:][::step]
                if remaining:
                    (extents.append if newest_first else extents.appendleft)(remaining)
                self._file.seek(to_read.start)
                tuples = np.frombuffer(self._file.read(8 * len(to_read)), np.int64)
            chunks.append(tuples[::step])
            count -= len(tuples)
        return np.concatenate(chunks)

    def _spill(self) -> None:
        self._file = self._file or _spill_file()
        for priority, chunks in self._held.items():
            if chunks:
                start = self._file.seek(0, os.SEEK_END)
                self._file.writelines(chunks)
                self._extents[priority].append(range(start, self._file.tell(), 8))
                chunks.clear()
        self._held_bytes = 0


def _spill_file() -> BinaryIO:
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return tempfile.TemporaryFile(dir=local_dirs[os.getpid() % len(local_dirs)] or None)
