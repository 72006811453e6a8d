"""Task-local arrays and priority queues that spill to disk when they exceed their memory budget.

Spill files are anonymous, so nothing else can read them and they are removed when the task ends, even if it is killed.
"""

from collections import defaultdict, deque
from dataclasses import dataclass
from itertools import groupby, pairwise
from tempfile import SpooledTemporaryFile, TemporaryFile
from typing import BinaryIO

import numpy as np
from numpy.typing import DTypeLike

from playtally.llm.arrays import run_offsets


@dataclass(frozen=True)
class SpillConfig:
    """Memory budget per array or queue, and the mounted spill directory. If `folder` is None, memory is unlimited."""

    memory_bytes: int
    folder: str | None = None
    block: int = 2**15  # Number of elements to process at a time

    def blocks(self, size: int) -> list[slice]:
        return [
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        ]

    def overflows(self, size_in_bytes: int) -> bool:
        return self.folder is not None and size_in_bytes > self.memory_bytes

    def zeros(self, size: int, dtype: DTypeLike) -> np.ndarray:
        if not self.overflows(size * np.dtype(dtype).itemsize):
            return np.zeros(size, dtype)
        with TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=size))


class AppendOnlyArray:
    """A spillable array of unknown length that is written sequentially and then read once in full."""

    def __init__(self, spill_config: SpillConfig, dtype: DTypeLike):
        self._storage, self._dtype = spill_config, dtype
        self._file = SpooledTemporaryFile(
            spill_config.memory_bytes if spill_config.folder else 0,
            dir=spill_config.folder,
        )
        self.size = 0

    def append(self, values: np.ndarray) -> None:
        self._file.write(values.astype(self._dtype).tobytes())
        self.size += values.size

    def finish(self) -> np.ndarray:
        with self._file as file:
            if self._storage.overflows(file.tell()):
                return np.asarray(np.memmap(file, self._dtype, "r"))
            file.seek(0)
            return np.frombuffer(file.read(), self._dtype)


class BucketQueue:
    """A priority queue of 64-bit items with few distinct priorities (buckets), designed for bulk push and pop.

    Each bucket stores its items in order as a sequence of runs: in-memory arrays or byte ranges of the spill file.
    """

    def __init__(self, spill_config: SpillConfig):
        self._storage = spill_config
        self._runs: dict[int, deque[np.ndarray | range]] = defaultdict(deque)
        self._file: BinaryIO | None = None
        self._bytes_since_spill = 0

    def __contains__(self, bucket: int) -> bool:
        return bool(self._runs.get(bucket))

    def push(
        self, buckets: np.ndarray, items: np.ndarray, in_front: bool = False
    ) -> None:
        """Append items to their buckets, or prepend them if `in_front` is set. Items must be grouped by bucket."""
        for start, stop in pairwise(run_offsets(buckets).tolist()):
            runs = self._runs[int(buckets[start])]
            (runs.appendleft if in_front else runs.append)(items[start:stop])
        self._bytes_since_spill += items.nbytes
        if self._storage.overflows(self._bytes_since_spill):
            self._spill()

    def _spill(self) -> None:
        self._file = self._file or TemporaryFile(dir=self._storage.folder)
        end = self._file.seek(0, 2)
        for bucket, runs in self._runs.items():
            self._runs[bucket] = spilled = deque()
            for run_type, adjacent_runs in groupby(runs, type):
                if run_type is range:
                    spilled.extend(adjacent_runs)
                else:
                    start = end
                    end = end + self._file.write(
                        np.concatenate(list(adjacent_runs)).tobytes()
                    )
                    spilled.append(range(start, end))
        self._bytes_since_spill = 0

    def pop(self, bucket: int) -> np.ndarray:
        """Pop at least one block of items from the front of a bucket, or all of them if fewer remain."""
        runs = self._runs[bucket]
        popped_runs = [np.zeros(0, np.int64)]
        count = 0
        while runs and count < self._storage.block:
            run = runs.popleft()
            if isinstance(run, range):
                self._file.seek(run.start)
                run = np.frombuffer(self._file.read(len(run)), np.int64)
            popped_runs.append(run)
            count += len(run)
        return np.concatenate(popped_runs)

    def close(self) -> None:
        if self._file:
            self._file.close()
