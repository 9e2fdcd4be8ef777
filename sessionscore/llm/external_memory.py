"""Arrays and a priority queue that spill to disk when they exceed their memory budget."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from tempfile import SpooledTemporaryFile, TemporaryFile
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class Workspace:
    """Allocator that memory-maps arrays larger than ``array_bytes`` in ``folder``, if it is set.

    The backing files are anonymous, so they are deleted when the array is freed or the process
    exits. ``block`` is the number of entries to process at a time.
    """

    folder: str | None = None
    array_bytes: int = 8 * 2**20
    block: int = 2**16

    def empty(self, length: int, dtype: type) -> np.ndarray:
        if self.folder is None or length * np.dtype(dtype).itemsize <= self.array_bytes:
            return np.empty(length, dtype)
        with TemporaryFile(dir=self.folder) as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def concatenate(self, chunks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate a stream of byte arrays into a single array."""
        with SpooledTemporaryFile(
            self.array_bytes if self.folder else 0, dir=self.folder
        ) as file:
            for chunk in chunks:
                file.write(chunk)
            result = self.empty(file.tell(), np.uint8)
            file.seek(0)
            file.readinto(result)
        return result

    def blocks(self, length: int) -> list[slice]:
        starts = range(0, length, self.block)
        return [slice(start, min(start + self.block, length)) for start in starts]


class Suffixes(NamedTuple):
    """Suffix tuples: sort key, position and common prefix length (LCP) with the previous tuple."""

    keys: np.ndarray
    positions: np.ndarray
    common: np.ndarray

    def take(self, indices: np.ndarray | slice) -> "Suffixes":
        return Suffixes(*(column[indices] for column in self))

    @staticmethod
    def concatenate(chunks: Iterable["Suffixes"]) -> "Suffixes":
        return Suffixes(*map(np.concatenate, zip(*chunks)))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of unsigned keys, packing 32-bit keys with their index for speed."""
    index_bits = len(keys).bit_length()
    if keys.itemsize != 4 or index_bits > 31:
        return np.argsort(keys, kind="stable")
    return np.sort(keys.astype(np.int64) << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )


class SuffixQueue:
    """A priority queue of sorted runs. Tuples are dequeued by ascending key, FIFO on ties."""

    def __init__(self, workspace: Workspace, capacity: int, key_dtype: type):
        dtypes = key_dtype, np.int64, np.int16
        self._store = Suffixes(*(workspace.empty(capacity, dtype) for dtype in dtypes))
        self._runs: list[slice] = []
        self._used = 0

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, run: Suffixes) -> None:
        """Add a run of tuples that is already sorted by key."""
        if len(run.keys):
            run_slice = slice(self._used, self._used + len(run.keys))
            for column, values in zip(self._store, run):
                column[run_slice] = values
            self._runs.append(run_slice)
            self._used = run_slice.stop

    def front(self, limit: int) -> list[slice]:
        """Return one slice per run, together covering at most ``limit`` tuples at the front."""
        heads = [self._store.keys[run][: limit + 1] for run in self._runs]
        if sum(map(len, heads)) <= limit:
            return list(self._runs)
        # Pick a pivot from an evenly spaced sample so that fewer than ``limit`` keys are below it.
        step = max(limit // (2 * len(heads)), 1)
        sample = np.sort(np.concatenate([keys[step - 1 :: step] for keys in heads]))
        pivot = sample[min(limit // (2 * step), len(sample) - 1)]
        n_below = np.array([keys.searchsorted(pivot) for keys in heads])
        n_equal = (
            np.array([keys.searchsorted(pivot, "right") for keys in heads]) - n_below
        )
        n_ties_taken = np.diff(
            np.minimum(np.cumsum(n_equal), limit - n_below.sum()), prepend=0
        )
        return [
            slice(run.start, run.start + n)
            for run, n in zip(self._runs, n_below + n_ties_taken)
        ]

    def read(self, front: list[slice]) -> Suffixes:
        suffixes = Suffixes.concatenate(map(self._store.take, _non_empty_runs(front)))
        return suffixes.take(stable_argsort(suffixes.keys))

    def remove(self, front: list[slice]) -> None:
        self._runs = list(
            _non_empty_runs(slice(a.stop, b.stop) for a, b in zip(front, self._runs))
        )


def _non_empty_runs(runs: Iterable[slice]) -> Iterator[slice]:
    return (run for run in runs if run.start < run.stop)
