"""NumPy helpers for ragged arrays: many short sequences stored as one flat array plus offsets."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int = 0
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if it is missing. ``keys`` must be sorted ascending."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    positions = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], default)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that every output bit depends on all input bits."""
    for _ in range(2):
        hashes = (hashes ^ (hashes >> np.uint64(32))) * _ODD_MULTIPLIER
    return hashes ^ (hashes >> np.uint64(32))


@dataclass(frozen=True)
class HashSequences:
    """A ragged array holding one sequence of 64-bit hashes per text."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Map each position in ``values`` to the index of the sequence that contains it."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def shingles(self, width: int) -> "HashSequences":
        """Hash each window of ``width`` values. A shorter sequence yields one hash, and an empty one yields none."""
        lengths = self.lengths
        padded = np.insert(self.values, np.repeat(self.offsets[1:], width - 1), 0)
        window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
        for shift in range(width):
            window_hashes *= _ODD_MULTIPLIER
            window_hashes += padded[shift : shift + len(window_hashes)]
        counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
        starts = self.offsets[:-1] + np.arange(len(self)) * (width - 1)
        return HashSequences(
            mix_hashes(window_hashes[concat_ranges(starts, counts)]),
            lengths_to_offsets(counts),
        )
