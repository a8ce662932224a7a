"""Utilities for ragged arrays (flat values plus offsets) and Arrow/NumPy conversion."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert list sizes to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``, or of one oversized entry."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so every output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Combine each hash with a small integer salt into one 64-bit key."""
    return hashes + salts.astype(np.uint64) * GOLDEN_GAMMA


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def gather_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Return a matrix with one row of ``width`` bytes per start offset."""
    if not len(starts):
        return np.empty((0, width), np.uint8)
    return np.lib.stride_tricks.sliding_window_view(data, width)[starts]


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert each row of a matrix to one Arrow binary value."""
    return Lists(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def flag_occurrences(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: first occurrences, and values that occur more than once."""
    codes = values.dictionary_encode().indices.to_numpy()
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return is_first, np.bincount(codes)[codes] > 1


class Lists(NamedTuple):
    """A ragged array in which list ``n`` is ``values[offsets[n]:offsets[n + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(cls, array: pa.Array, dtype=np.uint8) -> "Lists":
        """Create a zero-copy view of the contents of an Arrow string or binary array."""
        array = array.cast(pa.large_binary())
        itemsize = np.dtype(dtype).itemsize
        _, offsets_buffer, data_buffer = array.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[array.offset :][
            : len(array) + 1
        ]
        content = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(content.view(dtype), (offsets - offsets[0]) // itemsize)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return parent_indices(self.sizes)

    def owner_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the parent list index for each of the given positions in ``values``."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def sums(self) -> np.ndarray:
        """Return the sum of each list of integers."""
        return np.diff(sizes_to_offsets(self.values)[self.offsets])

    def take(self, indices: np.ndarray) -> "Lists":
        """Select the lists at the given indices."""
        sizes = self.offsets[indices + 1] - self.offsets[indices]
        return Lists(
            self.values[concat_ranges(self.offsets[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each list as one Arrow binary value."""
        byte_offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_struct_lists(
    row_indices: np.ndarray, rows: int, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Group structs into ``rows`` lists by ``row_indices``, which must be sorted ascending."""
    return Lists(
        to_struct_array(**fields), np.searchsorted(row_indices, np.arange(rows + 1))
    ).to_arrow()
