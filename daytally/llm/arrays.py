"""NumPy and Arrow array utilities shared by the operators' executor-side code."""

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def random_keys(count: int, seed: int) -> np.ndarray:
    """Generate `count` deterministic pseudorandom uint64 values from `seed`."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA
        + np.uint64(seed % 2**64)
    )


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run. Unsigned sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[bounds])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than `np.unique` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_bounds(sorted_values)[:-1]]


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per consecutive run of `values`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_bounds(lengths), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each run of `values` into a binary value, which Spark stores and transfers much faster than a list."""
    offsets = (lengths_to_bounds(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def binaries_to_values(
    binaries: pa.BinaryArray, dtype: DTypeLike = np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into flat values and run lengths. Inverse of `to_binary_array`."""
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = binaries.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(binaries) + 1, 4 * binaries.offset)
    return (
        np.frombuffer(data, dtype, (bounds[-1] - bounds[0]) // itemsize, bounds[0]),
        np.diff(bounds) // itemsize,
    )


def matrix_to_binaries(matrix: np.ndarray) -> pa.BinaryArray:
    """Pack each matrix row into one binary value."""
    return to_binary_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def binaries_to_matrix(binaries: pa.BinaryArray) -> np.ndarray:
    """Unpack a non-empty binary array into a uint64 matrix with one row per value."""
    return binaries_to_values(binaries)[0].reshape(len(binaries), -1)
