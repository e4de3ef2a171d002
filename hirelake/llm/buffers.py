"""Utilities for processing Arrow batches as flat NumPy arrays in bounded-size chunks."""

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# A chunk ends at whichever limit it reaches first. A text larger than CHUNK_BYTES gets its own chunk.
CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 1024

# Odd, and therefore invertible modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15

Batches = Iterable[pa.RecordBatch]


def make_task(func: Callable, **kwargs) -> Callable:
    """Bind `kwargs` to a function of a partition's batches or a group's table, and make it picklable for executors."""
    _register_pickle_by_value()
    return lambda data: func(data, **kwargs)


def make_cogroup_task(func: Callable, **kwargs) -> Callable:
    """Like `make_task`, but for a function that takes the two tables of a cogroup."""
    _register_pickle_by_value()
    return lambda left, right: func(left, right, **kwargs)


def iter_byte_chunks(
    batches: Batches, column: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of consecutive rows with the concatenated bytes and row offsets of their non-null `column`."""
    for batch in batches:
        data, offsets = flatten_bytes(batch[column])
        start = 0
        while start < len(batch):
            byte_limit_stop = (
                np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, "right") - 1
            )
            stop = int(np.clip(byte_limit_stop, start + 1, start + CHUNK_ROWS))
            yield batch[start:stop], data[offsets[start] : offsets[stop]], offsets[
                start : stop + 1
            ] - offsets[start]
            start = stop


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and per-list lengths of an array of non-null numeric lists."""
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy()


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `values` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def enumerate_items(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the lengths of flattened lists, return each item's parent list index and its position in that list."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class RangeHasher:
    """Computes the 64-bit polynomial hash of any range of a buffer in constant time."""

    def __init__(self, data: np.ndarray):
        terms = _powers(HASH_BASE, len(data))
        terms *= data + np.uint16(1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        self._shifts = _powers(pow(HASH_BASE, -1, 2**64), len(data))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return splitmix64_finalize(
            (self._sums[ends] - self._sums[starts]) * self._shifts[starts]
        )

    def sliding(self, width: int) -> np.ndarray:
        """Return the rolling hash of every full window of `width` bytes."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._shifts[: len(hashes)]
        return hashes


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


def _register_pickle_by_value() -> None:
    # Pickle by value so that the package does not need to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
