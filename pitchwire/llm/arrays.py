"""NumPy and Arrow helpers for the operators that work on batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batch = TypeVar("Batch")

# Text is processed in slices of this size, so that the arrays derived from it stay in the processor's cache.
SLICE_BYTES = 2**19


def iter_with_memory_release(batches: Iterable[Batch]) -> Iterator[Batch]:
    """A task's batches. Before each, and at the end, the memory that the worker has freed goes back to the machine.

    Python workers outlive their tasks, and their allocators would otherwise hold on to the peak of every stage.
    """
    for batch in batches:
        _release_unused_memory()
        yield batch
    _release_unused_memory()


def _release_unused_memory() -> None:
    # The system's pool is the C allocator, which also serves NumPy and the tokenizers.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def slice_by_weight(weights: np.ndarray, share: int) -> Iterator[slice]:
    """Cut items into non-empty runs that each weigh at most `share` plus one item."""
    cuts = [
        *find_run_starts(lengths_to_offsets(weights)[:-1] // share).tolist(),
        len(weights),
    ]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def slice_by_text_size(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts with about `size` bytes."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), size)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches with about `size` bytes in the column `text`."""
    return (
        batch[rows]
        for batch in iter_with_memory_release(batches)
        for rows in slice_by_text_size(batch["text"], size)
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and the offsets between them. Null is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The numbers in a column of lists, end to end."""
    return pc.list_flatten(column).to_numpy()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For lists of these lengths laid end to end, the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The places where a run of rows that are equal in all columns begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def sliding_uint_view(data: np.ndarray, width: int) -> np.ndarray:
    """A view of the `width` bytes from each position on, as one unsigned number."""
    return np.ndarray(
        (max(len(data) - width + 1, 0),),
        f"<u{width}",
        np.ascontiguousarray(data),
        strides=(1,),
    )


def as_byte_strings(matrix: np.ndarray) -> np.ndarray:
    """Each row of a byte matrix as one value that sorts and compares like its bytes."""
    return np.ascontiguousarray(matrix).view(f"S{matrix.shape[1]}")[:, 0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the shifts and multipliers of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_byte_windows(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the `width` bytes, eight at least, at each start."""
    numbers = sliding_uint_view(data, 8)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes = mix64(hashes + numbers[starts + offset])
    return hashes


def pack_by_key(
    keys: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """The distinct keys, and each column as one list per key, or one binary value if it is a byte matrix.

    Shuffling such rows costs a fraction of shuffling one row per element.
    """
    narrow = keys.astype(np.uint16)
    order = np.argsort(narrow if np.array_equal(narrow, keys) else keys, kind="stable")
    firsts = find_run_starts(keys[order])
    offsets = np.append(firsts, len(keys))

    def pack(values: np.ndarray) -> pa.Array:
        return (
            to_list_array(values, offsets)
            if values.ndim == 1
            else to_binary_array(values.ravel(), offsets * values.shape[1])
        )

    return keys[order[firsts]], {
        name: pack(values[order]) for name, values in columns.items()
    }
