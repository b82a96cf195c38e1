"""Helpers for processing Arrow batches as flat NumPy arrays, in chunks that limit task memory usage."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``chunk_bytes`` bytes of ``text``, which must be non-null. Rows are never split."""
    for batch in batches:
        if batch.num_rows:
            byte_offsets = lengths_to_offsets(
                pc.binary_length(batch["text"]).to_numpy()
            )[:-1]
            boundaries = [
                0,
                *(np.flatnonzero(np.diff(byte_offsets // chunk_bytes)) + 1),
                batch.num_rows,
            ]
            for start, end in itertools.pairwise(boundaries):
                yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    target_size: int,
    size_fn: Callable[[pa.RecordBatch], int] = len,
) -> Iterator[pa.Table]:
    """Buffer whole batches into tables, flushing once their total ``size_fn`` (default: rows) reaches ``target_size``."""
    buffer, buffered_size = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_size += size_fn(batch)
        if buffered_size >= target_size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and its offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. This is the inverse of ``flatten_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and its offsets."""
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def build_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.Array:
    """Group ``values`` into ``num_lists`` lists by ``parent_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists)).astype(
            np.int32
        ),
        values,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return one ``[start, end)`` row for each maximal run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
