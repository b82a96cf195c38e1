"""Sample the suffixes to sort without missing any duplicate substring.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* (minimizer) is the position,
among its first ``stride`` bytes, whose 8-byte n-gram has the lowest hash (winnowing; Schleimer, Wilkerson and Aiken
2003). Equal windows have their anchors at the same offset, so the suffixes starting there have a *shared prefix* of
``length - stride + 1`` bytes, which is hashed as ``lead_hash``. Adjacent windows usually share an anchor, and each
such *run* of windows is sorted as a single suffix.

Text with a short period, such as padding, produces one run per period. Those runs are duplicates of each other, so
they are reported as a single *periodic* range and only the first is sorted.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from matchloom.llm.batches import (
    iter_chunks,
    flatten_binary,
    build_list_array,
    lengths_to_offsets,
    find_true_runs,
)

RUN_LIST_TYPE = "array<struct<start: int, windows: int, offset: int, lead_hash: long>>"
RANGE_LIST_TYPE = "array<struct<start: int, end: int>>"

# Sentinel anchor offset that marks a periodic range.
PERIODIC = -1

# Windows are processed in blocks that fit in the CPU cache. The low bits of each hash store its position in the block.
BLOCK_SIZE = 1 << 15
POSITION_MASK = np.uint64((1 << 20) - 1)

# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shared_prefix_length(length: int, stride: int) -> int:
    return length - stride + 1


def find_runs(
    length: int, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each ``text`` with its ``runs``, which cover all its distinct windows, and its ``periodic`` ranges.

    Each run has the ``start`` of its first window, its number of ``windows``, and the anchor's ``offset`` from
    ``start``.
    """
    for chunk in iter_chunks(batches):
        data, text_offsets = flatten_binary(chunk["text"])
        breakpoints = np.sort(np.concatenate([text_offsets, text_offsets - length + 1]))
        blocks = [
            _find_block_runs(data, i, breakpoints, length, stride)
            for i in range(0, len(data) - length + 1, BLOCK_SIZE)
        ]
        starts, window_counts, offsets, hashes = np.concatenate(
            [np.empty((4, 0), np.int64), *blocks], axis=1
        )
        row_ids = np.searchsorted(text_offsets, starts, side="right") - 1
        in_bounds = starts + length <= text_offsets[row_ids + 1]
        fields = [
            values.astype(np.int32)
            for values in (starts - text_offsets[row_ids], window_counts, offsets)
        ]
        runs = pa.StructArray.from_arrays(
            [*fields, hashes], ["start", "windows", "offset", "lead_hash"]
        )
        ranges = pa.StructArray.from_arrays(
            [fields[0], fields[0] + fields[1] + length - 1], ["start", "end"]
        )
        is_anchored = in_bounds & (offsets != PERIODIC)
        is_periodic = in_bounds & (offsets == PERIODIC)
        yield (
            chunk.drop_columns("text")
            .append_column(
                "runs",
                build_list_array(
                    runs.filter(is_anchored), row_ids[is_anchored], chunk.num_rows
                ),
            )
            .append_column(
                "periodic",
                build_list_array(
                    ranges.filter(is_periodic), row_ids[is_periodic], chunk.num_rows
                ),
            )
        )


def _find_block_runs(
    data: np.ndarray,
    block_start: int,
    breakpoints: np.ndarray,
    length: int,
    stride: int,
) -> np.ndarray:
    """Return the runs of the windows that start in one block. Each of the ``breakpoints`` starts a new run."""
    num_windows = min(BLOCK_SIZE, len(data) - length + 1 - block_start)
    ngrams = np.ndarray(num_windows + stride - 1, "<u8", data, block_start, (1,))
    minimizers = (ngrams * HASH_MULTIPLIER & ~POSITION_MASK) | np.arange(
        len(ngrams), dtype=np.uint64
    )
    for power in range(stride.bit_length() - 1):
        minimizers = np.minimum(minimizers[: -(1 << power)], minimizers[1 << power :])
    is_run_start = np.ones(num_windows, bool)
    is_run_start[1:] = minimizers[1:] != minimizers[:-1]
    is_run_start[
        breakpoints[
            slice(
                *np.searchsorted(breakpoints, [block_start, block_start + num_windows])
            )
        ]
        - block_start
    ] = True
    starts = np.flatnonzero(is_run_start)
    anchors = (minimizers[starts] & POSITION_MASK).view(np.int64)
    prefixes = (
        sliding_window_view(data, shared_prefix_length(length, stride) // 8 * 8)[
            block_start + anchors
        ].view("<u8")
        * HASH_MULTIPLIER
    )
    hashes = (prefixes ^ (prefixes >> 32)) @ np.cumprod(
        np.full(prefixes.shape[1], HASH_MULTIPLIER)
    )
    runs = np.stack(
        [
            block_start + starts,
            np.diff(starts, append=num_windows),
            anchors - starts,
            hashes.view(np.int64),
        ]
    )
    is_candidate = np.append(False, (runs[1:, 1:] == runs[1:, :-1]).all(axis=0))
    if not is_candidate.any():
        return runs
    return _collapse_repeated_runs(
        runs,
        _find_repeated_runs(
            data, runs, is_candidate & ~np.isin(runs[0], breakpoints), length
        ),
    )


def _find_repeated_runs(
    data: np.ndarray, runs: np.ndarray, is_candidate: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the candidate runs that are byte-identical to the previous run.

    ``is_candidate`` marks runs with the same window count, anchor offset and hash as the previous run.
    """
    starts, window_counts = runs[:2]
    is_repeat = np.zeros_like(is_candidate)
    for first, end in find_true_runs(is_candidate).tolist():
        period = window_counts[first]
        text = data[starts[first - 1] : starts[end - 1] + period + length - 1]
        mismatch_counts = lengths_to_offsets(text[period:] != text[:-period])
        positions = np.arange(end - first) * period
        is_repeat[first:end] = (
            mismatch_counts[positions + period + length - 1]
            == mismatch_counts[positions]
        )
    return is_repeat


def _collapse_repeated_runs(runs: np.ndarray, is_repeat: np.ndarray) -> np.ndarray:
    """Drop repeated runs and append one periodic range spanning each original run and its repeats."""
    repeat_starts, repeat_ends = find_true_runs(is_repeat).T
    starts, window_counts, offsets, hashes = runs[:, repeat_starts - 1]
    ranges = np.stack(
        [
            starts,
            window_counts * (repeat_ends - repeat_starts + 1),
            np.full_like(offsets, PERIODIC),
            hashes,
        ]
    )
    return np.concatenate([runs[:, ~is_repeat], ranges], axis=1)
