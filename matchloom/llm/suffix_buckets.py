"""Sort one bucket of suffixes and find duplicate substrings from the sorted order.

Each row is a run of windows: its ``text_id``, ``start``, number of ``windows``, the anchor's ``offset``, and the bytes
of those windows as ``context``. A row with a null context is a confirmed duplicate: every byte of its windows is part
of a repeated substring.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from matchloom.llm.batches import (
    iter_chunks,
    flatten_binary,
    lengths_to_parent_indices,
    concat_ranges,
    find_true_runs,
)
from matchloom.llm.suffix_anchors import shared_prefix_length

RUNS_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "start": pa.int32(),
        "windows": pa.int32(),
        "offset": pa.int32(),
        "context": pa.binary(),
    }
)


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix, using three-way radix quicksort (Bentley and Sedgewick 1997).

    Each segment is partitioned on one column into rows less than, equal to and greater than a pivot, and only the
    equal partition advances to the next column. Each step is vectorized across all unsorted segments.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_unsorted]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
        positions = concat_ranges(starts, sizes)
        segment_ids = lengths_to_parent_indices(sizes)
        symbols = keys[order[positions], depths[segment_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][segment_ids]
        partition_ids = 3 * segment_ids + (symbols >= pivots) + (symbols > pivots)
        order[positions] = order[positions[np.argsort(partition_ids, kind="stable")]]
        counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def sort_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array for the rows of a byte matrix.

    The row width must be a multiple of eight. Each LCP value compares a row with the previous one in sorted order.
    """
    order = multikey_quicksort(strings.view(">u8"))
    sorted_strings = strings[order]
    mismatches = sorted_strings[1:] != sorted_strings[:-1]
    return order, np.concatenate(
        [
            [0],
            np.where(
                mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
            ),
        ]
    )


def cut_runs(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Explode the ``runs`` of each ``text`` into rows and attach their context bytes.

    Byte-identical runs within a text are reported as duplicates immediately, and only the first is kept for sorting.
    """
    for chunk in iter_chunks(batches):
        rows = []
        for text_id, text, runs in zip(
            chunk["text_id"].to_pylist(), chunk["text"].to_pylist(), chunk["runs"]
        ):
            start_by_context, is_duplicate = {}, np.zeros(len(text), bool)
            for start, num_windows, offset in zip(
                *(field.to_numpy().tolist() for field in runs.values.flatten())
            ):
                context = text[start : start + num_windows + length - 1]
                first_start = start_by_context.setdefault(context, start)
                if first_start == start:
                    rows.append((text_id, start, num_windows, offset, context))
                else:
                    is_duplicate[first_start : first_start + num_windows] = (
                        is_duplicate[start : start + num_windows]
                    ) = True
            rows += [
                (text_id, start, end - start, None, None)
                for start, end in find_true_runs(is_duplicate).tolist()
            ]
        yield _batch(rows)


def sort_bucket(
    length: int, stride: int, finer_stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicates found in one bucket, and the runs that may have duplicates across a bucket boundary."""
    run_batches = list(batches)
    if run_batches:
        bucket = _SuffixBucket(pa.concat_batches(run_batches), length, stride)
        yield from bucket.search(finer_stride)


class _SuffixBucket:
    """Runs sorted by the suffix at each anchor, with a second ordering by the reversed bytes before the anchor.

    Sort keys may extend past a run's context. Those bytes are outside all of its windows and do not affect the result.
    """

    def __init__(self, runs: pa.RecordBatch, length: int, stride: int):
        self._length, self._stride = length, stride
        forward_width = -(-length // 8) * 8
        backward_width = -(-stride // 8) * 8
        contexts, context_offsets = flatten_binary(runs["context"])
        self._data = np.pad(contexts, (backward_width, forward_width))
        anchors = backward_width + context_offsets[:-1] + runs["offset"].to_numpy()
        order, self._common_ahead = sort_strings(
            sliding_window_view(self._data, forward_width)[anchors]
        )
        self._anchors = anchors[order]
        self._text_ids, starts, window_counts, self._farthest = (
            runs[name].to_numpy()[order]
            for name in ("text_id", "start", "windows", "offset")
        )
        self._nearest, self._positions = (
            self._farthest - window_counts + 1,
            starts + self._farthest,
        )
        backward_keys = sliding_window_view(self._data[::-1], backward_width)[
            len(self._data) - self._anchors
        ]
        backward_order, self._common_behind = sort_strings(
            np.ascontiguousarray(backward_keys)
        )
        self._back_ranks = np.argsort(backward_order)

    def search(self, finer_stride: int) -> Iterator[pa.RecordBatch]:
        """Yield the boundary runs that need another pass, followed by the duplicates found in this bucket.

        Two windows that start ``offset`` bytes before their anchors are equal if they match in both sort orders.

        Only suffixes with the bucket's first or last shared prefix can have duplicates in another bucket. Among
        those, one representative of each distinct window is emitted, in runs re-anchored at ``finer_stride``.
        """
        min_offsets = np.full(len(self._anchors), self._stride)
        max_offsets = np.full(len(self._anchors), -1)
        prefix_groups = np.cumsum(
            self._common_ahead < shared_prefix_length(self._length, self._stride)
        )
        is_boundary = (prefix_groups == prefix_groups[0]) | (
            prefix_groups == prefix_groups[-1]
        )
        for shift in range(0, self._stride, finer_stride):
            is_representative = np.zeros(len(self._anchors), bool)
            for offset in range(shift, shift + finer_stride):
                representatives, duplicates = self._equal_windows(offset)
                min_offsets[duplicates], max_offsets[duplicates] = (
                    np.minimum(min_offsets[duplicates], offset),
                    offset,
                )
                is_representative[representatives] = True
            yield self._finer_runs(
                np.flatnonzero(is_representative & is_boundary), shift, finer_stride
            )
        columns = (
            self._text_ids,
            self._positions - max_offsets,
            max_offsets - min_offsets + 1,
        )
        yield _batch(
            [
                (*row, None, None)
                for row in np.stack(columns, axis=1)[max_offsets >= 0].tolist()
            ]
        )

    def _equal_windows(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Group runs by the window that starts ``offset`` bytes before their anchor, skipping runs without one.

        Return the indices of one representative run per distinct window, and of all runs whose window is duplicated.
        """
        run_ids = np.flatnonzero((self._nearest <= offset) & (offset <= self._farthest))
        forward_groups = np.cumsum(self._common_ahead < self._length - offset)[run_ids]
        backward_groups = np.cumsum(self._common_behind < offset)[
            self._back_ranks[run_ids]
        ]
        _, first_indices, group_ids, sizes = np.unique_all(
            forward_groups * (len(self._anchors) + 1) + backward_groups
        )
        return run_ids[first_indices], run_ids[sizes[group_ids] > 1]

    def _finer_runs(
        self, run_ids: np.ndarray, shift: int, finer_stride: int
    ) -> pa.RecordBatch:
        """Return the windows of the given runs that are re-anchored ``shift`` bytes earlier at ``finer_stride``.

        The finer stride gives them a longer shared prefix.
        """
        rows = []
        for i in run_ids.tolist():
            anchor = self._anchors[i]
            min_offset = max(self._nearest[i], shift)
            max_offset = min(self._farthest[i], shift + finer_stride - 1)
            context = self._data[
                anchor - max_offset : anchor - min_offset + self._length
            ].tobytes()
            start = self._positions[i] - max_offset
            rows.append(
                (
                    self._text_ids[i],
                    start,
                    max_offset - min_offset + 1,
                    max_offset - shift,
                    context,
                )
            )
        return _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[i] for row in rows] for i in range(len(RUNS_SCHEMA))], schema=RUNS_SCHEMA
    )
