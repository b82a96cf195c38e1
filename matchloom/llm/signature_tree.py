"""Set similarity join by dual traversal of two signature trees (based on Deppisch 1986 and Mamoulis 2003)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from matchloom.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)

FAN_OUT = 4
BITS_PER_TOKEN = 16
MAX_BITMAP_BITS = 1 << 14

# Approximate number of 64-bit bitmap words compared per traversal step.
STEP_WORDS = 1 << 20

Pairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Level:
    """The nodes at one level of a signature tree.

    Each node stores the bitwise OR of the token ``bitmaps`` in its subtree and the range of set sizes. ``hidden`` is
    the maximum number of tokens that any one of those sets lost to bit collisions among its own tokens.
    """

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def __len__(self) -> int:
        return len(self.bitmaps)

    def take(self, indices: np.ndarray) -> "Level":
        return Level(
            self.bitmaps[indices],
            self.smallest[indices],
            self.largest[indices],
            self.hidden[indices],
        )

    def parents(self) -> "Level":
        group_starts = np.arange(0, len(self), FAN_OUT)
        return Level(
            np.bitwise_or.reduceat(self.bitmaps, group_starts),
            np.minimum.reduceat(self.smallest, group_starts),
            np.maximum.reduceat(self.largest, group_starts),
            np.maximum.reduceat(self.hidden, group_starts),
        )

    def may_link(self, other: "Level", percent: int) -> np.ndarray:
        """Return a mask of the node pairs whose upper bound on Jaccard similarity is at least ``percent``."""
        common_bits = np.bitwise_count(self.bitmaps & other.bitmaps).sum(
            axis=1, dtype=np.int64
        )
        max_overlap = np.minimum(
            common_bits + np.minimum(self.hidden, other.hidden), self.largest
        )
        max_overlap = np.minimum(max_overlap, other.largest)
        min_union = (
            np.maximum(self.smallest, max_overlap)
            + np.maximum(other.smallest, max_overlap)
            - max_overlap
        )
        return 100 * max_overlap >= percent * min_union


class SetCollection:
    """A collection of non-empty sets, given as a flat ``tokens`` array and the ``sizes`` of the sets.

    A token that occurs in only one set cannot contribute to an intersection, so it is dropped up front and counts
    only toward that set's size.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        _, token_ids, frequencies = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[token_ids] > 1
        set_ids = lengths_to_parent_indices(sizes)[is_shared]
        self._tokens = (np.cumsum(frequencies > 1) - 1)[token_ids[is_shared]]
        self._counts = np.bincount(set_ids, minlength=len(sizes))
        self._starts = lengths_to_offsets(self._counts)[:-1]
        self._sizes = sizes
        self._marks = np.zeros(np.count_nonzero(frequencies > 1), bool)
        num_words = (
            1
            + min(
                len(self._marks), BITS_PER_TOKEN * self._counts.max(), MAX_BITMAP_BITS
            )
            // 64
        )
        bits = np.random.default_rng(0).permutation(len(self._marks))[self._tokens] % (
            64 * num_words
        )
        bitmaps = np.zeros((len(sizes), num_words), np.uint64)
        np.bitwise_or.at(
            bitmaps.ravel(),
            set_ids * num_words + bits // 64,
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        collision_counts = self._counts - np.bitwise_count(bitmaps).sum(
            axis=1, dtype=np.int64
        )
        self._leaves = Level(bitmaps, sizes, sizes, collision_counts)

    def links(
        self, left: np.ndarray, right: np.ndarray | None, percent: int
    ) -> Iterator[Pairs]:
        """Yield, in batches, each pair with a Jaccard similarity of at least ``percent`` exactly once.

        Each pair has one set from ``left`` and one from ``right``. If ``right`` is None, ``left`` is self-joined.
        """
        for left_ids, right_ids in self.candidates(left, right, percent):
            overlaps = self._overlaps(left_ids, right_ids)
            is_match = 100 * overlaps >= percent * (
                self._sizes[left_ids] + self._sizes[right_ids] - overlaps
            )
            yield left_ids[is_match], right_ids[is_match]

    def candidates(
        self, left: np.ndarray, right: np.ndarray | None, percent: int
    ) -> Iterator[Pairs]:
        """Yield the leaf pairs that cannot be pruned. The traversal is depth-first to limit memory use."""
        is_self_join = right is None
        left = self._clustered(left)
        right = left if is_self_join else self._clustered(right)
        if not len(left) or not len(right):
            return
        levels = [(self._leaves.take(left), self._leaves.take(right))]
        while max(map(len, levels[-1])) > 1:
            levels.append(tuple(level.parents() for level in levels[-1]))
        batch_size = max(1, STEP_WORDS // (self._leaves.bitmaps.shape[1] * FAN_OUT**2))
        left_child_offsets, right_child_offsets = np.divmod(
            np.arange(FAN_OUT**2), FAN_OUT
        )
        stack = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            height, left_parents, right_parents = stack.pop()
            left_level, right_level = levels[height]
            left_nodes = (FAN_OUT * left_parents[:, None] + left_child_offsets).ravel()
            right_nodes = (
                FAN_OUT * right_parents[:, None] + right_child_offsets
            ).ravel()
            is_valid = (left_nodes < len(left_level)) & (right_nodes < len(right_level))
            if is_self_join:
                is_valid &= (
                    left_nodes <= right_nodes if height else left_nodes < right_nodes
                )
            left_nodes = left_nodes[is_valid]
            right_nodes = right_nodes[is_valid]
            is_candidate = left_level.take(left_nodes).may_link(
                right_level.take(right_nodes), percent
            )
            left_nodes = left_nodes[is_candidate]
            right_nodes = right_nodes[is_candidate]
            if height:
                for i in range(0, len(left_nodes), batch_size):
                    stack.append(
                        (
                            height - 1,
                            left_nodes[i : i + batch_size],
                            right_nodes[i : i + batch_size],
                        )
                    )
            elif len(left_nodes):
                yield left[left_nodes], right[right_nodes]

    def _clustered(self, set_ids: np.ndarray) -> np.ndarray:
        """Drop sets with no shared tokens and sort the rest so that similar sets tend to have the same parent node."""
        set_ids = set_ids[self._counts[set_ids] > 0]
        return set_ids[
            np.lexsort((self._sizes[set_ids], self._tokens[self._starts[set_ids]]))
        ]

    def _overlaps(self, ones: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of each pair of sets ``(ones[i], others[i])``."""
        overlaps = np.empty(len(ones), np.int64)
        order = np.argsort(ones)
        for group in np.split(order, np.flatnonzero(np.diff(ones[order])) + 1):
            left_id, right_ids = ones[group[0]], others[group]
            left_tokens = self._tokens[
                self._starts[left_id] : self._starts[left_id] + self._counts[left_id]
            ]
            self._marks[left_tokens] = True
            hits = self._marks[
                self._tokens[
                    concat_ranges(self._starts[right_ids], self._counts[right_ids])
                ]
            ]
            overlaps[group] = np.add.reduceat(
                hits, lengths_to_offsets(self._counts[right_ids])[:-1], dtype=np.int64
            )
            self._marks[left_tokens] = False
        return overlaps
