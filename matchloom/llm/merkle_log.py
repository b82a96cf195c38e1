"""Merkle trees stored as append-only postorder logs (based on Crosby and Wallach 2009), processed in aligned blocks.

A node is appended right after its last child, so the log is a postorder traversal of the tree. No pointers are
stored: a node's position is computed from the sizes of the preceding subtrees.

Tree levels are grouped into *tiers*. A *block* is an aligned range of nodes in a tier's base level, together with
their ancestors in that tier. Each block is built and read independently of the others.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matchloom.llm.batches import build_list_array, lengths_to_parent_indices

LOG_SCHEMA = pa.schema(
    {
        "tree": pa.int64(),
        "size": pa.int64(),
        "tier": pa.int32(),
        "block": pa.int64(),
        "position": pa.int64(),
        "digest": pa.string(),
        "is_root": pa.bool_(),
    }
)

# One level of an inclusion proof: the concatenated digests of the left siblings and of the right siblings.
PROOF_STEP_TYPE = pa.struct({"left": pa.string(), "right": pa.string()})


@dataclass(frozen=True)
class TreeShape:
    """Tree layout in which each parent has ``fan_out`` consecutive children, or possibly fewer at the end of a level.

    ``tier_levels`` sets the block size held by one task, ``fan_out ** tier_levels`` nodes. It does not affect digests.
    """

    fan_out: int = 3
    tier_levels: int = 7

    def __post_init__(self):
        if self.fan_out < 2 or self.tier_levels < 1:
            raise ValueError("fan_out must be at least 2, and tier_levels at least 1")

    @property
    def block_size(self) -> int:
        return self.fan_out**self.tier_levels

    def height(self, num_leaves: int) -> int:
        """Return the root level of a tree with ``num_leaves`` leaves. A single leaf is its own root."""
        return next(level for level in range(64) if self.fan_out**level >= num_leaves)

    def width(self, num_leaves: int, level: int) -> int:
        return -(-num_leaves // self.fan_out**level)

    def tiers(self, num_leaves: int) -> int:
        return max(1, -(-self.height(num_leaves) // self.tier_levels))

    def levels(self, num_leaves: int, tier: int) -> range:
        """Return the levels in ``tier``, excluding the root level."""
        return range(
            tier * self.tier_levels,
            min((tier + 1) * self.tier_levels, self.height(num_leaves)),
        )

    def positions(self, num_leaves: int, level: int, indices: np.ndarray) -> np.ndarray:
        """Return the log positions of the nodes at ``indices`` in ``level``.

        Leaf ``x`` is preceded by ``x // fan_out ** h`` complete subtrees of each height ``h``, each adding one root.
        A node's position is the position of its last leaf plus its own level.
        """
        last_leaves = np.minimum((indices + 1) * self.fan_out**level, num_leaves) - 1
        return (
            sum(
                last_leaves // self.fan_out**height
                for height in range(self.height(num_leaves) + 1)
            )
            + level
        )


def append_block(shape: TreeShape, tier: int, nodes: pa.Table) -> pa.Table:
    """Build a block's log entries in postorder from its base-level ``nodes``. Tier 0 also includes the leaves."""
    tree_id, num_leaves, block_id = (
        nodes[name][0].as_py() for name in ("tree", "size", "block")
    )
    levels = shape.levels(num_leaves, tier)
    height = shape.height(num_leaves)
    indices = block_id * shape.block_size + np.arange(len(nodes))
    is_last_flags = (indices == shape.width(num_leaves, levels.start) - 1).tolist()
    positions = shape.positions(num_leaves, levels.start, indices).tolist()
    pending_children = [[] for _ in levels]
    entries = []
    for digest, position, is_last in zip(
        nodes.sort_by("position")["digest"].to_pylist(), positions, is_last_flags
    ):
        if tier == 0:
            entries.append((position, 0, digest))
        for level_offset, children in enumerate(pending_children, start=1):
            children.append(digest)
            if len(children) < shape.fan_out and not is_last:
                break
            digest = hashlib.sha256("".join(children).encode()).hexdigest()
            children.clear()
            entries.append(
                (position + level_offset, levels.start + level_offset, digest)
            )
    positions, heights, digests = zip(*entries)
    tiers = np.array(heights, np.int32) // shape.tier_levels
    block_ids = np.where(tiers == tier, block_id, block_id // shape.block_size)
    constant_cols = (np.full(len(entries), value) for value in (tree_id, num_leaves))
    return pa.table(
        [
            *constant_cols,
            tiers,
            block_ids,
            positions,
            digests,
            np.array(heights) == height,
        ],
        schema=LOG_SCHEMA,
    )


def extract_proofs(
    shape: TreeShape, tier: int, requests: pa.Table, segment: pa.Table
) -> pa.Table:
    """Append a ``proof`` column to ``requests``, whose ``index`` values are base-level nodes of a single block.

    ``segment`` contains the block's log entries and, optionally, one extra row with the ``proof`` of the block's root.
    """
    num_requests = len(requests)
    if num_requests == 0:
        return requests.append_column("proof", pa.array([], pa.list_(PROOF_STEP_TYPE)))
    num_leaves = requests["size"][0].as_py()
    indices = requests["index"].to_numpy()
    entries = (
        segment.filter(pc.is_valid(segment["position"]))
        .select(["position", "digest"])
        .sort_by("position")
    )
    positions = entries["position"].to_numpy()
    digests = entries["digest"].combine_chunks()

    def concat_digests(entry_idx: np.ndarray, mask: np.ndarray) -> pa.Array:
        return pc.binary_join(
            build_list_array(
                digests.take(entry_idx[mask]), np.nonzero(mask)[0], num_requests
            ),
            "",
        )

    steps = []
    for level in shape.levels(num_leaves, tier):
        node_idx = indices[:, None]
        sibling_idx = node_idx - node_idx % shape.fan_out + np.arange(shape.fan_out)
        entry_idx = np.searchsorted(
            positions, shape.positions(num_leaves, level, sibling_idx)
        )
        sibling_digests = concat_digests(
            entry_idx, sibling_idx < node_idx
        ), concat_digests(
            entry_idx,
            (sibling_idx > node_idx) & (sibling_idx < shape.width(num_leaves, level)),
        )
        steps.append(
            pa.StructArray.from_arrays(sibling_digests, fields=list(PROOF_STEP_TYPE))
        )
        indices = indices // shape.fan_out
    upper_steps = (
        pc.list_flatten(segment["proof"]).cast(PROOF_STEP_TYPE).combine_chunks()
    )
    local_step_idx = (
        np.arange(len(steps) * num_requests).reshape(len(steps), num_requests).T
    )
    upper_step_idx = np.broadcast_to(
        local_step_idx.size + np.arange(len(upper_steps)),
        (num_requests, len(upper_steps)),
    )
    ordered_steps = pa.concat_arrays([*steps, upper_steps]).take(
        np.hstack([local_step_idx, upper_step_idx]).ravel()
    )
    return requests.append_column(
        "proof",
        build_list_array(
            ordered_steps,
            lengths_to_parent_indices(
                np.full(num_requests, len(steps) + len(upper_steps))
            ),
            num_requests,
        ),
    )
