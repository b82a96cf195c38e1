"""Run the signature-tree traversals for all blocks in tasks of bounded size.

Each block is partitioned into tiles. A task takes one or two tiles of a block, builds a tree over each and runs a dual
traversal. Tasks do not emit every pair, only each set's link count and enough links to preserve connectivity.

A block with more than two tiles is usually dominated by one cluster of near-duplicates (the ``crowd`` column). A first
pass finds it by comparing each tile only with itself and adjacent tiles. Members of a cluster need no further
comparison with each other, so a second pass compares only the sets outside it with the rest of the block, skipping
tile pairs pruned by the tree over the tiles (``tile_tree``).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    least,
    pmod,
    size,
    struct,
    xxhash64,
)

from matchloom.llm.batches import (
    flatten_lists,
    lengths_to_parent_indices,
    concat_ranges,
)
from matchloom.llm.components import find_connected_components, union_pairs
from matchloom.llm.signature_tree import SetCollection
from matchloom.llm.tile_tree import (
    assign_ordered_tiles,
    find_candidate_tile_pairs,
    compute_tile_signatures,
)
from matchloom.operators.keys import union_all
from matchloom.operators.skew import allow_skew_join
from matchloom.workspace import Scratch, get_shuffle_partitions

# Target number of shingles per tile. Drops to as little as a quarter of this when there is spare parallelism. Each set
# also adds a fixed overhead, which bounds the number of pairs when sets are small.
TILE_SHINGLES = 500_000
SET_OVERHEAD = 250


class LinkResult(NamedTuple):
    """The ``component`` and the number of linked documents for each node with at least one link."""

    components: DataFrame
    counts: DataFrame


class TileSearch:
    """Finds similar pairs in the materialized table ``sets``.

    The table has the columns ``node``, ``copies``, ``size``, ``blocks``, ``reaches`` and ``shingles``.

    With ``count_links``, a cluster is a clique whose internal links are counted without pairwise comparison. Without
    it, a cluster is a whole connected component and the link counts are not meaningful.
    """

    def __init__(
        self,
        sets: DataFrame,
        percent: int,
        tile_shingles: int,
        count_links: bool,
        scratch: Scratch,
    ):
        self._sets = sets
        self._percent = percent
        self._count_links = count_links
        self._scratch = scratch
        total_weight = F.sum(col("size") + SET_OVERHEAD)
        weight_per_partition = (
            sets.agg(total_weight).first()[0] or 0
        ) / get_shuffle_partitions(sets.sparkSession)
        self._tile_weight = min(
            tile_shingles, max(weight_per_partition, tile_shingles / 4)
        )
        self._tile_count = least(ceil(total_weight / self._tile_weight), count("*"))

    def run(self) -> LinkResult:
        members = self._sets.selectExpr(
            "node", "size", "inline(arrays_zip(blocks, reaches)) AS (block, reach)"
        )
        block_stats = members.groupBy("block").agg(
            count("*").alias("members"),
            self._tile_count.alias("tiles"),
            F.min("size").alias("smallest"),
            F.max("reach").alias("farthest"),
        )
        members = (
            members.join(
                allow_skew_join(
                    block_stats.filter("members > 1 AND farthest >= smallest")
                ),
                "block",
            )
            .filter("reach >= smallest OR farthest >= size")
            .select(*members.columns, "tiles")
        )
        members = self._scratch.table(members.withColumn("crowd", col("node")))
        adjacent_tiles = expr(
            "sequence(greatest(tile - 1, 0), least(tile + 1, tiles - 1))"
        )
        large_block_links = []
        if not members.filter("tiles > 2").isEmpty():
            components = _find_components(
                self._traverse(
                    members.filter("tiles > 2"), _tile_id("tiles"), adjacent_tiles
                )
            )
            component_clusters = components.selectExpr(
                "node", "component AS root", "0L AS links"
            )
            clusters = (
                self._cliques(components) if self._count_links else component_clusters
            )
            members = members.join(clusters, "node", "left").withColumn(
                "crowd", coalesce("root", "node")
            )
            members = self._scratch.table(members.drop("root", "links"))
            large_block_links = [
                clusters,
                self._meet_outsiders(members.filter("tiles > 2")),
            ]
        links = union_all(
            [
                self._traverse(
                    members.filter("tiles <= 2"), _tile_id("tiles"), adjacent_tiles
                ),
                *large_block_links,
            ]
        )
        return LinkResult(
            _find_components(links),
            links.groupBy("node").agg(F.sum("links").alias("links")),
        )

    def _cliques(self, components: DataFrame) -> DataFrame:
        """Return ``node``, ``root`` and ``links`` for sets close enough to their component's core to form a clique.

        The core is the shingles present in a majority of the component's sets. The intersection of two sets is at
        least the core minus the shingles either one lacks, and their union is at most the core plus the shingles
        either one adds. Each set may use half of the slack allowed by the similarity threshold.
        """
        sets = self._sets.join(components, "node")
        component_sizes = components.groupBy("component").agg(
            count("*").alias("members")
        )
        by_shingle = sets.select(
            "component", explode("shingles").alias("shingle")
        ).groupBy("component", "shingle")
        core_shingles = (
            by_shingle.count()
            .join(allow_skew_join(component_sizes), "component")
            .filter("2 * count > members")
        )
        cores = core_shingles.groupBy("component").agg(
            collect_list("shingle").alias("core")
        )
        percent = self._percent
        core_size = size("core").cast("long")
        clique_members = self._scratch.table(
            sets.join(allow_skew_join(cores), "component")
            .withColumn("held", size(array_intersect("shingles", "core")))
            .filter(
                2 * (100 * (core_size - col("held")) + percent * expr("size - held"))
                <= (100 - percent) * core_size
            )
            .select("component", "node", "copies")
        )
        cliques = clique_members.groupBy("component").agg(
            F.min("node").alias("root"), F.sum("copies").alias("documents")
        )
        return clique_members.join(allow_skew_join(cliques), "component").selectExpr(
            "node", "root", "documents - copies AS links"
        )

    def _meet_outsiders(self, members: DataFrame) -> DataFrame:
        """Find the links of sets outside each block's largest cluster.

        These sets are tiled separately from the cluster, and their tiles are compared with every candidate tile.
        """
        cluster_sizes = members.groupBy("block", "crowd").count()
        largest_clusters = cluster_sizes.groupBy("block").agg(
            F.max(struct("count", "crowd"))["crowd"].alias("largest")
        )
        members = members.join(allow_skew_join(largest_clusters), "block").withColumn(
            "outside", expr("crowd != largest")
        )
        members = self._scratch.table(
            assign_ordered_tiles(members, col("size") + SET_OVERHEAD, self._tile_weight)
        )
        tile_pairs = find_candidate_tile_pairs(
            self._scratch.table(compute_tile_signatures(members)), self._percent
        )
        pairs_by_tile = self._scratch.table(
            tile_pairs.withColumn("tile", explode(array_distinct(array("low", "high"))))
        )
        partner_tiles = expr("array(low + high - tile)")
        return self._traverse(
            members.join(pairs_by_tile, ["block", "tile"]), col("tile"), partner_tiles
        )

    def _traverse(
        self, members: DataFrame, tile: Column, partner_tiles: Column
    ) -> DataFrame:
        assignments = (
            members.withColumn("tile", tile)
            .withColumn("partner", explode(partner_tiles))
            .selectExpr(
                "node",
                "crowd",
                "block",
                "tile",
                "least(tile, partner) AS low",
                "greatest(tile, partner) AS high",
            )
        )
        percent = self._percent
        count_links = self._count_links
        by_tile_pair = assignments.join(self._sets, "node").groupBy(
            "block", "low", "high"
        )
        schema = "node long, root long, links long"
        return self._scratch.table(
            by_tile_pair.applyInArrow(
                lambda sets: _find_tile_links(sets, percent, count_links), schema
            )
        )


def _tile_id(tile_count_col: str) -> Column:
    return pmod(xxhash64("block", "node"), col(tile_count_col))


def _find_components(links: DataFrame) -> DataFrame:
    return find_connected_components(
        links.filter("root < node").selectExpr("root AS low", "node AS high")
    )


def _find_tile_links(sets: pa.Table, percent: int, count_links: bool) -> pa.Table:
    """Return the task-local ``root`` and linked document count (``links``) of each set linked outside its cluster."""
    sets = sets.sort_by("node")
    block, low, high = (sets[name][0].as_py() for name in ("block", "low", "high"))
    nodes, clusters, copies, tiles = (
        sets[name].to_numpy() for name in ("node", "crowd", "copies", "tile")
    )
    shingles, offsets = flatten_lists(sets["shingles"])
    left_rows = np.flatnonzero(tiles == low)
    right_rows = None if low == high else np.flatnonzero(tiles == high)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    for src, dst in SetCollection(shingles, np.diff(offsets)).links(
        left_rows, right_rows, percent
    ):
        is_new = clusters[src] != clusters[dst]
        if count_links:
            is_new &= _is_first_shared_block(sets, block, src, dst)
        src, dst = src[is_new], dst[is_new]
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = union_pairs(roots, src, dst)
    return pa.table({"node": nodes, "root": nodes[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _is_first_shared_block(
    sets: pa.Table, block: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return whether ``block`` is the first block in which each pair is guaranteed to be compared.

    A comparison is guaranteed in a shared block where one set's size is within the other's reach.
    """
    (block_ids, offsets), (reaches, _) = flatten_lists(sets["blocks"]), flatten_lists(
        sets["reaches"]
    )
    up_to_block = block_ids <= block
    sizes = sets["size"].to_numpy()
    row_indices = lengths_to_parent_indices(np.diff(offsets))[up_to_block]
    block_ids = block_ids[up_to_block]
    reaches = reaches[up_to_block]
    block_ranks = np.unique(block_ids, return_inverse=True)[1]
    membership_keys = row_indices * len(block_ids) + block_ranks
    block_counts = np.bincount(row_indices, minlength=len(sets))[src]
    pair_indices = lengths_to_parent_indices(block_counts)
    src_positions = concat_ranges(np.searchsorted(row_indices, src), block_counts)
    lookup_keys = dst[pair_indices] * len(block_ids) + block_ranks[src_positions]
    dst_positions = np.searchsorted(membership_keys, lookup_keys)
    in_reach = (reaches[src_positions] >= sizes[dst[pair_indices]]) | (
        reaches[dst_positions] >= sizes[src[pair_indices]]
    )
    is_guaranteed = (membership_keys[dst_positions] == lookup_keys) & in_reach
    first_blocks = np.full(len(src), block + 1)
    np.minimum.at(
        first_blocks,
        pair_indices[is_guaranteed],
        block_ids[src_positions[is_guaranteed]],
    )
    return first_blocks == block
