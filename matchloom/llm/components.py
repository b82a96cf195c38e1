"""Connected components over integer node ids, with edges contracted within each task before the shuffle."""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchloom.llm.batches import coalesce_batches
from matchloom.operators.graph import connected_components
from matchloom.workspace import ship_library

# Approximate number of edges a task contracts at a time, using about 150 MB of memory.
EDGES_PER_BATCH = 1_000_000


def find_connected_components(
    edges_df: DataFrame, pool_links: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest node id in that component.

    ``edges_df`` must be materialized and contain edges ``(low, high)`` with low < high. Each batch of about
    ``pool_links`` edges is first contracted to star graphs with the same connectivity. This removes duplicate
    edges and collapses chains, so the distributed algorithm only has to merge components across batches.
    """
    ship_library(edges_df.sparkSession)
    num_partitions = max(1, math.ceil(edges_df.count() / pool_links))
    return connected_components(
        edges_df.coalesce(num_partitions).mapInArrow(
            partial(_contract_to_stars, pool_links), "low long, high long"
        )
    )


def union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``(left, right)`` index pair using vectorized union-find.

    Paths are fully compressed: ``roots`` maps every index directly to the smallest index in its set.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _contract_to_stars(
    pool_links: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, pool_links):
        nodes, node_indices = np.unique(
            [edges["low"].to_numpy(), edges["high"].to_numpy()], return_inverse=True
        )
        root_nodes = nodes[
            union_pairs(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch({"low": root_nodes, "high": nodes}).filter(
            root_nodes < nodes
        )
