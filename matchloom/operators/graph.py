"""Graph algorithms as iterative joins. Each iteration is written to shared storage to truncate lineage."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode, expr, lit

from matchloom.operators.skew import MAX_BROADCAST_ROWS, allow_skew_join
from matchloom.workspace import Scratch, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the component's smallest node.

    ``links`` holds the edges as ``(low, high)``, with low < high.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). They never increase the edge count, and they collapse a path in a logarithmic number of steps.
    Adjacency lists are never collected: the minimum neighbour is aggregated and joined back, in a join that can
    be split for a high-degree node.
    """
    with Scratch(links.sparkSession) as scratch:
        edges_df = scratch.table(links.select("low", "high"))
        while not _is_forest_of_stars(edges_df):
            edges_df = scratch.table(_small_star(_large_star(edges_df)))
        components_df = edges_df.select(
            explode(array("low", "high")).alias("node"), col("low").alias("component")
        )
        return materialize(components_df.distinct())


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return allow_skew_join(
        edges_df.groupBy(col("high").alias("node")).agg(F.min("low").alias("smallest"))
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each edge's higher endpoint to the minimum of its lower endpoint and that node's neighbours."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df), col("low") == col("node"), "left"
    )
    return joined_df.selectExpr("coalesce(smallest, low) AS low", "high")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest among them."""
    joined_df = edges_df.join(_min_neighbours(edges_df), col("high") == col("node"))
    return joined_df.selectExpr(
        "smallest AS low", "IF(low = smallest, high, low) AS high"
    ).distinct()


def _is_forest_of_stars(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a lower node has no other edges."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def hop_counts(memberships_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Return each ``node`` with its distance in ``hops`` to the nearest source, or null if it is unreachable.

    ``memberships_df`` has ``node`` and ``group``; nodes in the same group are one hop apart. The breadth-first search
    runs on the bipartite node-group graph, so it never enumerates the pairs in a group. Each iteration writes only
    its frontier, and while that is small enough to broadcast, the memberships are scanned without a shuffle. They
    are pruned and rewritten only once more than half of them have been visited.
    """
    spark = memberships_df.sparkSession
    with Scratch(spark) as scratch:
        edges_df = scratch.table(memberships_df.select("node", "group"))
        degrees_df = scratch.table(
            edges_df.groupBy("node").agg(count("*").alias("degree"))
        )
        active_df = scratch.table(edges_df.join(degrees_df, "node"))
        active_count, visited_count, level_paths = active_df.count(), 0, []
        discovered_df, previous_frontier_df = degrees_df.join(
            sources_df, "node", "left_semi"
        ), degrees_df.limit(0)

        def read_visited(min_hops: int = 0) -> DataFrame:
            return spark.read.schema(level_df.schema).parquet(*level_paths[min_hops:])

        for hops in itertools.count():
            level_df = discovered_df.select(
                "node", "degree", lit(hops).alias("hops")
            ).distinct()
            level_paths.append(scratch.write(level_df))
            frontier_df = read_visited(min_hops=hops)
            # The frontier's total degree is an upper bound on both its node count and its group count.
            (frontier_degree,) = frontier_df.agg(F.sum("degree")).first()
            if frontier_degree is None:
                return materialize(
                    degrees_df.join(read_visited(), "node", "left").select(
                        "node", "hops"
                    )
                )
            maybe_broadcast = (
                broadcast if frontier_degree <= MAX_BROADCAST_ROWS else lambda df: df
            )
            groups_df = active_df.join(
                maybe_broadcast(frontier_df), "node", "left_semi"
            ).select("group")
            visited_count += frontier_degree
            if 2 * visited_count > active_count:
                active_df, active_count, visited_count = (
                    scratch.table(active_df.join(read_visited(), "node", "left_anti")),
                    active_count - visited_count,
                    0,
                )
            # An already visited neighbour can only be in the current or the previous frontier.
            neighbours_df = active_df.join(
                maybe_broadcast(groups_df), "group", "left_semi"
            )
            discovered_df = neighbours_df.join(
                maybe_broadcast(frontier_df), "node", "left_anti"
            ).join(previous_frontier_df, "node", "left_anti")
            previous_frontier_df = maybe_broadcast(frontier_df)
