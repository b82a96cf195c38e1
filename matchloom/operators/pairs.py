"""Find pairs of members that repeatedly co-occur in small groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    posexplode,
    sha2,
    sort_array,
    to_json,
)

from matchloom.operators.keys import top_per_key
from matchloom.operators.skew import broadcast_if_small, allow_skew_join
from matchloom.workspace import Scratch


def find_cooccurring_pairs(
    memberships_df: DataFrame,
    min_groups: int,
    max_small_group_size: int,
    scratch: Scratch,
    connect_only: bool = False,
) -> DataFrame:
    """Return pairs ``low < high`` sharing at least ``min_groups`` groups, with a ``groups`` count and total ``weight``.

    ``memberships_df`` has one row per ``member`` and ``group``, with the group's ``weight``. Pairs are enumerated for
    groups of up to ``max_small_group_size`` members. Larger groups count equally, but are checked only for candidate
    pairs, so a single oversized group cannot make the work quadratic.

    With ``connect_only``, pairs may be omitted as long as the connected components stay the same.
    """
    memberships_df = scratch.table(memberships_df)
    group_sizes_df = memberships_df.groupBy("group").agg(count("*").alias("size"))
    large_groups_df = scratch.table(
        group_sizes_df.filter(col("size") > max_small_group_size)
    )
    if large_groups_df.isEmpty():
        cooccurrences_df = _small_group_pairs(memberships_df)
    else:
        large_groups_df = broadcast_if_small(large_groups_df)
        small_group_pairs_df = scratch.table(
            _small_group_pairs(
                memberships_df.join(large_groups_df, "group", "left_anti")
            )
        )
        large_memberships_df = scratch.table(
            memberships_df.join(large_groups_df, "group")
        )
        cooccurrences_df = small_group_pairs_df.unionByName(
            _large_group_pairs(
                large_memberships_df, small_group_pairs_df, min_groups, connect_only
            )
        )
    totals_df = cooccurrences_df.groupBy("low", "high").agg(
        count("*").alias("groups"), F.sum("weight").alias("weight")
    )
    return totals_df.filter(col("groups") >= min_groups)


def _small_group_pairs(memberships_df: DataFrame) -> DataFrame:
    """Return one row per pair and group. The groups must be small."""
    return (
        memberships_df.groupBy("group", "weight")
        .agg(sort_array(collect_list("member")).alias("members"))
        .select("weight", "members", posexplode("members").alias("index", "low"))
        .select(
            "low",
            explode(expr("slice(members, index + 2, size(members))")).alias("high"),
            "weight",
        )
    )


def _large_group_pairs(
    memberships_df: DataFrame,
    small_group_pairs_df: DataFrame,
    min_groups: int,
    connect_only: bool,
) -> DataFrame:
    """Return one row per pair and large group, for every candidate pair that could reach ``min_groups``.

    Such a pair either co-occurs in a small group or shares ``min_groups`` large ones. In the latter case, the smallest
    shared group is not among either member's ``min_groups - 1`` largest, so only the remaining groups are self-joined
    (prefix filtering).
    """
    largest_groups_df = top_per_key(
        memberships_df, ["member"], [desc("size"), "group"], min_groups - 1
    )
    prefix_df = memberships_df.join(largest_groups_df, ["member", "group"], "left_anti")
    candidates_df = small_group_pairs_df.select("low", "high")
    if connect_only:
        identical_pairs_df = _identical_membership_pairs(memberships_df)
        prefix_df = prefix_df.join(
            identical_pairs_df, col("member") == col("high"), "left_anti"
        )
        candidates_df = candidates_df.unionByName(identical_pairs_df)
    prefix_pairs_df = (
        prefix_df.select("group", col("member").alias("low"))
        .join(prefix_df.select("group", col("member").alias("high")), "group")
        .filter("low < high")
    )
    return (
        candidates_df.unionByName(prefix_pairs_df.select("low", "high"))
        .distinct()
        .join(
            memberships_df.select(col("member").alias("low"), "group", "weight"), "low"
        )
        .join(
            memberships_df.select(col("member").alias("high"), "group"),
            ["high", "group"],
            "left_semi",
        )
        .select("low", "high", "weight")
    )


def _identical_membership_pairs(memberships_df: DataFrame) -> DataFrame:
    """Pair each member ``high`` with the smallest member ``low < high`` that has exactly the same large groups."""
    groups_hash = sha2(to_json(sort_array(collect_list("group"))), 256)
    signatures_df = memberships_df.groupBy(col("member").alias("high")).agg(
        groups_hash.alias("groups")
    )
    representatives_df = signatures_df.groupBy("groups").agg(F.min("high").alias("low"))
    return (
        signatures_df.join(allow_skew_join(representatives_df), "groups")
        .filter("low < high")
        .select("low", "high")
    )
