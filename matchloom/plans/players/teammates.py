"""Player graph analysis: duo partners, premade groups and crawl depth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from matchloom.functions.matches import has_valid_team, team_won
from matchloom.game import ROLES
from matchloom.operators.graph import connected_components, hop_counts
from matchloom.operators.pairs import find_cooccurring_pairs
from matchloom.operators.skew import broadcast_if_small, find_hot_keys, salted_left_join
from matchloom.plans import views
from matchloom.schema import COLLECTION_PROGRESS, PLAYER_STATS
from matchloom.sources.store import Store
from matchloom.workspace import Scratch, materialize


def exclude_shared_accounts(store: Store, scratch: Scratch) -> DataFrame:
    """Return the player rows whose puuid identifies a single player.

    A puuid with several rows in one match is shared by many accounts and would link unrelated players.
    There are usually few enough of them for a broadcast anti join, which avoids shuffling the large table.
    """
    player_rows = store.read(PLAYER_STATS).filter("puuid IS NOT NULL")
    shared_puuids = scratch.table(
        player_rows.groupBy("puuid", "match_id")
        .count()
        .filter("count > 1")
        .select("puuid")
        .distinct()
    )
    return player_rows.join(broadcast_if_small(shared_puuids), "puuid", "left_anti")


def _frequent_teammate_pairs(
    player_rows: DataFrame, min_games: int, scratch: Scratch, connect_only: bool = False
) -> DataFrame:
    memberships = player_rows.filter(has_valid_team()).selectExpr(
        "puuid AS member", "concat(team_id, ':', match_id) AS `group`", "win AS weight"
    )
    return find_cooccurring_pairs(
        memberships, min_games, len(ROLES), scratch, connect_only
    )


def duo_partners(spark: SparkSession, data_dir: str, min_games: int = 3) -> DataFrame:
    """Return player pairs who were teammates in at least ``min_games`` decided matches, with their win rate."""
    store = Store(spark, data_dir)
    with Scratch(spark) as scratch:
        player_rows = exclude_shared_accounts(store, scratch).join(
            views.decided_matches(store), "match_id"
        )
        pairs = _frequent_teammate_pairs(
            player_rows.withColumn("win", team_won()), min_games, scratch
        )
        return materialize(pairs).selectExpr(
            "low AS puuid_a",
            "high AS puuid_b",
            "groups AS games",
            "weight AS wins",
            "weight / groups AS winrate",
        )


def premade_groups(spark: SparkSession, data_dir: str, min_games: int = 3) -> DataFrame:
    """Find the connected components of players linked by at least ``min_games`` games on the same team.

    A group's id is its smallest puuid. Players without a frequent teammate are excluded.
    """
    store = Store(spark, data_dir)
    with Scratch(spark) as scratch:
        player_rows = exclude_shared_accounts(store, scratch).withColumn("win", lit(0))
        edges = _frequent_teammate_pairs(
            player_rows, min_games, scratch, connect_only=True
        )
        members = connected_components(edges).toDF("puuid", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    joined = salted_left_join(
        members,
        group_sizes,
        ["group_id"],
        find_hot_keys(members, "group_id"),
        spread_by="puuid",
    )
    return joined.select("puuid", "group_id", "group_size")


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's hop count from the nearest processed player, or null if unreachable.

    Fetching a player's games discovers all of their participants, so one hop is one shared match.
    """
    store = Store(spark, data_dir)
    with Scratch(spark) as scratch:
        memberships = (
            exclude_shared_accounts(store, scratch)
            .select("puuid", "match_id")
            .toDF("node", "group")
        )
        processed_players = store.read(COLLECTION_PROGRESS).select(
            col("puuid").alias("node")
        )
        return hop_counts(memberships, processed_players).toDF("puuid", "depth")
