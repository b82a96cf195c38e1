"""Jobs that maintain the player tables: profiles, roles, ranks and champion mastery."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, when

from matchloom.functions.rates import record
from matchloom.functions.times import valid_epoch_millis, utc_timestamp
from matchloom.operators.constraints import (
    select_rows_to_insert,
    next_id,
    with_surrogate_ids,
)
from matchloom.operators.keys import latest_per_key, exclude_existing_keys
from matchloom.plans import views
from matchloom.schema import (
    CHAMPION_MASTERY,
    MASTERY_UPDATES,
    PLAYER_STATS,
    RANK_OBSERVATIONS,
    SUMMONER_ELO_HISTORY,
    SUMMONER_ROLE_STATS,
    SUMMONERS,
    optional,
)
from matchloom.sources.mutations import upsert_rows
from matchloom.sources.store import Store, open_target
from matchloom.workspace import Scratch, materialize


def _latest_rank_observation() -> Column:
    """Aggregate to the latest rank observation. Null timestamps sort first, and the highest id breaks ties."""
    return F.max(struct("recorded_at", "id", "tier", "rank", "lp"))


def summoner_role_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild each player's games and wins per role, over all decided matches."""
    store = open_target(spark, data_dir, target)
    role_stats = (
        views.slot_picks(store)
        .filter("puuid IS NOT NULL")
        .groupBy("puuid", "role")
        .agg(*record())
    )
    return store.replace(
        SUMMONER_ROLE_STATS.in_full_precision(), with_surrogate_ids(role_stats)
    ).drop("id")


def summoner_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the profile of every player with a stored match: latest name, current rank and games tracked.

    Name and tagline both come from the latest game with a non-null player name. Existing players without a
    stored match keep their row, since their rank history references it.
    """
    store = open_target(spark, data_dir, target)
    name_struct = when(
        col("player_name").isNotNull(),
        struct("start_ms", "id", "player_name", "player_tagline"),
    )
    activity = (
        store.read(PLAYER_STATS)
        .filter("puuid IS NOT NULL")
        .join(views.matches(store), "match_id")
        .groupBy("puuid")
        .agg(
            F.max(name_struct).alias("named"),
            count_distinct("match_id").alias("total_games_tracked"),
            utc_timestamp(F.min("start_ms")).alias("first_seen_at"),
            utc_timestamp(F.max("start_ms")).alias("last_seen_at"),
        )
    )
    ranks = (
        store.read(RANK_OBSERVATIONS)
        .groupBy("puuid")
        .agg(_latest_rank_observation().alias("seen"))
    )
    profiles = activity.join(ranks, "puuid", "left").selectExpr(
        "puuid",
        "named.player_name",
        "named.player_tagline",
        "seen.tier AS current_tier",
        "seen.rank AS current_rank",
        "seen.lp AS current_lp",
        "total_games_tracked",
        "first_seen_at",
        "last_seen_at",
    )
    change = store.stage(SUMMONERS, profiles, replace=True)
    unchanged_profiles = store.read_or_empty(SUMMONERS).join(
        store.staged(change), "puuid", "left_anti"
    )
    store.commit(change, store.stage(SUMMONERS, unchanged_profiles))
    return store.staged(change).select(
        *(col(name).cast(type_) for name, type_ in profiles.dtypes)
    )


def rank_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest rank per player and patch, and return it with its observation count.

    A stored rank is only updated by an observation that is at least as recent, and it keeps its id. Players
    missing from the player table get a placeholder row there to preserve referential integrity.
    """
    store = open_target(spark, data_dir, target)
    key = list(SUMMONER_ELO_HISTORY.key)
    latest_ranks = materialize(
        store.read(RANK_OBSERVATIONS)
        .groupBy(*key)
        .agg(
            _latest_rank_observation().alias("seen"),
            count_distinct("id").alias("observations"),
        )
        .select(
            *key,
            "seen.tier",
            "seen.rank",
            "seen.lp",
            "seen.recorded_at",
            "observations"
        )
    )
    existing = store.read_or_empty(SUMMONER_ELO_HISTORY)
    with Scratch(spark) as scratch:
        matched = latest_ranks.join(existing.select("id", *key), key)
        updated = latest_per_key(
            existing.unionByName(matched, allowMissingColumns=True),
            key,
            "recorded_at",
            arrival="observations",
        )
        inserts = select_rows_to_insert(
            latest_ranks, SUMMONER_ELO_HISTORY, existing, key, scratch
        )
        new_players = exclude_existing_keys(
            latest_ranks.select("puuid").distinct(),
            store.read_or_empty(SUMMONERS),
            ["puuid"],
        )
        store.commit(
            store.stage(SUMMONERS, new_players),
            store.stage(
                SUMMONER_ELO_HISTORY, updated.unionByName(inserts), replace=True
            ),
        )
    return latest_ranks


def upsert_mastery(store: Store, updates: DataFrame) -> DataFrame:
    """Upsert mastery updates into the mastery table, and return the resulting table without its ids.

    Each row stores the id of its source update, so the result is independent of load order and batching.
    """
    table = CHAMPION_MASTERY.widened(*optional("bigint", "update_id"))
    source_df = with_surrogate_ids(
        updates.withColumnRenamed("id", "update_id"),
        next_id(store.read_or_empty(table)),
    )
    upsert_rows(
        store,
        table,
        source_df,
        partial(latest_per_key, key=table.key, time="updated_at", arrival="update_id"),
    )
    return store.read(table).drop("id")


def refresh_mastery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the latest mastery per player and champion. A late-arriving older row never overwrites a newer one."""
    store = open_target(spark, data_dir, target)
    return upsert_mastery(store, store.read(MASTERY_UPDATES)).select(
        "puuid",
        "champion_id",
        "champion_level",
        "champion_points",
        "tokens_earned",
        utc_timestamp(valid_epoch_millis("last_play_time")).alias("last_played_at"),
        "updated_at",
    )
