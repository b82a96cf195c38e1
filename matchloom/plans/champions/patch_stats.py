"""Champion win, pick and ban rates per patch, stored alongside statistics from an external site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, expr

from matchloom.functions.rates import record
from matchloom.game import ROLES
from matchloom.operators.constraints import conform_to_schema, with_surrogate_ids
from matchloom.operators.keys import latest_per_key
from matchloom.plans import views
from matchloom.schema import CHAMPION_PATCH_STATS, SITE_STATS, TEAM_STATS
from matchloom.sources.store import Store, open_target

KEY_COLUMNS = list(CHAMPION_PATCH_STATS.key)
ROLE_COUNT_COLUMNS = [f"{role}_games" for role in ROLES]
COUNT_COLUMNS = ["games_played", "wins", "bans"]
RATE_COLUMNS = ["winrate", "pickrate", "banrate"]
SITE_COLUMNS = [
    "site_winrate",
    "site_pickrate",
    "site_banrate",
    "site_grade",
    "site_updated_at",
]

COMPUTED_TABLE = CHAMPION_PATCH_STATS.widened(
    *CHAMPION_PATCH_STATS.without(*SITE_COLUMNS).in_full_precision().fields
)


def _role_counts() -> list[Column]:
    return [expr(f"count_if(position = '{role}') AS {role}_games") for role in ROLES]


def champion_rates(store: Store) -> DataFrame:
    """Compute counts and rates per champion and patch, over matches with a known winner and patch.

    ``games_played`` counts picks and ``bans`` counts matches, so a champion banned by both teams is counted
    once. Pick and ban rates are relative to all of the patch's matches, with or without player rows. A
    champion that was banned but never picked has a null win rate.
    """
    matches_df = views.decided_matches(store).filter("patch_order IS NOT NULL")
    pick_counts_df = (
        views.picks(store)
        .filter("patch_order IS NOT NULL")
        .groupBy(*KEY_COLUMNS)
        .agg(*record("games_played"), *_role_counts())
    )
    ban_counts_df = (
        views.banned_champions(store.read_or_empty(TEAM_STATS))
        .join(matches_df, "match_id")
        .select(explode("banned").alias("champion_id"), "patch")
        .groupBy(*KEY_COLUMNS)
        .agg(count("*").alias("bans"))
    )
    counts_df = pick_counts_df.join(ban_counts_df, KEY_COLUMNS, "full").fillna(
        0, COUNT_COLUMNS + ROLE_COUNT_COLUMNS
    )
    return with_rates(
        counts_df, matches_df.groupBy("patch").agg(count("*").alias("matches"))
    )


def with_rates(counts_df: DataFrame, patch_totals_df: DataFrame) -> DataFrame:
    """Add win, pick and ban rates to ``counts_df``, using the ``matches`` per patch in ``patch_totals_df``."""
    return counts_df.join(patch_totals_df, "patch").selectExpr(
        *KEY_COLUMNS,
        *COUNT_COLUMNS,
        "try_divide(wins, games_played) AS winrate",
        "games_played / matches AS pickrate",
        "bans / matches AS banrate",
        *ROLE_COUNT_COLUMNS,
    )


def preserve_site_stats(computed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Carry the external site's statistics over from ``existing_df`` to the computed rows that replace it."""
    return _join_site_stats(computed_df, _select_site_stats(existing_df))


def _join_site_stats(computed_df: DataFrame, site_df: DataFrame) -> DataFrame:
    """Full outer join the computed and site statistics. Champions found only in the site data get zero counts."""
    return computed_df.join(site_df, KEY_COLUMNS, "full").fillna(
        0, COUNT_COLUMNS + ROLE_COUNT_COLUMNS
    )


def _replace(store: Store, df: DataFrame) -> DataFrame:
    return store.replace(COMPUTED_TABLE, with_surrogate_ids(df))


def _select_site_stats(df: DataFrame) -> DataFrame:
    return df.select(*KEY_COLUMNS, *SITE_COLUMNS).dropna("all", subset=SITE_COLUMNS)


def refresh_champion_patch_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild each champion's win, pick and ban rates per patch, and return them as written.

    The computed statistics are overwritten; those merged from the external site are preserved.
    """
    store = open_target(spark, data_dir, target)
    rebuilt_df = preserve_site_stats(
        champion_rates(store), store.read_or_empty(CHAMPION_PATCH_STATS)
    )
    return (
        _replace(store, rebuilt_df)
        .filter("games_played + bans > 0")
        .select(KEY_COLUMNS + COUNT_COLUMNS + RATE_COLUMNS)
    )


def merge_site_stats(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the external site's latest statistics into the site columns of the champion table.

    The computed statistics are left unchanged; they are only calculated if the table does not exist yet.
    Returns the written rows for champions that were picked or that appear in the site data.
    """
    store = open_target(spark, data_dir, target)
    if store.has(CHAMPION_PATCH_STATS):
        computed_df = store.read(CHAMPION_PATCH_STATS)
    else:
        computed_df = conform_to_schema(champion_rates(store), COMPUTED_TABLE)
    site_df = (
        store.read(SITE_STATS)
        .filter("kind = 'champion' AND patch IS NOT NULL")
        .withColumnRenamed("updated_at", "site_updated_at")
        .unionByName(
            _select_site_stats(store.read_or_empty(CHAMPION_PATCH_STATS)),
            allowMissingColumns=True,
        )
    )
    latest_site_df = latest_per_key(site_df, KEY_COLUMNS, "site_updated_at").select(
        *KEY_COLUMNS, *SITE_COLUMNS
    )
    merged_df = _replace(
        store, _join_site_stats(computed_df.drop(*SITE_COLUMNS), latest_site_df)
    )
    merged_df = merged_df.select(*KEY_COLUMNS, "games_played", "winrate", *SITE_COLUMNS)
    return merged_df.filter("games_played > 0").union(
        merged_df.filter("games_played = 0").join(site_df, KEY_COLUMNS, "left_semi")
    )


def champion_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each champion's picks per role and patch. ``other_games`` counts picks with an unrecognized role."""
    return (
        views.picks(Store(spark, data_dir))
        .filter("patch_order IS NOT NULL")
        .groupBy(*KEY_COLUMNS)
        .agg(
            *_role_counts(),
            count_if(~col("position").isin(*ROLES)).alias("other_games"),
        )
    )
