"""Training datasets: a CSV export with one row per game, and historical features from earlier patches."""

import uuid
from itertools import combinations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    map_from_entries,
    size,
    struct,
)

from matchloom.functions.matches import ban_ids
from matchloom.functions.rates import record
from matchloom.game import BAN_SLOTS, ROLES, SLOTS, TEAMS
from matchloom.operators.skew import MAX_BROADCAST_ROWS, broadcast_if_small
from matchloom.plans import views
from matchloom.schema import TEAM_STATS, Table, optional, required
from matchloom.sources.store import LOCAL, Store
from matchloom.workspace import materialize, create_scratch_folder

# First patch order of the default holdout set. Splitting by patch rather than at random evaluates a model
# the way it is used in production: on future patches in which the game has changed.
HOLDOUT_FROM = 16_000

_CHAMPION_COLUMNS = [f"team_{team}_{role}_champion" for team, role in SLOTS]
_SPELL_COLUMNS = [
    f"team_{team}_{role}_spell_{spell}" for team, role in SLOTS for spell in (1, 2)
]
_BAN_COLUMNS = [f"team_{team}_ban_{slot}" for team in TEAMS for slot in BAN_SLOTS]

GAME_VECTORS = Table(
    "game_vectors",
    required("string", "match_id")
    + optional("int", "patch_order")
    + required("bigint", *_CHAMPION_COLUMNS, *_SPELL_COLUMNS, *_BAN_COLUMNS)
    + required("int", "label"),
    key=("match_id",),
)

# Standard CSV: quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_CURRENT_EXPORT_KEY = f"{LOCAL}current_export"

# Whether any match id in the current export contains a line break. Only then is multiLine needed, which makes
# the files unsplittable.
_MULTILINE_EXPORT_KEY = f"{LOCAL}export_spans_lines"

_FACT_KEY = ["kind", "roles", "a", "b"]

# About 120 MB at 12 bytes per rate. For scale, 80 champions over 30 patches produce 3 million rates.
_MAX_BROADCAST_RATES = 10_000_000


def drafts_with_patch(store: Store) -> DataFrame:
    """Materialize the clean games with a known patch, keeping only the columns that draft models may use."""
    games_df = views.clean_games(store).filter("patch_order IS NOT NULL")
    return materialize(
        games_df.select(
            "match_id", "first_row", "patch_order", "patch", "champions", "label"
        )
    )


def split_by_patch(
    games_df: DataFrame, holdout_from: int
) -> tuple[DataFrame, DataFrame]:
    """Split games into those before patch order ``holdout_from`` and those from it on, dropping unknown patches."""
    return games_df.filter(col("patch_order") < holdout_from), games_df.filter(
        col("patch_order") >= holdout_from
    )


def game_vectors(store: Store) -> DataFrame:
    """Build one numeric row per clean game: champions, spells and bans (0 if missing), and the ``label``.

    Everything except the label is known before the game starts.
    """
    bans_df = (
        store.read_or_empty(TEAM_STATS)
        .select("id", "match_id", "team_id", ban_ids().alias("bans"))
        .groupBy("match_id")
        .agg(
            *(
                expr(
                    f"min_by(bans[{slot - 1}], IF(team_id = {team}, id, NULL)) AS team_{team}_ban_{slot}"
                )
                for team in TEAMS
                for slot in BAN_SLOTS
            )
        )
    )
    slots = range(len(SLOTS))
    return (
        views.clean_games(store, "summoner_1_id", "summoner_2_id")
        .join(bans_df, "match_id", "left")
        .selectExpr(
            "match_id",
            "patch_order",
            *(f"champions[{slot}]" for slot in slots),
            *(
                f"coalesce(summoner_{spell}_id[{slot}], 0)"
                for slot in slots
                for spell in (1, 2)
            ),
            *(f"coalesce({ban}, 0)" for ban in _BAN_COLUMNS),
            "label",
        )
        .toDF(*GAME_VECTORS.columns)
    )


def write_export(vectors_df: DataFrame, output: Store) -> None:
    """Write CSV files with headers to a new folder in ``output``, then commit it as the current export."""
    folder = f"{GAME_VECTORS.name}/{uuid.uuid4().hex}"
    observation = Observation()
    observed_df = vectors_df.observe(
        observation, count_if(col("match_id").rlike(r"[\r\n]")).alias("line_breaks")
    )
    observed_df.write.options(**_CSV_OPTIONS).csv(f"{output.root}/{folder}")
    output.commit(
        notes={
            _CURRENT_EXPORT_KEY: folder,
            _MULTILINE_EXPORT_KEY: observation.get["line_breaks"] > 0,
        }
    )


def current_export_path(output: Store) -> str:
    """Return the path of the current export, for tools that read the CSV files directly."""
    if (folder := output.note(_CURRENT_EXPORT_KEY)) is None:
        raise FileNotFoundError(f"no finished export in {output.root}")
    return f"{output.root}/{folder}"


def read_export(output: Store) -> DataFrame:
    """Read the current export with its declared schema, failing on malformed values."""
    reader = output.spark.read.schema(GAME_VECTORS.ddl).options(
        **_CSV_OPTIONS, multiLine=output.note(_MULTILINE_EXPORT_KEY, True)
    )
    return reader.csv(current_export_path(output), mode="FAILFAST").fillna(
        "", ["match_id"]
    )


def read_exported_drafts(output: Store) -> DataFrame:
    """Read the current export in the input schema of the draft models."""
    return read_export(output).select(
        "match_id", "patch_order", array(*_CHAMPION_COLUMNS).alias("champions"), "label"
    )


def export_training_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the clean games as CSV, one numeric draft vector per row, and read the export back.

    A rerun with the same ``output`` replaces the previous export only after the write completes.
    """
    output_store = Store(spark, output or create_scratch_folder(spark, "export").path)
    write_export(game_vectors(Store(spark, data_dir)), output_store)
    return read_export(output_store)


def draft_facts(games_df: DataFrame) -> DataFrame:
    """Explode each game into 20 fact rows per team: five champions, ten ally pairs and five lane matchups.

    A fact is keyed by its ``kind``, the index of its ``roles`` within that kind, and the champions ``a`` and ``b``.
    """
    team_size, facts = len(ROLES), []
    for team_index, team in enumerate(TEAMS):
        slots = range(team_index * team_size, (team_index + 1) * team_size)
        facts += [(team, "champion", 0, slot, slot) for slot in slots]
        facts += [
            (team, "synergy", roles_index, *pair)
            for roles_index, pair in enumerate(combinations(slots, 2))
        ]
        facts += [
            (team, "matchup", roles_index, slot, views.enemy_slot(slot))
            for roles_index, slot in enumerate(slots)
        ]
    structs_sql = ", ".join(f"struct{fact}" for fact in facts)
    return games_df.selectExpr(
        "*", f"inline(array({structs_sql})) AS (team_id, kind, roles, a, b)"
    ).selectExpr(
        "match_id",
        "team_id",
        "patch_order",
        "kind",
        "roles",
        "champions[a] AS a",
        "champions[b] AS b",
        "IF(team_id = 100, label, 1 - label) AS win",
    )


def draft_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean historical champion, ally pair and lane matchup win rates for every clean game.

    Rates use only clean games from strictly earlier patches, because rates from a game's own patch would leak
    its label. Unseen champions and pairs default to 0.5.
    """
    facts_df = draft_facts(drafts_with_patch(Store(spark, data_dir)))
    history_window = (
        Window.partitionBy(*_FACT_KEY)
        .orderBy("patch_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rate = F.sum("wins").over(history_window) / F.sum("games").over(history_window)
    return mean_historical_rates(
        facts_df,
        facts_df.groupBy(*_FACT_KEY, "patch_order")
        .agg(*record())
        .withColumn("rate", rate),
    )


def mean_historical_rates(facts_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Average ``rate`` per team and fact kind, given each fact's rate before each patch in ``rates_df``.

    The rates for all patches are collected into one map per fact. The resulting lookup table is bounded by the
    roster size and is broadcast, so facts are joined and partially aggregated without being shuffled.
    """
    rate_maps_df = materialize(
        rates_df.filter("rate IS NOT NULL")
        .groupBy(*_FACT_KEY)
        .agg(
            map_from_entries(collect_list(struct("patch_order", "rate"))).alias("rates")
        )
    )
    (max_patches,) = rate_maps_df.agg(F.max(size("rates"))).first()
    lookup_df = broadcast_if_small(
        rate_maps_df,
        min(MAX_BROADCAST_ROWS, _MAX_BROADCAST_RATES // (max_patches or 1)),
    )
    mean_cols = {
        f"{kind}_winrate": expr(
            f"avg(coalesce(rates[patch_order], 0.5)) FILTER (WHERE kind = '{kind}')"
        )
        for kind in ("champion", "synergy", "matchup")
    }
    return (
        facts_df.join(lookup_df, _FACT_KEY, "left")
        .groupBy("match_id", "team_id", "win")
        .agg(*(mean.alias(name) for name, mean in mean_cols.items()))
        .select("match_id", "team_id", *mean_cols, "win")
    )
