"""Champion and spell names. There is no lookup table for them, so they are inferred from the rows that have one."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, expr, lit

from matchloom.game import BAN_SLOTS
from matchloom.operators.keys import first_per_key, union_all
from matchloom.operators.skew import broadcast_if_small
from matchloom.schema import PLAYER_STATS, TEAM_STATS, Table, required
from matchloom.sources.store import FILE, LOCAL, Change, Store, open_target
from matchloom.workspace import run_concurrently, materialize


class NameColumn(NamedTuple):
    """A name column, its entity type, and the SQL expression for the corresponding id."""

    column: str
    kind: str
    id_sql: str


CHAMPION_NAME_COLUMN = NameColumn("champion_name", "champion", "champion_id")

NAME_COLUMNS = {
    PLAYER_STATS: [
        CHAMPION_NAME_COLUMN,
        NameColumn("summoner_1_name", "spell", "summoner_1_id"),
        NameColumn("summoner_2_name", "spell", "summoner_2_id"),
    ],
    TEAM_STATS: [
        NameColumn(
            f"ban_{slot}_name",
            "champion",
            f"IF(ban_{slot}_champion_id >= 1, ban_{slot}_champion_id, NULL)",
        )
        for slot in BAN_SLOTS
    ],
}

_CHAMPION_NAMES = Table(
    "champion_names", required("bigint", "named_id") + required("string", "name")
)

# Metadata key for the cached champion names: the player table revision they were built from, and their location.
_CHAMPION_NAMES_KEY = f"{LOCAL}champion_names"


def _unpivot_name_columns(df: DataFrame, name_columns: list[NameColumn]) -> DataFrame:
    stack_args = ", ".join(
        f"'{spec.column}', '{spec.kind}', {spec.id_sql}, {spec.column}"
        for spec in name_columns
    )
    return df.selectExpr(
        "id",
        FILE,
        f"stack({len(name_columns)}, {stack_args}) AS (column_name, kind, named_id, name)",
    )


def _most_common_names(unpivoted_df: DataFrame) -> DataFrame:
    """Return the most frequent ``name`` for each ``kind`` and ``named_id``, breaking ties lexicographically."""
    name_counts = (
        unpivoted_df.dropna(subset=["named_id", "name"])
        .groupBy("kind", "named_id", "name")
        .count()
    )
    return first_per_key(
        name_counts, ["kind", "named_id"], [desc("count"), "name"]
    ).drop("count")


def champion_names(store: Store) -> DataFrame:
    """Return ``named_id`` and ``name`` for every picked champion with a known name.

    The result is cached in the store, so the player table is rescanned only after it has changed. The cache is tracked
    in a metadata entry rather than as a table, so that jobs refreshing it concurrently do not conflict.
    """
    revision = store.revision(PLAYER_STATS)
    cached_revision, part = store.note(_CHAMPION_NAMES_KEY, (None, None))
    if cached_revision != revision:
        names_df = _most_common_names(
            _unpivot_name_columns(
                store.read_with_files(PLAYER_STATS), [CHAMPION_NAME_COLUMN]
            )
        )
        part = store.stage(_CHAMPION_NAMES, names_df).part
        store.commit(notes={_CHAMPION_NAMES_KEY: (revision, part)})
    return broadcast_if_small(store.staged(Change(_CHAMPION_NAMES, part, keeps=None)))


def fill_missing_names(
    df: DataFrame, name_columns: list[NameColumn], names_df: DataFrame
) -> DataFrame:
    """Fill null names in ``df`` from ``names_df``, which must have one ``name`` per ``kind`` and ``named_id``."""
    for spec in name_columns:
        lookup_df = names_df.filter(col("kind") == spec.kind).select("named_id", "name")
        df = (
            df.join(lookup_df, expr(f"{spec.id_sql} = named_id"), "left")
            .withColumn(spec.column, coalesce(spec.column, "name"))
            .drop("named_id", "name")
        )
    return df


def resolve_names(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Fill missing champion, ban and spell names with each id's most frequent name, and return the filled cells.

    Existing names are never overwritten, even if they are misspelled.
    """
    store = open_target(spark, data_dir, target)
    unpivoted_dfs = {
        table: _unpivot_name_columns(store.read_with_files(table), NAME_COLUMNS[table])
        for table in NAME_COLUMNS
    }
    # Materialize and count the lookup so that it can be broadcast, which avoids shuffling the wide tables.
    names_df = broadcast_if_small(
        materialize(_most_common_names(union_all(unpivoted_dfs.values())))
    )

    def get_filled_cells(table: Table) -> DataFrame:
        missing_df = unpivoted_dfs[table].filter("name IS NULL").drop("name")
        return missing_df.join(names_df, ["kind", "named_id"]).withColumn(
            "table_name", lit(table.name)
        )

    def stage_backfill(table: Table) -> Change:
        return store.stage_rewrite(
            table,
            get_filled_cells(table),
            lambda df: fill_missing_names(df, NAME_COLUMNS[table], names_df),
        )

    store.commit(*run_concurrently(spark, stage_backfill, NAME_COLUMNS))
    return union_all(map(get_filled_cells, NAME_COLUMNS)).selectExpr(
        "table_name", "id", "column_name", "name AS filled_name"
    )
