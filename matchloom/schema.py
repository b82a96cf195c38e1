"""Schema definitions for all tables: columns, types, defaults, natural keys and parent tables.

Parquet does not enforce these constraints. The loaders and the checked updates enforce them from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from enum import Enum

from matchloom.game import (
    BAN_SLOTS,
    METRICS,
    RANKED_QUEUE,
    ROLES,
    SLOTS,
    timeline_column,
)

# Column type promotions that keep existing Parquet files readable.
_WIDENING_CASTS = {
    ("smallint", "int"),
    ("smallint", "bigint"),
    ("int", "bigint"),
    ("float", "double"),
}


class RuntimeDefault(Enum):
    """Defaults that are resolved at write time."""

    LOAD_TIME = "load time"


@dataclass(frozen=True)
class Field:
    """A column definition. ``default`` applies only when a row omits the column; an explicit null stays null."""

    name: str
    type: str
    required: bool = False
    default: int | str | RuntimeDefault | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. A non-null ``key`` is unique, and each row has a foreign key to a ``parent`` row.

    A ``journal`` table records a job's changes to other tables, so a restore must roll it back along with them.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    parent: Table | None = None
    journal: bool = False

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    @property
    def serial(self) -> bool:
        """Whether rows are assigned a serial ``id`` on insert."""
        return "id" in self.columns

    @property
    def data_fields(self) -> tuple[Field, ...]:
        """The fields that a source supplies: all except the serial id."""
        return tuple(field for field in self.fields if field.name != "id")

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.data_fields if field.required]

    def without(self, *columns: str) -> Table:
        """Return a copy of the table without the given columns."""
        return replace(
            self,
            fields=tuple(field for field in self.fields if field.name not in columns),
        )

    def widened(self, *fields: Field) -> Table:
        """Return a copy with ``fields`` merged in. An existing column is promoted to the given type if it is wider."""
        merged = {field.name: field for field in self.fields}
        for field in fields:
            existing = merged.setdefault(field.name, field)
            if (existing.type, field.type) in _WIDENING_CASTS:
                merged[field.name] = replace(existing, type=field.type)
        return replace(self, fields=tuple(merged.values()))

    def in_full_precision(self) -> Table:
        """Return a copy with 64-bit counts and rates, matching the output of the jobs that compute the table."""
        wider_types = {"int": "bigint", "float": "double"}
        return self.widened(
            *(
                Field(field.name, wider_types.get(field.type, field.type))
                for field in self.fields
            )
        )


def optional(
    type_: str, *names: str, default: int | str | RuntimeDefault | None = None
) -> tuple[Field, ...]:
    """Define nullable columns of one type."""
    return tuple(Field(name, type_, default=default) for name in names)


def required(type_: str, *names: str) -> tuple[Field, ...]:
    """Define non-nullable columns of one type."""
    return tuple(Field(name, type_, required=True) for name in names)


def audit_timestamps(*names: str) -> tuple[Field, ...]:
    """Define UTC timestamp columns that default to the load time."""
    return optional("timestamp_ntz", *names, default=RuntimeDefault.LOAD_TIME)


ID_FIELDS = required("bigint", "id")

# Collected tables.

MATCH_INFO = Table(
    "match_info",
    required("string", "match_id")
    + optional("bigint", "game_creation")
    + optional("int", "game_duration")
    + optional("string", "game_version")
    + optional("int", "queue_id", default=RANKED_QUEUE)
    + optional("int", "map_id")
    + optional("string", "game_mode", "game_type")
    + optional("smallint", "team_100_win")
    + optional(
        "smallint",
        "team_100_early_surrendered",
        "team_200_early_surrendered",
        default=0,
    )
    + audit_timestamps("collected_at")
    + optional("string", "region", "source_elo"),
    key=("match_id",),
)

TEAM_STATS = Table(
    "team_stats",
    ID_FIELDS
    + required("string", "match_id")
    + required("int", "team_id")
    + optional("bigint", *(f"ban_{slot}_champion_id" for slot in BAN_SLOTS))
    + optional("string", *(f"ban_{slot}_name" for slot in BAN_SLOTS)),
    key=("match_id", "team_id"),
    parent=MATCH_INFO,
)

PLAYER_STATS = Table(
    "player_stats",
    ID_FIELDS
    + required("string", "match_id")
    + required("int", "team_id")
    + required("string", "position")
    + required("bigint", "champion_id")
    + optional("string", "champion_name")
    + optional("int", "champ_level")
    + optional("bigint", "summoner_1_id", "summoner_2_id")
    + optional("int", "kills", "deaths", "assists")
    + optional(
        "int", "total_damage_dealt", "total_damage_to_champions", "total_damage_taken"
    )
    + optional(
        "int", "true_damage_dealt", "physical_damage_dealt", "magic_damage_dealt"
    )
    + optional("int", "gold_earned", "total_minions_killed", "neutral_minions_killed")
    + optional(
        "int", "vision_score", "wards_placed", "wards_killed", "vision_wards_bought"
    )
    + optional("int", "enemy_champion_immobilizations", default=0)
    + optional("smallint", "first_blood_kill", "first_tower_kill")
    + optional("int", "turret_kills", "inhibitor_kills")
    + optional("int", "largest_killing_spree", "largest_multi_kill", "killing_sprees")
    + optional("int", "double_kills", "triple_kills", "quadra_kills", "penta_kills")
    + optional("int", "lane_minions_first_10_min", "turret_plates_taken", "solo_kills")
    + optional(
        "string",
        "puuid",
        "player_name",
        "player_tagline",
        "summoner_1_name",
        "summoner_2_name",
    ),
    key=("match_id", "team_id", "position"),
    parent=MATCH_INFO,
)

MATCH_TIMELINE = Table(
    "match_timeline",
    ID_FIELDS
    + required("string", "match_id")
    + required("int", "minute")
    + optional(
        "int",
        *(
            timeline_column(team, role, metric)
            for metric in METRICS
            for team, role in SLOTS
        ),
    ),
    key=("match_id", "minute"),
    parent=MATCH_INFO,
)

MATCH_EVENTS = Table(
    "match_events",
    ID_FIELDS
    + required("string", "match_id", "event_type")
    + required("int", "timestamp_ms")
    + optional("int", "killer_id", "victim_id", "killer_team_id")
    + optional(
        "string",
        "monster_type",
        "monster_subtype",
        "building_type",
        "lane_type",
        "tower_type",
    )
    + optional("int", "team_id"),
    parent=MATCH_INFO,
)

COLLECTION_PROGRESS = Table(
    "collection_progress",
    ID_FIELDS + optional("string", "puuid") + audit_timestamps("processed_at"),
    key=("puuid",),
)

PATCHES = Table(
    "patches",
    required("string", "patch")
    + optional("date", "release_date")
    + optional("string", "data_version", "notes_url")
    + audit_timestamps("created_at"),
    key=("patch",),
)

# Player tables.

SUMMONERS = Table(
    "summoners",
    required("string", "puuid")
    + optional(
        "string", "player_name", "player_tagline", "current_tier", "current_rank"
    )
    + optional("int", "current_lp")
    + optional("int", "total_games_tracked", default=0)
    + audit_timestamps("first_seen_at", "last_seen_at", "last_updated_at"),
    key=("puuid",),
)

SUMMONER_ELO_HISTORY = Table(
    "summoner_elo_history",
    ID_FIELDS
    + required("string", "puuid", "patch")
    + optional("string", "tier", "rank")
    + optional("int", "lp")
    + audit_timestamps("recorded_at"),
    key=("puuid", "patch"),
    parent=SUMMONERS,
)

# Summary tables, which are loaded from legacy collectors or computed by jobs.

CHAMPION_MASTERY = Table(
    "champion_mastery",
    ID_FIELDS
    + required("string", "puuid")
    + required("bigint", "champion_id")
    + optional("int", "champion_level", "champion_points")
    + optional("bigint", "last_play_time")
    + optional("int", "tokens_earned", default=0)
    + audit_timestamps("updated_at"),
    key=("puuid", "champion_id"),
)

CHAMPION_PATCH_STATS = Table(
    "champion_patch_stats",
    ID_FIELDS
    + required("bigint", "champion_id")
    + required("string", "patch")
    + optional("int", "games_played", "wins", "bans", default=0)
    + optional("float", "winrate", "pickrate", "banrate")
    + optional("int", *(f"{role}_games" for role in ROLES), default=0)
    + audit_timestamps("updated_at")
    + optional("float", "site_winrate", "site_pickrate", "site_banrate")
    + optional("string", "site_grade")
    + optional("timestamp_ntz", "site_updated_at"),
    key=("champion_id", "patch"),
)

# Champion pair rows default to the region and tier that the statistics site reports on.
_PAIR_SOURCE_FIELDS = (
    optional("string", "region", default="kr")
    + optional("string", "tier", default="diamond_plus")
    + optional("string", "patch")
    + optional("string", "source", default="site")
    + audit_timestamps("updated_at")
)

CHAMPION_SYNERGIES = Table(
    "champion_synergies",
    ID_FIELDS
    + required("bigint", "champion_id")
    + required("string", "champion_name")
    + required("bigint", "ally_champion_id")
    + required("string", "ally_champion_name", "role", "ally_role")
    + optional("int", "games_played", "wins", default=0)
    + optional("float", "winrate")
    + _PAIR_SOURCE_FIELDS,
)

CHAMPION_MATCHUPS = Table(
    "champion_matchups",
    ID_FIELDS
    + required("bigint", "champion_id")
    + required("string", "champion_name")
    + required("bigint", "enemy_champion_id")
    + required("string", "enemy_champion_name", "role")
    + optional("int", "games_played", "wins", default=0)
    + optional("float", "winrate", "gold_diff", "kill_diff")
    + _PAIR_SOURCE_FIELDS,
)

SUMMONER_ROLE_STATS = Table(
    "summoner_role_stats",
    ID_FIELDS
    + required("string", "puuid", "role")
    + optional("int", "games", "wins", default=0),
    key=("puuid", "role"),
)

COLLECTION_STATS = Table(
    "collection_stats",
    required("string", "stat_key") + optional("string", "stat_value"),
    key=("stat_key",),
)

# Incoming tables. Ids follow arrival order, and redelivered rows are not deduplicated.

MASTERY_UPDATES = Table(
    "mastery_updates",
    ID_FIELDS
    + required("string", "puuid")
    + required("bigint", "champion_id")
    + optional("int", "champion_level", "champion_points")
    + optional("bigint", "last_play_time")
    + optional("int", "tokens_earned")
    + optional("timestamp_ntz", "updated_at"),
)

RANK_OBSERVATIONS = Table(
    "rank_observations",
    ID_FIELDS
    + required("string", "puuid", "patch")
    + optional("string", "tier", "rank")
    + optional("int", "lp")
    + optional("timestamp_ntz", "recorded_at"),
)

SITE_STATS = Table(
    "site_stats",
    ID_FIELDS
    + required("string", "kind")
    + required("bigint", "champion_id")
    + optional("string", "champion_name", "role")
    + optional("bigint", "other_champion_id")
    + optional("string", "other_champion_name", "other_role")
    + optional("int", "games_played", "wins")
    + optional(
        "float",
        "gold_diff",
        "kill_diff",
        "site_winrate",
        "site_pickrate",
        "site_banrate",
    )
    + optional("string", "site_grade", "region", "tier", "patch")
    + optional("timestamp_ntz", "updated_at"),
)

MATCH_FEED = Table(
    "match_feed",
    ID_FIELDS
    + required("timestamp_ntz", "received_at")
    + optional("string", "found_via", "payload"),
)

SOURCE_ROWS = Table(
    "source_rows",
    required("bigint", "row_no")
    + required("string", "table_name")
    + optional("string", "row_json"),
)

# Source rows from the collectors that also maintained summary tables and derived columns.
ARCHIVE_ROWS = replace(SOURCE_ROWS, name="archive_rows")

MATCH_CHILD_TABLES = (TEAM_STATS, PLAYER_STATS, MATCH_TIMELINE, MATCH_EVENTS)

# Columns that can be computed from other rows when those are complete. A store has them only after a load adds them.
DERIVED_FIELDS = {
    TEAM_STATS: optional("smallint", "first_blood", "first_tower", "first_inhibitor")
    + optional("smallint", "first_dragon", "first_herald", "first_baron")
    + optional(
        "int",
        "dragon_kills",
        "baron_kills",
        "tower_kills",
        "inhibitor_kills",
        "herald_kills",
        default=0,
    ),
    PLAYER_STATS: optional(
        "float", "damage_per_minute", "damage_taken_percentage", "gold_per_minute"
    )
    + optional("float", "team_damage_percentage", "kill_participation", "kda"),
    MATCH_TIMELINE: optional("int", "team_100_gold", "team_200_gold", "gold_diff"),
    MATCH_EVENTS: optional("int", "minute"),
}

# The tables that every store has, in dependency order (parents before children).
CORE_TABLES = (
    MATCH_INFO,
    TEAM_STATS,
    SUMMONERS,
    PLAYER_STATS,
    PATCHES,
    MATCH_TIMELINE,
    MATCH_EVENTS,
    COLLECTION_PROGRESS,
    SUMMONER_ELO_HISTORY,
)

SUMMARY_TABLES = (
    CHAMPION_MASTERY,
    CHAMPION_PATCH_STATS,
    CHAMPION_SYNERGIES,
    CHAMPION_MATCHUPS,
    SUMMONER_ROLE_STATS,
    COLLECTION_STATS,
)

# All tables and columns that a collector's database may contain.
COLLECTOR_TABLES = tuple(
    table.widened(*DERIVED_FIELDS.get(table, ()))
    for table in CORE_TABLES + SUMMARY_TABLES
)

INCOMING_TABLES = (
    MASTERY_UPDATES,
    RANK_OBSERVATIONS,
    SITE_STATS,
    MATCH_FEED,
    SOURCE_ROWS,
    ARCHIVE_ROWS,
)

TABLES = {table.name: table for table in CORE_TABLES + SUMMARY_TABLES + INCOMING_TABLES}


def get_child_tables(parent: Table) -> list[Table]:
    """Return the declared tables that have a foreign key to ``parent``."""
    return [
        table
        for table in TABLES.values()
        if table.parent and table.parent.name == parent.name
    ]
