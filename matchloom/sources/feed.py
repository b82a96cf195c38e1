"""Parse the collector's feed, where each row is one delivery containing a full match as a JSON object.

A delivery is valid if its payload is one complete JSON object with a string ``match_id``. Missing or mistyped
fields become null, missing arrays are treated as empty, and unknown fields are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from matchloom.functions.json_text import typed_variant_sql, parse_json_column
from matchloom.functions.matches import all_slots_filled, has_valid_slot, slot_index
from matchloom.game import METRICS, SLOTS, timeline_column
from matchloom.operators.keys import first_per_key
from matchloom.operators.slots import pivot_slots
from matchloom.schema import (
    MATCH_EVENTS,
    MATCH_INFO,
    PLAYER_STATS,
    TEAM_STATS,
    Field,
    Table,
    optional,
)
from matchloom.workspace import spread


def _entry_fields(table: Table) -> tuple[Field, ...]:
    return tuple(field for field in table.data_fields if field.name != "match_id")


MATCH_FIELDS = tuple(
    field for field in MATCH_INFO.fields if field.name != "collected_at"
)

# The arrays a payload may contain, mapped to the fields of their entries.
LIST_FIELDS = {
    "teams": _entry_fields(TEAM_STATS),
    "players": _entry_fields(PLAYER_STATS),
    "events": _entry_fields(MATCH_EVENTS),
    "frames": optional("int", "minute", "team_id")
    + optional("string", "position")
    + optional("int", *METRICS),
}

# The player fields that describe a draft pick.
PICK_FIELDS = tuple(field for field in LIST_FIELDS["players"] if field.required)


def parse(feed_df: DataFrame, **list_fields: Sequence[Field]) -> DataFrame:
    """Parse the match fields and the requested arrays from each payload, and rename ``id`` to ``delivery_id``.

    ``match_id`` is null if and only if the delivery is invalid, regardless of which arrays are requested. Other arrays
    and entry fields are syntax-checked but not materialized, which avoids most of the work on large payloads.
    """
    # Parsing entries directly as integers is several times faster than using variants, but a single mistyped
    # value fails the whole parse. Only those payloads are reparsed as variants and cast value by value.
    list_types = {
        name: _list_type(fields, keep_integers=True)
        for name, fields in list_fields.items()
    }
    parsed_df = parse_json_column(
        spread(feed_df, "id"), "payload", _payload_type(list_types), "quick"
    )
    # Variants cannot hold objects with duplicate keys. Such payloads fall back to the match fields without the arrays.
    attempts = ["quick"]
    for name, types in (
        {"careful": dict.fromkeys(list_fields, "variant"), "bare": {}}.items()
        if list_fields
        else ()
    ):
        all_failed_sql = " AND ".join(f"{attempt} IS NULL" for attempt in attempts)
        parsed_df = parsed_df.withColumn(
            "retried", expr(f"IF({all_failed_sql}, payload, NULL)")
        )
        parsed_df = parse_json_column(parsed_df, "retried", _payload_type(types), name)
        attempts.append(name)

    def match_field_sql(field: Field) -> str:
        return typed_variant_sql(
            f"coalesce({', '.join(f'{name}.{field.name}' for name in attempts)})",
            field.type,
        )

    def list_sql(name: str, fields: Sequence[Field]) -> str:
        fallback_sql = (
            f"try_cast(careful.{name} AS {_list_type(fields, keep_integers=False)})"
        )
        return f"""coalesce(
            transform(quick.{name}, entry -> {_typed_entry(fields, keep_integers=True)}),
            transform({fallback_sql}, entry -> {_typed_entry(fields, keep_integers=False)})
        )"""

    return parsed_df.selectExpr(
        "id AS delivery_id",
        *feed_df.drop("id").columns,
        *(f"{match_field_sql(field)} AS {field.name}" for field in MATCH_FIELDS),
        *(
            f"{list_sql(name, fields)} AS {name}"
            for name, fields in list_fields.items()
        ),
    )


def _payload_type(list_types: dict[str, str]) -> str:
    field_types = {field.name: "variant" for field in MATCH_FIELDS} | list_types
    return f"struct<{', '.join(f'{name}: {type_}' for name, type_ in field_types.items())}>"


def _is_variant(field: Field, keep_integers: bool) -> bool:
    # The JSON parser coerces any value to text for a string field, so strings are always parsed as variants.
    return field.type == "string" or not keep_integers


def _list_type(fields: Sequence[Field], keep_integers: bool) -> str:
    field_ddls = (
        f"{field.name}: {'variant' if _is_variant(field, keep_integers) else field.type}"
        for field in fields
    )
    return f"array<struct<{', '.join(field_ddls)}>>"


def _typed_entry(fields: Sequence[Field], keep_integers: bool) -> str:
    def field_sql(field: Field) -> str:
        field_ref = f"entry.{field.name}"
        return (
            typed_variant_sql(field_ref, field.type)
            if _is_variant(field, keep_integers)
            else field_ref
        )

    return f"struct({', '.join(f'{field_sql(field)} AS {field.name}' for field in fields)})"


def first_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Deduplicate by ``match_id``, keeping the earliest valid delivery of each match."""
    valid_df = deliveries_df.filter("match_id IS NOT NULL").drop("payload")
    return first_per_key(valid_df, ["match_id"], ["delivery_id"])


def explode_entries(
    matches_df: DataFrame, list_column: str, *keep_columns: str
) -> DataFrame:
    """Explode ``list_column`` into one row per entry, with ``match_id``, ``keep_columns`` and ``entry_no``."""
    exploded_df = matches_df.select(
        "match_id", *keep_columns, posexplode(list_column).alias("entry_no", "entry")
    )
    return exploded_df.select("match_id", *keep_columns, "entry_no", "entry.*")


def build_timeline_rows(matches_df: DataFrame, *keep_columns: str) -> DataFrame:
    """Pivot frames into timeline rows. If a slot and minute has duplicate frames, all values come from the first."""
    metric_exprs = (
        f"{metric}[{slot}] AS {timeline_column(team, role, metric)}"
        for metric in METRICS
        for slot, (team, role) in enumerate(SLOTS)
    )
    frames_df = explode_entries(matches_df, "frames", *keep_columns).filter(
        has_valid_slot() & col("minute").isNotNull()
    )
    group_columns = ["match_id", *keep_columns, "minute"]
    pivoted_df = pivot_slots(
        frames_df.withColumn("slot", slot_index()), group_columns, "entry_no", METRICS
    )
    return pivoted_df.selectExpr(*group_columns, "first_row AS entry_no", *metric_exprs)


def extract_drafts(matches_df: DataFrame) -> DataFrame:
    """Return ``match_id``, ``delivery_id`` and per-slot ``champions`` for matches with all ten slots filled."""
    picks_df = explode_entries(matches_df, "players", "delivery_id").filter(
        has_valid_slot() & col("champion_id").isNotNull()
    )
    picks_df = picks_df.withColumns(
        {"slot": slot_index(), "champions": col("champion_id")}
    )
    lineups_df = pivot_slots(
        picks_df, ["match_id", "delivery_id"], "entry_no", ["champions"]
    )
    return lineups_df.filter(all_slots_filled("champions")).drop("first_row")
