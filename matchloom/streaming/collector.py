"""Streaming ingestion of new games from the landing zone.

Games routinely arrive months late, so there is no watermark. Games are deduplicated against the stream's keyed state
(see ``memory``), and each batch is written to all tables in a single commit.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    explode_outer,
    expr,
    greatest,
    monotonically_increasing_id,
    size,
)
from pyspark.sql.streaming import StreamingQuery

from matchloom.operators.constraints import next_id, orphan_counts
from matchloom.operators.keys import first_per_key, union_all, exclude_existing_keys
from matchloom.operators.numbering import with_row_numbers
from matchloom.schema import (
    COLLECTION_PROGRESS,
    MATCH_EVENTS,
    MATCH_FEED,
    MATCH_INFO,
    MATCH_TIMELINE,
    PLAYER_STATS,
    TEAM_STATS,
    Table,
    optional,
    required,
)
from matchloom.sources import feed
from matchloom.sources.store import LOCAL, Store, open_target
from matchloom.streaming.landing import DEFAULT_BACKFILL_CHUNKS, Landing, backfill
from matchloom.streaming.memory import (
    KnownKeys,
    KeyedStreamState,
    StagedBatch,
    read_stored_keys,
)
from matchloom.workspace import Scratch, run_concurrently

_DELIVERY_FIELDS = required("bigint", "delivery_id") + required(
    "timestamp_ntz", "received_at"
)

# Maps each child table to the payload array that populates it.
_LIST_NAME_BY_TABLE = {
    TEAM_STATS: "teams",
    PLAYER_STATS: "players",
    MATCH_EVENTS: "events",
    MATCH_TIMELINE: "frames",
}

# Lineage of each collected game: its source stream and delivery, and the id block allocated to it in each child table.
COLLECTED_GAMES = Table(
    "collected_games",
    required("string", "match_id")
    + _DELIVERY_FIELDS
    + optional("int", "watched_players")
    + required("string", "stream")
    + required(
        "bigint", "id_block", *(f"{table.name}_id" for table in _LIST_NAME_BY_TABLE)
    ),
    journal=True,
)

FEED_QUARANTINE = Table(
    "feed_quarantine", _DELIVERY_FIELDS + optional("string", "found_via", "payload")
)

# Natural keys of the orphan rows in each keyed child table, which new games must not duplicate.
_ORPHAN_KEY_TABLES = {
    table: Table(
        f"{table.name}_orphans",
        tuple(field for field in table.fields if field.name in table.key),
    )
    for table in _LIST_NAME_BY_TABLE
    if table.key
}


class _TableState(NamedTuple):
    """Cached metadata for a table with serial ids, as of a given ``revision``."""

    revision: str
    next_id: int
    has_orphans: bool

    def after(self, num_ids: int) -> "_TableState":
        return self._replace(next_id=self.next_id + num_ids)


class ParsedBatch(NamedTuple):
    """A batch's parsed ``deliveries``, its new ``games`` and their ``count``, and the rows to append to each table."""

    store: Store
    deliveries: DataFrame
    games: DataFrame
    count: int
    additions: dict[Table, DataFrame]
    states: dict[Table, _TableState]

    def stage(self, extra_rows: Mapping[Table, DataFrame]) -> StagedBatch:
        """Stage the batch's additions and ``extra_rows`` for a single commit."""
        changes = self.store.stage_all({**self.additions, **extra_rows})
        metadata = {
            _state_metadata_key(table): state._replace(
                revision=self.store.revision(table, changes[table])
            )
            for table, state in self.states.items()
        }
        return StagedBatch(list(changes.values()), metadata)


class Collector:
    """Ingests each new game from its first parseable delivery, and quarantines malformed deliveries.

    Array entries with a missing required value or a duplicate natural key are dropped. The players through whom
    games were found are marked as processed. With a ``watch_list`` of puuids, only games that include a watched
    player are ingested, and no player is marked as processed, because their match history may be incomplete.

    Micro-batches do not read the stored tables: known keys come from the stream's state, and the next ids from the
    previous batch. A table is read only on the first run, or after another job has modified it.
    """

    def __init__(
        self, store: Store, watch_list: DataFrame | None = None, name: str | None = None
    ):
        self.name = name or ("collector" if watch_list is None else "watched_collector")
        self._store = store
        self._watch_list = watch_list
        self._keys = {"match_id": [MATCH_INFO], "delivery_id": [FEED_QUARANTINE]}
        if watch_list is None:
            self._keys["puuid"] = [COLLECTION_PROGRESS]

    def start(self, landing: Landing) -> StreamingQuery:
        """Start ingesting deliveries from the landing zone."""
        df = landing.read(self._store.spark, MATCH_FEED)
        return KeyedStreamState(self._store, self.name, self._keys).start(
            landing, df, self._sightings(df), self._stage
        )

    def ingest(
        self,
        feed_rows: DataFrame,
        extra_rows_fn: Callable[[int], Mapping[Table, DataFrame]] | None = None,
    ) -> None:
        """Ingest deliveries in batch mode as a single commit, deduplicating against the keys in the stored tables.

        ``extra_rows_fn`` takes the number of new games and returns extra rows to append in the same commit.
        """
        self._stage(
            feed_rows, read_stored_keys(self._store, self._keys), extra_rows_fn
        ).commit(self._store)

    def take_in(
        self, feed_rows: DataFrame, known_games: DataFrame, scratch: Scratch
    ) -> ParsedBatch:
        """Parse deliveries and build the rows for games whose ``match_id`` is not in ``known_games``."""
        states = dict(
            zip(
                _LIST_NAME_BY_TABLE,
                run_concurrently(
                    self._store.spark, self._table_state, _LIST_NAME_BY_TABLE
                ),
            )
        )
        deliveries = scratch.table(
            feed.parse(feed_rows, **feed.LIST_FIELDS)
            .withColumn("payload", expr("IF(match_id IS NULL, payload, NULL)"))
            .withColumn("copy_no", monotonically_increasing_id())
        )
        games = self._new_games(
            deliveries.filter("match_id IS NOT NULL"), known_games, scratch
        )
        num_games, max_len = games.agg(
            F.count("*"), F.max(greatest(*map(size, _LIST_NAME_BY_TABLE.values())))
        ).first()
        # Allocate each game a block of ids sized to the longest array in the batch. This leaves gaps, but keeps
        # the ids in arrival order without sorting the entries.
        block_size = max_len or 0
        first_ids = (
            f"{states[table].next_id} + game_no * {block_size} AS {table.name}_id"
            for table in _LIST_NAME_BY_TABLE
        )
        games = games.selectExpr(
            "*", f"'{self.name}' AS stream", f"{block_size} AS id_block", *first_ids
        )
        additions = {
            MATCH_INFO: games.withColumn("collected_at", col("received_at")),
            **{
                table: self._child_rows(table, games, state)
                for table, state in states.items()
            },
            COLLECTED_GAMES: games,
        }
        next_states = {
            table: state.after(num_games * block_size)
            for table, state in states.items()
        }
        return ParsedBatch(
            self._store, deliveries, games, num_games, additions, next_states
        )

    def collected(self) -> DataFrame:
        """Return the stored games ingested by any run of this stream, joined with their match columns."""
        games = self._store.read_or_empty(COLLECTED_GAMES).filter(
            col("stream") == self.name
        )
        return games.join(self._store.read_or_empty(MATCH_INFO), "match_id")

    def _sightings(self, feed_rows: DataFrame) -> DataFrame:
        """Extract the deduplication keys that each delivery inserts if they do not already exist."""
        malformed_id = "IF(match_id IS NULL, delivery_id, NULL) AS delivery_id"
        if self._watch_list is None:
            return feed.parse(feed_rows).selectExpr(
                "match_id", malformed_id, "nvl2(match_id, found_via, NULL) AS puuid"
            )
        return (
            feed.parse(feed_rows, **feed.LIST_FIELDS)
            .withColumn("puuid", explode_outer("players.puuid"))
            .join(
                self._watch_list.selectExpr("puuid", "true AS watched"), "puuid", "left"
            )
            .selectExpr("IF(watched, match_id, NULL) AS match_id", malformed_id)
        )

    def _stage(
        self,
        feed_rows: DataFrame,
        known: KnownKeys,
        extra_rows_fn: Callable[[int], Mapping[Table, DataFrame]] | None = None,
    ) -> StagedBatch:
        with Scratch(self._store.spark) as scratch:
            batch = self.take_in(
                feed_rows.select(MATCH_FEED.columns), known["match_id"], scratch
            )
            malformed = (
                batch.deliveries.filter("match_id IS NULL")
                .select(FEED_QUARANTINE.columns)
                .distinct()
            )
            extra_rows = {
                FEED_QUARANTINE: exclude_existing_keys(
                    malformed, known["delivery_id"], ["delivery_id"]
                )
            }
            if self._watch_list is None:
                state = self._table_state(COLLECTION_PROGRESS)
                extra_rows[COLLECTION_PROGRESS] = _build_new_player_progress(
                    batch.deliveries, known["puuid"], state, scratch
                )
                batch.states[COLLECTION_PROGRESS] = state.after(
                    extra_rows[COLLECTION_PROGRESS].count()
                )
            return batch.stage(
                {**extra_rows, **(extra_rows_fn(batch.count) if extra_rows_fn else {})}
            )

    def _table_state(self, table: Table) -> _TableState:
        store = self._store
        revision = self._store.revision(table)
        if (cached_state := store.note(_state_metadata_key(table))) and cached_state[
            0
        ] == revision:
            return _TableState(*cached_state)
        rows = store.read_or_empty(table)
        has_orphans = False
        if table in _ORPHAN_KEY_TABLES:
            missing_matches = orphan_counts(
                rows, store.read_or_empty(MATCH_INFO), MATCH_INFO.key
            )
            if has_orphans := not missing_matches.isEmpty():
                store.replace(
                    _ORPHAN_KEY_TABLES[table],
                    rows.join(missing_matches, "match_id", "left_semi"),
                )
        return _TableState(revision, next_id(rows), has_orphans)

    def _new_games(
        self, valid_deliveries: DataFrame, known_games: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the first qualifying delivery of each new game, with a ``game_no`` assigned in arrival order.

        Deduplication runs on a few key columns only, so it does not shuffle the large arrays.
        """
        candidates = valid_deliveries.select("match_id", "delivery_id", "copy_no")
        if self._watch_list is not None:
            candidates = (
                valid_deliveries.select(
                    *candidates.columns,
                    explode(array_distinct("players.puuid")).alias("puuid"),
                )
                .join(self._watch_list, "puuid", "left_semi")
                .groupBy(candidates.columns)
                .agg(F.count("*").alias("watched_players"))
            )
        new_keys = exclude_existing_keys(
            feed.first_deliveries(candidates), known_games, MATCH_INFO.key
        )
        numbered_keys = with_row_numbers(
            new_keys.drop("match_id"), ["delivery_id"], "game_no", scratch, start=0
        )
        return valid_deliveries.join(numbered_keys.drop("delivery_id"), "copy_no")

    def _child_rows(
        self, table: Table, games: DataFrame, state: _TableState
    ) -> DataFrame:
        """Build the rows to append to a child table for the new games."""
        first_id_col = f"{table.name}_id"
        if table == MATCH_TIMELINE:
            rows = feed.build_timeline_rows(games, first_id_col)
        else:
            rows = feed.explode_entries(
                games, _LIST_NAME_BY_TABLE[table], first_id_col
            ).dropna(subset=table.required)
            rows = first_per_key(rows, table.key, ["entry_no"]) if table.key else rows
        if state.has_orphans:
            # A new game's keys can only collide with orphan rows that were stored before their parent match.
            rows = rows.join(
                self._store.read(_ORPHAN_KEY_TABLES[table]),
                list(table.key),
                "left_anti",
            )
        return rows.withColumn("id", col(first_id_col) + col("entry_no"))


def _build_new_player_progress(
    deliveries: DataFrame, known: DataFrame, state: _TableState, scratch: Scratch
) -> DataFrame:
    """Build a progress row for each player not in ``known``, from the first parseable delivery found via them."""
    players = deliveries.filter(
        "match_id IS NOT NULL AND found_via IS NOT NULL"
    ).selectExpr("delivery_id", "found_via AS puuid", "received_at AS processed_at")
    new_players = exclude_existing_keys(
        first_per_key(players, ["puuid"], ["delivery_id"]), known, ["puuid"]
    )
    return with_row_numbers(
        new_players, ["delivery_id"], "id", scratch, start=state.next_id
    )


def _state_metadata_key(table: Table) -> str:
    return f"{LOCAL}collector:{table.name}"


def start_collector(
    store: Store, landing: Landing, watch_list: DataFrame | None = None
) -> StreamingQuery:
    """Start ingesting deliveries from the landing zone, optionally only those with a player on ``watch_list``."""
    return Collector(store, watch_list).start(landing)


def collect_matches_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    waves: int = DEFAULT_BACKFILL_CHUNKS,
) -> DataFrame:
    """Stream the feed into the match tables, and return the ingested games with their row counts per child table.

    The result covers all runs into the same ``target``, so it is unaffected by restarts and replays.
    """
    store = open_target(spark, data_dir, target)
    collector = Collector(store)
    backfill(store, collector.name, store.read(MATCH_FEED), collector.start, waves)

    tables = {
        "team": TEAM_STATS,
        "player": PLAYER_STATS,
        "timeline": MATCH_TIMELINE,
        "event": MATCH_EVENTS,
    }
    child_rows = union_all(
        store.read_or_empty(table).selectExpr("match_id", "id", f"'{kind}' AS kind")
        for kind, table in tables.items()
    )
    count_exprs = (
        expr(
            f"count_if(kind = '{kind}' AND id >= {table.name}_id AND id < {table.name}_id + id_block) {kind}_rows"
        )
        for kind, table in tables.items()
    )
    return (
        collector.collected()
        .join(child_rows, "match_id", "left")
        .groupBy(
            "match_id", "delivery_id", "collected_at", "game_duration", "team_100_win"
        )
        .agg(*count_exprs)
    )


def collect_watched_players_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    watch_list: DataFrame | None = None,
    waves: int = DEFAULT_BACKFILL_CHUNKS,
) -> DataFrame:
    """Stream only the games that include a watched player into the match tables, and return those games.

    ``watch_list`` must have a ``puuid`` column. It defaults to the players already marked as processed at startup.
    """
    store = open_target(spark, data_dir, target)
    collector = Collector(
        store, store.read(COLLECTION_PROGRESS) if watch_list is None else watch_list
    )
    backfill(store, collector.name, store.read(MATCH_FEED), collector.start, waves)
    return collector.collected().select(
        "match_id", "delivery_id", "received_at", "watched_players"
    )
