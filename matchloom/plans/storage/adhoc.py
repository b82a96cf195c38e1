"""Ad hoc SQL queries over the tables of a store."""

import re
import threading
from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matchloom.functions.times import to_epoch_millis
from matchloom.plans import views
from matchloom.plans.games.detail import (
    match_detail,
    player_rates,
    team_shares,
    unnest_bans,
)
from matchloom.plans.ingame.events import team_summary
from matchloom.plans.ingame.timelines import team_gold
from matchloom.schema import MATCH_INFO
from matchloom.sources.store import Store

# Jobs whose columns are derived rather than stored. Each is registered as a view when a query references it.
DERIVED_VIEWS = (
    match_detail,
    player_rates,
    team_shares,
    unnest_bans,
    team_summary,
    team_gold,
)

# Temp views are session-scoped, so only one query at a time may have its views registered.
_temp_views_lock = threading.Lock()

GAMES_BY_TIER_SQL = """
    WITH chosen AS (
        SELECT match_id, source_elo, game_duration
        FROM match_info
        WHERE region = :region AND game_creation >= :from_ms AND game_creation < :until_ms
    ),
    per_tier AS (
        SELECT source_elo, count(*) AS games, 0 AS player_rows, 0 AS players, avg(game_duration) AS mean_duration
        FROM chosen
        GROUP BY source_elo
        UNION ALL
        SELECT source_elo, 0, count(*), count(DISTINCT puuid), NULL
        FROM player_stats JOIN chosen USING (match_id)
        GROUP BY source_elo
    )
    SELECT source_elo, sum(games) AS games, sum(player_rows) AS player_rows, sum(players) AS players,
           max(mean_duration) AS mean_duration
    FROM per_tier
    GROUP BY source_elo
"""


def run_sql(
    store: Store, query: str, parameters: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run a Spark SQL query with this store's tables, and no other store's, registered under their names.

    ``matches`` is the match table with ``patch``, ``patch_order`` and ``winner``, and the ``DERIVED_VIEWS`` are named
    after their jobs. ``:name`` markers are bound to ``parameters`` as literals, which are never parsed as SQL.

    Only queries are accepted, since Spark's own writes would bypass the constraints and the manifest. Any other
    statement raises ``ParseException``. The temp views are dropped as soon as the query has been analysed.
    Use ``sources.mutations`` to modify rows.
    """
    query = query.rstrip("; \t\r\n")
    store.spark._jsparkSession.sessionState().sqlParser().parseQuery(query)
    temp_views = {table.name: store.read(table) for table in store.tables()}
    tokens = set(re.findall(r"\w+", query.lower()))
    if "matches" in tokens and store.has(MATCH_INFO):
        temp_views["matches"] = views.matches(store)
    temp_views |= {
        job.__name__: job(store.spark, store.root)
        for job in DERIVED_VIEWS
        if job.__name__ in tokens
    }
    with _temp_views_lock, ExitStack() as cleanup:
        for name, df in temp_views.items():
            # The projection makes the view read-only: Spark allows writes through a view of a plain file scan.
            df.select("*").createOrReplaceTempView(name)
            cleanup.callback(store.spark.catalog.dropTempView, name)
        return store.spark.sql(query, args=dict(parameters or {}))


def adhoc_sql_query(
    spark: SparkSession,
    data_dir: str,
    region: str = "kr",
    start: datetime = datetime(2025, 6, 1),
    end: datetime = datetime(2025, 9, 1),
) -> DataFrame:
    """Return games, player rows, players and mean duration per tier for one region in ``[start, end)``."""
    parameters = {
        "region": region,
        "from_ms": to_epoch_millis(start),
        "until_ms": to_epoch_millis(end),
    }
    return run_sql(Store(spark, data_dir), GAMES_BY_TIER_SQL, parameters)
