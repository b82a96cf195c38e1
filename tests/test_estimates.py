"""Tests for the accuracy of approximate queries and for the collector's fetch plan."""

import numpy as np
import pytest

from matchloom.plans.ingame.timelines import approx_gold_percentiles
from matchloom.plans.modelling.drafting import approx_similar_drafts, covering_slot_sets
from matchloom.plans.players.collection import choose_games_to_collect
from matchloom.plans.players.reach import approx_active_players
from tests.support import query_duckdb_pandas, match, rows_of

DRAFTS_SQL = """-- uses: clean_picks
    SELECT match_id, patch_order >= 16000 AS recent, list(champion_id ORDER BY team_id, role) AS champions
    FROM clean_picks
    WHERE patch IS NOT NULL
    GROUP BY ALL
"""

DATED_PLAYERS_SQL = """-- uses: matches
    SELECT patch, patch_order, coalesce(region, '?') AS region, puuid
    FROM player_stats JOIN matches USING (match_id)
    WHERE puuid IS NOT NULL AND patch IS NOT NULL
"""

GOLD_VALUES_SQL = """
    SELECT split_part(name, '_', 3) AS role, minute, gold
    FROM (UNPIVOT match_timeline ON COLUMNS('_gold$') INTO NAME name VALUE gold)
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_every_slot_set_is_within_one_slot_of_a_covering_set():
    covering_masks = covering_slot_sets()
    for slots in range(1024):
        assert any(
            mask & slots == mask and (slots ^ mask).bit_count() <= 1
            for mask in covering_masks
        )
    assert 1023 in covering_masks and len(covering_masks) < 256


def test_approx_similar_drafts_are_within_one_slot_of_exact_nearest_neighbour(
    spark, folder
):
    drafts = query_duckdb_pandas(folder, DRAFTS_SQL).set_index("match_id")
    past = drafts.champions[~drafts.recent]
    recent = drafts.champions[drafts.recent]
    actual = rows_of(approx_similar_drafts(spark, folder))
    assert [match_id for match_id, *_ in actual] == sorted(recent.index)
    for match_id, neighbour_id, shared_slots in actual:
        assert shared_slots == (recent[match_id] == past[neighbour_id]).sum()
        assert (
            shared_slots
            >= (np.stack(past.to_list()) == recent[match_id]).sum(axis=1).max() - 1
        )


def test_approx_player_counts_are_within_tolerance(spark, folder):
    players = query_duckdb_pandas(folder, DATED_PLAYERS_SQL)
    actual = rows_of(approx_active_players(spark, folder).fillna("?"))
    assert [row[:2] for row in actual] == sorted(
        set(zip(players.patch, players.region))
    )
    for patch, region, row_count, estimate, cumulative_estimate in actual:
        region_rows = players[players.region == region]
        patch_rows = region_rows[region_rows.patch == patch]
        cumulative_rows = region_rows[
            region_rows.patch_order <= patch_rows.patch_order.max()
        ]
        assert row_count == len(patch_rows)
        assert (estimate, cumulative_estimate) == pytest.approx(
            (patch_rows.puuid.nunique(), cumulative_rows.puuid.nunique()), rel=0.03
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    gold_by_group = dict(
        list(
            query_duckdb_pandas(folder, GOLD_VALUES_SQL)
            .groupby(["role", "minute"])
            .gold
        )
    )
    actual = rows_of(approx_gold_percentiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(gold_by_group)
    for role, minute, sample_count, *estimates in actual:
        values = gold_by_group[role, minute]
        assert (
            sample_count == len(values)
            and estimates == sorted(estimates)
            and set(estimates) <= set(values)
        )
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            assert (values < estimate).sum() <= (quantile + 0.002) * sample_count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * sample_count - 1


def test_fetch_plan_has_no_duplicate_players(spark, folder):
    individual_puuids = set(
        query_duckdb_pandas(
            folder, "-- uses: individuals\nSELECT puuid FROM individuals"
        ).puuid
    )
    plan = choose_games_to_collect(spark, folder, games_per_request=100).toPandas()
    assert (
        plan.puuid.is_unique
        and set(plan.puuid) <= individual_puuids
        and plan.max_games.between(1, 100).all()
    )
    assert plan.empty == (not individual_puuids)
