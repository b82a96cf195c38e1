"""Test ratings, clustering and recommendations against their mathematical definitions."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from matchloom.plans.champions.strength import lane_strength_ratings
from matchloom.plans.players import recommendations
from matchloom.plans.players.ratings import player_skill_ratings
from matchloom.plans.players.recommendations import recommend_champions
from matchloom.plans.players.styles import cluster_player_styles
from tests.support import query_duckdb_pandas, match, rows_of

MASTERY_RANKS_SQL = """
    SELECT puuid, champion_id,
        row_number() OVER (PARTITION BY puuid ORDER BY coalesce(max(champion_points), 0) DESC, champion_id) = 2
            AND count(*) OVER (PARTITION BY puuid) >= 3 AS hidden
    FROM mastery_updates
    GROUP BY puuid, champion_id
"""

PLAYER_MEANS_SQL = """
    SELECT puuid, count(*), avg(kills), avg(deaths), avg(assists), avg(total_minions_killed), avg(vision_score)
    FROM player_stats
    WHERE puuid || kills || deaths || assists || total_minions_killed || vision_score IS NOT NULL
    GROUP BY puuid
    HAVING count(*) >= 5
"""


@pytest.mark.parametrize(
    "job",
    [
        lane_strength_ratings,
        player_skill_ratings,
        recommend_champions,
        cluster_player_styles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_skill_ratings_match_reference_elo(spark, awkward_dir):
    picks = query_duckdb_pandas(
        awkward_dir,
        "-- uses: slot_picks\nSELECT * FROM slot_picks WHERE patch IS NOT NULL",
    )
    ratings = defaultdict(lambda: 1500.0)
    game_counts = Counter()
    for _, patch_picks in picks.groupby("patch_order"):
        residuals = defaultdict(list)
        for rows in (
            list(game.itertuples())
            for _, game in patch_picks.groupby("match_id")
            if len(game) == 10
        ):
            team_ratings = {
                team: np.mean([ratings[r.puuid] for r in rows if r.team_id == team])
                for team in (100, 200)
            }
            for row in rows:
                expected = 1 / (
                    1
                    + 10
                    ** (
                        (team_ratings[300 - row.team_id] - team_ratings[row.team_id])
                        / 400
                    )
                )
                residuals[row.puuid].append(row.win - expected)
        for puuid in residuals.keys() - {None}:
            ratings[puuid] += 32 * np.mean(residuals[puuid])
            game_counts[puuid] += len(residuals[puuid])
    assert rows_of(player_skill_ratings(spark, awkward_dir)) == [
        (puuid, game_counts[puuid], pytest.approx(ratings[puuid], abs=1e-9))
        for puuid in sorted(game_counts)
    ]


def assert_strengths_balance(spark, folder):
    matchups = query_duckdb_pandas(
        folder,
        "-- uses: lanes\nSELECT * FROM lanes WHERE champion_id != enemy_champion_id",
    )
    ratings = {
        (role, champion): stats
        for role, champion, *stats in rows_of(lane_strength_ratings(spark, folder))
    }
    assert ratings.keys() == set(zip(matchups.role, matchups.champion_id))
    for (role, champion), champion_matchups in matchups.groupby(
        ["role", "champion_id"]
    ):
        games, wins, strength = ratings[role, champion]
        expected_wins = 2 * strength / (strength + 1) + sum(
            strength / (strength + ratings[role, enemy][2])
            for enemy in champion_matchups.enemy_champion_id
        )
        assert (games, wins, wins + 1) == (
            len(champion_matchups),
            champion_matchups.win.sum(),
            pytest.approx(expected_wins, rel=1e-10),
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_lane_strengths_satisfy_bradley_terry_equations(spark, request, tables):
    assert_strengths_balance(spark, request.getfixturevalue(tables))


def test_recommendations_exclude_known_champions_and_beat_popularity_baseline(
    spark, sample_dir
):
    masteries = query_duckdb_pandas(sample_dir, MASTERY_RANKS_SQL)
    held_out = masteries[masteries.hidden].set_index("puuid").champion_id
    known_champions = masteries[~masteries.hidden].groupby("puuid").champion_id.agg(set)
    popular_champions = masteries[~masteries.hidden].champion_id.value_counts().index

    recs = recommend_champions(spark, sample_dir).toPandas()
    assert set(recs.puuid) == set(held_out.index)
    for puuid, player_recs in recs.groupby("puuid"):
        assert (
            sorted(player_recs.place) == [1, 2, 3, 4, 5]
            and len(set(player_recs.champion_id) - known_champions[puuid]) == 5
        )
        assert list(player_recs.hit) == list(player_recs.champion_id == held_out[puuid])
    baseline_hits = sum(
        held_out[puuid]
        in [c for c in popular_champions if c not in known_champions[puuid]][:5]
        for puuid in held_out.index
    )
    assert recs.hit.sum() > 2 * baseline_hits


def test_recommendations_are_independent_of_block_size(spark, sample_dir, monkeypatch):
    expected = rows_of(recommend_champions(spark, sample_dir))
    monkeypatch.setattr(recommendations, "MAX_BLOCK_CELLS", 2_500)
    assert rows_of(recommend_champions(spark, sample_dir)) == expected


def test_styles_are_compact_clusters_of_player_means(spark, sample_dir):
    players = (
        cluster_player_styles(spark, sample_dir)
        .toPandas()
        .set_index("puuid")
        .sort_index()
    )
    styles = players.pop("style")
    assert np.allclose(
        players,
        query_duckdb_pandas(sample_dir, PLAYER_MEANS_SQL)
        .set_index("puuid")
        .sort_index(),
    )

    means = players.drop(columns="games")
    z_scores = (means - means.mean()) / means.std(ddof=0)
    squared_distances = (
        (z_scores.to_numpy()[:, None] - z_scores.groupby(styles).mean().to_numpy()) ** 2
    ).sum(axis=2)
    assert sorted(set(styles)) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == styles).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(styles)), styles].sum()
        <= (z_scores**2).to_numpy().sum() / 2
    )
