"""Test role inference from champions and summoner spells."""

from matchloom.game import ROLES
from matchloom.plans.modelling.roles import infer_draft_roles
from tests.support import query_duckdb_pandas, match


def test_roles_are_unique_per_team_and_accurate_on_held_out_patches(spark, sample_dir):
    predictions = infer_draft_roles(spark, sample_dir).toPandas()
    full_teams_sql = "SELECT match_id, team_id FROM player_stats WHERE team_id IN (100, 200) GROUP BY ALL HAVING count(*) = 5"
    team_roles = predictions.groupby(["match_id", "team_id"]).role.agg(sorted)
    assert len(team_roles) == len(
        query_duckdb_pandas(sample_dir, full_teams_sql)
    ) and all(roles == sorted(ROLES) for roles in team_roles)
    held_out = query_duckdb_pandas(
        sample_dir,
        "-- uses: matches\nSELECT match_id FROM matches WHERE patch_order >= 16000",
    )
    held_out_predictions = predictions[predictions.position.isin(ROLES)].merge(held_out)
    assert (held_out_predictions.role == held_out_predictions.position).mean() > 0.98
