"""Infer each player's role in a team from their champion and summoner spells.

Each player gets a naive Bayes score for each role. Taking the best role per player could assign a role twice, so each
team gets the highest-scoring of the 120 permutations of the five roles. A player who fits no role gets the one left.
"""

from collections.abc import Mapping
from itertools import permutations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    ln,
    size,
    sort_array,
    struct,
)

from matchloom.functions.matches import has_valid_team
from matchloom.game import ROLES
from matchloom.operators.keys import top_per_key
from matchloom.operators.skew import broadcast_if_small
from matchloom.workspace import materialize

# Additive smoothing: added to the count of every feature value in every role to avoid zero probabilities.
PRIOR_PSEUDOCOUNT = 0.5

# Scores are scaled to integers so that equally good assignments tie exactly.
_LOG_PROB_SCALE = 1_000_000

_INPUT_COLUMNS = ["champion_id", "summoner_1_id", "summoner_2_id"]


def _role_features() -> dict[str, Column]:
    return {
        "champion": col("champion_id"),
        "spells": sort_array(array("summoner_1_id", "summoner_2_id")),
    }


class RoleModel(NamedTuple):
    """Naive Bayes role model with one lookup table per feature, mapping each value to its log count in each role."""

    evidence: Mapping[str, DataFrame]

    @classmethod
    def fit(cls, players_df: DataFrame) -> "RoleModel":
        """Fit on player rows whose ``position`` is a role. Roles are equally frequent, so no class prior is needed."""
        counts_df = materialize(
            players_df.withColumns(_role_features())
            .groupBy(*_role_features(), "position")
            .count()
        )
        smoothed_counts = (
            expr(f"sum(IF(position = '{role}', count, 0))") + PRIOR_PSEUDOCOUNT
            for role in ROLES
        )
        log_counts = array(
            *((ln(count) * _LOG_PROB_SCALE).cast("bigint") for count in smoothed_counts)
        )
        return cls(
            {
                feature: materialize(
                    counts_df.groupBy(feature).agg(
                        log_counts.alias(f"{feature}_points")
                    )
                )
                for feature in _role_features()
            }
        )

    def assign(self, players_df: DataFrame) -> DataFrame:
        """Return the rows of teams with exactly five players, each with a ``role``. Existing positions are ignored."""
        team_size = len(ROLES)
        team_key = ["match_id", "team_id"]
        features_df = players_df.filter(has_valid_team()).withColumns(_role_features())
        for feature, lookup_df in self.evidence.items():
            features_df = features_df.join(
                broadcast_if_small(lookup_df), feature, "left"
            )
        score_exprs = (
            " + ".join(
                f"coalesce({feature}_points[{role}], 0)" for feature in self.evidence
            )
            for role in range(team_size)
        )
        role_scores = array(*map(expr, score_exprs)).alias("fit")
        player_row = struct(*players_df.columns).alias("row")
        # Sort members by champion and spells first, so ids only break ties between players with identical choices.
        member = struct(*_INPUT_COLUMNS, "id", role_scores, player_row)
        assignments_sql = ", ".join(
            f"array{assignment}" for assignment in permutations(range(team_size))
        )
        total_score_sql = " + ".join(
            f"members[{index}].fit[deal[{index}]]" for index in range(team_size)
        )
        return (
            # Six rows are enough to reject an oversized team, so limit each team before the shuffle.
            top_per_key(
                features_df.select(*team_key, "id", member.alias("member")),
                team_key,
                ["id"],
                team_size + 1,
            )
            .groupBy(team_key)
            .agg(sort_array(collect_list("member")).alias("members"))
            .filter(size("members") == team_size)
            .selectExpr(
                "members",
                f"array_max(transform(array({assignments_sql}), deal -> struct({total_score_sql}, deal))).deal AS deal",
            )
            .selectExpr("deal", "posexplode(members.row) AS (place, row)")
            .selectExpr("row.*", f"array{ROLES}[deal[place]] AS role")
        )
