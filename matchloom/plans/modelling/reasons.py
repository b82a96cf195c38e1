"""Model explainability: attribute each prediction to the ten picks in the draft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, when

from matchloom.game import SLOTS
from matchloom.models.attribution import slot_contributions
from matchloom.models.pipelines import CHAMPIONS_PER_TERM, train_model
from matchloom.plans.modelling.datasets import (
    HOLDOUT_FROM,
    drafts_with_patch,
    split_by_patch,
)
from matchloom.sources.store import Store


def explain_draft_predictions(
    spark: SparkSession,
    data_dir: str,
    kind: str = "interaction",
    holdout_from: int = HOLDOUT_FROM,
) -> DataFrame:
    """Compute each holdout pick's contribution to its own team's log odds under a model of the given ``kind``.

    The model is trained on the earlier patches. A pick's ``contribution`` is its ``strength`` (the champion's effect
    in an empty draft) plus its ``fit`` (interactions with the other nine picks). For an additive model, ``fit`` is 0.
    """
    train_df, holdout_df = split_by_patch(
        drafts_with_patch(Store(spark, data_dir)), holdout_from
    )
    contributions_df = slot_contributions(
        train_model(train_df, kind), holdout_df, CHAMPIONS_PER_TERM[kind]
    )
    team, role = (get(lit(list(values)), col("slot")) for values in zip(*SLOTS))
    sign = when(team == 100, 1).otherwise(-1)
    return contributions_df.select(
        "match_id",
        team.alias("team_id"),
        role.alias("role"),
        "champion_id",
        (sign * col("contribution")).alias("contribution"),
        (sign * col("alone")).alias("strength"),
        (sign * (col("contribution") - col("alone"))).alias("fit"),
    )
