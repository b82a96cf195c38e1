"""Role inference for drafts with missing or invalid positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchloom.functions.matches import has_valid_slot
from matchloom.models.roles import RoleModel
from matchloom.plans import views
from matchloom.plans.modelling.datasets import HOLDOUT_FROM
from matchloom.schema import PLAYER_STATS
from matchloom.sources.store import Store


def infer_draft_roles(
    spark: SparkSession, data_dir: str, holdout_from: int = HOLDOUT_FROM
) -> DataFrame:
    """Infer the role of every player in a five-player team, using only the team's champions and spells.

    The model is trained on valid slots from the patches before ``holdout_from``. Each role is assigned exactly once
    per team, and the stored ``position`` is returned alongside it.
    """
    store = Store(spark, data_dir)
    output_cols = ["id", "match_id", "team_id", "champion_id", "position"]
    players_df = store.read(PLAYER_STATS).select(
        *output_cols, "summoner_1_id", "summoner_2_id"
    )
    train_matches_df = views.matches(store).filter(col("patch_order") < holdout_from)
    model = RoleModel.fit(
        players_df.filter(has_valid_slot()).join(
            train_matches_df, "match_id", "left_semi"
        )
    )
    return model.assign(players_df).select(*output_cols, "role")
