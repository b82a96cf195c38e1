"""Model registry within a store: saved models, the serving model for each name, and the training run log."""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from matchloom.operators.keys import union_all
from matchloom.schema import Table, optional, required, audit_timestamps
from matchloom.sources import files
from matchloom.workspace import Scratch, run_concurrently, create_report_df

# Names under which the jobs register their models.
DRAFT_MODEL = "draft"
EARLY_GAME_MODEL = "early_game"

# With fewer games than this, a bootstrap confidence interval is too narrow to be reliable.
MIN_INTERVAL_GAMES = 100

MODEL_RUNS = Table(
    "model_runs",
    required("string", "model")
    + required("int", "run_no")
    + optional("int", "serving_run")
    + required("string", "location")
    + required("bigint", "train_games", "holdout_games")
    + optional("double", "log_loss", "current_log_loss", "train_log_loss", "penalty")
    + required("boolean", "promoted")
    + optional("double", "gain_low", "gain_high")
    + audit_timestamps("recorded_at"),
    key=("model", "run_no"),
)


class ModelRun(NamedTuple):
    """A training run. ``log_loss`` is the candidate's holdout loss, and ``current_log_loss`` is the serving model's.

    ``gain_low`` and ``gain_high`` are confidence bounds on ``current_log_loss - log_loss``, set only if the promotion
    decision required an interval.
    """

    location: str
    train_games: int
    holdout_games: int
    log_loss: float | None
    current_log_loss: float | None = None
    train_log_loss: float | None = None
    penalty: float | None = None
    promoted: bool = False
    gain_low: float | None = None
    gain_high: float | None = None


class ServingModel(NamedTuple):
    """The serialized serving model and the run that promoted it, if any."""

    document: str
    run_no: int | None
