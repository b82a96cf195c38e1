"""Batch scoring with saved models, and scheduled retraining."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matchloom.functions.matches import predicted_winner
from matchloom.models.draft import DraftTrainer, fit_champion_odds, fit_side_prior
from matchloom.models.metrics import measure
from matchloom.models.pipelines import train_model
from matchloom.models.registry import DRAFT_MODEL, Registry
from matchloom.operators.keys import union_all, exclude_existing_keys
from matchloom.plans import views
from matchloom.plans.modelling import datasets
from matchloom.schema import (
    ID_FIELDS,
    MATCH_FEED,
    Table,
    optional,
    required,
    audit_timestamps,
)
from matchloom.sources import feed
from matchloom.sources.store import Change, Store, open_target
from matchloom.streaming.collector import Collector
from matchloom.workspace import Scratch, run_concurrently, create_report_df

BASELINES = {"side_prior": fit_side_prior, "champion_odds": fit_champion_odds}

REFRESH_STAGES = Table(
    "refresh_stages",
    required("string", "cycle", "stage")
    + required("int", "attempt")
    + required("bigint", "games")
    + optional("double", "auc")
    + audit_timestamps("finished_at"),
    key=("cycle", "stage"),
)

# Deliveries already processed by a refresh cycle, so that the next cycle parses only new ones.
REFRESHED_DELIVERIES = Table("refreshed_deliveries", ID_FIELDS, journal=True)


def score_table(model_name: str) -> Table:
    """Return the table definition for a model's latest scores. ``label`` holds the outcome, if provided."""
    fields = (
        required("string", "match_id")
        + required("double", "probability")
        + required("int", "predicted_winner")
    )
    return Table(
        f"{model_name}_scores", fields + optional("int", "label"), key=("match_id",)
    )


def write_scores(
    store: Store, model_names: Sequence[str], drafts_df: DataFrame
) -> DataFrame:
    """Score ``drafts_df`` with each named serving model, overwrite its score table, and return all written rows."""
    registry = Registry(store)

    def stage_scores(name: str) -> Change:
        # Round to nine decimals so that floating-point error cannot break a tie.
        scores_df = (
            registry.load_serving(name)
            .score(drafts_df)
            .select("*", predicted_winner(F.round("probability", 9)))
        )
        return store.stage(score_table(name), scores_df, replace=True)

    store.commit(*run_concurrently(store.spark, stage_scores, model_names))
    return union_all(
        store.read(score_table(name)).select(lit(name).alias("model"), "*")
        for name in model_names
    )


def score_new_matches(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    models: Sequence[str] = tuple(BASELINES),
) -> DataFrame:
    """Score every game with a complete draft in the feed of ``data_dir``, using each of the named models.

    The serving models are loaded from the target's registry. A baseline that is not served yet is first fitted on
    all clean games and published.
    """
    store = open_target(spark, data_dir, target)
    registry = Registry(store)
    with Scratch(spark) as scratch:
        if missing_baselines := [
            name for name in models if name in BASELINES and not registry.serving(name)
        ]:
            games_df = scratch.table(
                views.clean_games(store).select("champions", "label")
            )
            for name in missing_baselines:
                registry.publish(name, BASELINES[name](games_df))
        deliveries_df = feed.parse(store.read(MATCH_FEED), players=feed.PICK_FIELDS)
        drafts_df = scratch.table(
            feed.extract_drafts(feed.first_deliveries(deliveries_df))
        )
        return write_scores(store, models, drafts_df).drop("label")


class ModelRefresh:
    """One scheduled ``cycle`` of the collect, export, train and score pipeline.

    Each stage reads the previous stage's output and is checkpointed on completion. Rerunning a cycle after a
    pause or failure resumes from its first incomplete stage.

    ``kind`` selects one of ``pipelines.KINDS`` instead of the default logistic model. If ``confidence`` is set, the
    new model is promoted only if its gain is statistically significant.
    """

    def __init__(
        self,
        store: Store,
        cycle: str,
        holdout_from: int = datasets.HOLDOUT_FROM,
        kind: str | None = None,
        confidence: float | None = None,
    ):
        self._store = store
        self._cycle = cycle
        self._holdout_from = holdout_from
        self._kind = kind
        self._confidence = confidence

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run one attempt, to the end or through stage ``stop_after``, and return the cycle's completed stages."""
        stages = {
            "collect": self._collect,
            "export": self._export,
            "train": self._train,
            "score": self._score,
        }
        attempt = self._begin_attempt()
        completed_stages = {row.stage for row in self._finished().collect()}
        for name, run_stage in stages.items():
            if name not in completed_stages:
                run_stage(attempt)
            if name == stop_after:
                break
        return self._finished().select("stage", "attempt", "games", "auc")

    def _begin_attempt(self) -> int:
        last_cycle, attempt = self._store.note("refresh_attempt", (None, 0))
        attempt = attempt + 1 if last_cycle == self._cycle else 1
        self._store.commit(notes={"refresh_attempt": (self._cycle, attempt)})
        return attempt

    def _finished(self) -> DataFrame:
        return self._store.read_or_empty(REFRESH_STAGES).filter(
            col("cycle") == self._cycle
        )

    def _line(
        self, stage: str, attempt: int, game_count: int, auc: float | None = None
    ) -> DataFrame:
        row = (self._cycle, stage, attempt, game_count, auc)
        return create_report_df(
            self._store.spark, [row], REFRESH_STAGES.without("finished_at").ddl
        )

    def _collect(self, attempt: int) -> None:
        """Ingest new deliveries and checkpoint the stage in the same commit, since a retry would find no new games."""
        new_df = exclude_existing_keys(
            self._store.read(MATCH_FEED),
            self._store.read_or_empty(REFRESHED_DELIVERIES),
            ["id"],
        )
        Collector(self._store).ingest(
            new_df,
            lambda game_count: {
                REFRESH_STAGES: self._line("collect", attempt, game_count),
                REFRESHED_DELIVERIES: new_df,
            },
        )

    def _export(self, attempt: int) -> None:
        datasets.write_export(datasets.game_vectors(self._store), self._store)
        self._store.append(
            REFRESH_STAGES,
            self._line("export", attempt, datasets.read_export(self._store).count()),
        )

    def _train(self, attempt: int) -> None:
        registry = Registry(self._store)
        with Scratch(self._store.spark) as scratch:
            games_df = scratch.table(datasets.read_exported_drafts(self._store))
            train_df, holdout_df = datasets.split_by_patch(games_df, self._holdout_from)
            model = (
                train_model(train_df, self._kind)
                if self._kind
                else DraftTrainer(train_df, scratch).fit()
            )
            location = registry.save(DRAFT_MODEL, model)
            registry.promote_if_better(
                DRAFT_MODEL, location, holdout_df, model.train_games, self._confidence
            )
        self._store.append(
            REFRESH_STAGES, self._line("train", attempt, model.train_games)
        )

    def _score(self, attempt: int) -> None:
        _, holdout_df = datasets.split_by_patch(
            datasets.read_exported_drafts(self._store), self._holdout_from
        )
        metrics = measure(
            write_scores(self._store, [DRAFT_MODEL], holdout_df), by="model"
        ).first()
        game_count, auc = (metrics.games, metrics.auc) if metrics else (0, None)
        self._store.append(
            REFRESH_STAGES, self._line("score", attempt, game_count, auc)
        )


def scheduled_model_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cycle: str = "first",
    pause_after: str | None = "export",
    kind: str | None = None,
    confidence: float | None = None,
) -> DataFrame:
    """Run one refresh cycle, and return its stages with the attempt that completed each and its game count.

    By default the cycle runs in two attempts, as if data preparation and training were scheduled separately:
    the first stops after ``pause_after``, and the second resumes using only the state persisted in the store.
    """
    root = open_target(spark, data_dir, target).root
    if pause_after:
        ModelRefresh(Store(spark, root), cycle, kind=kind, confidence=confidence).run(
            stop_after=pause_after
        )
    return ModelRefresh(
        Store(spark, root), cycle, kind=kind, confidence=confidence
    ).run()
