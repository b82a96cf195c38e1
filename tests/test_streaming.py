"""Test that streams produce the same tables across restarts, replays and different micro-batch boundaries."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException
from matchloom.plans.storage.integrity import audit_constraints
from matchloom.plans.storage.layout import cluster_tables
from matchloom.statements import get_job_sql
from matchloom.streaming.champion_totals import stream_champion_totals
from matchloom.streaming.collector import (
    collect_matches_stream,
    collect_watched_players_stream,
    start_collector,
)
from matchloom.streaming.drafts import stream_complete_drafts, stream_score_drafts
from matchloom.streaming.landing import Landing
from matchloom.streaming.monitor import stream_collection_monitor
from matchloom.streaming.ranks import (
    start_current_ranks,
    stream_current_ranks,
)
from tests.support import (
    SimulatedCrash,
    reference_auc,
    assert_tables_equal,
    query_duckdb,
    query_duckdb_pandas,
    make_lineup,
    match,
    rows_of,
    write_rows,
)


def crash_after_batch(monkeypatch, batch_number):
    """Crash a stream after batch ``batch_number`` (1-based) is committed to the store but before Spark checkpoints it."""
    original_start = Landing.start
    applied_batches = []

    def start_with_crash(self, rows, store, name, apply, mode="append"):
        def apply_then_crash(batch_df):
            apply(batch_df)
            applied_batches.append(name)
            if len(applied_batches) == batch_number:
                raise SimulatedCrash(name)

        return original_start(self, rows, store, name, apply_then_crash, mode)

    monkeypatch.setattr(Landing, "start", start_with_crash)


@pytest.mark.parametrize(
    "job",
    [
        stream_collection_monitor,
        stream_champion_totals,
        stream_current_ranks,
        stream_complete_drafts,
    ],
)
def test_batch_replay_is_idempotent(spark, awkward_dir, tmp_path, monkeypatch, job):
    crash_after_batch(monkeypatch, 2)
    with pytest.raises(StreamingQueryException):
        job(spark, awkward_dir, str(tmp_path), waves=3)
    resumed_df = job(spark, awkward_dir, str(tmp_path), waves=1)
    assert_tables_equal(
        resumed_df.toArrow(), query_duckdb(awkward_dir, get_job_sql(job))
    )


def test_streaming_draft_scores_predict_match_outcomes(spark, sample_dir):
    outcomes = query_duckdb_pandas(
        sample_dir,
        "-- uses: first_deliveries\nSELECT match_id, team_100_win FROM first_deliveries",
    )
    scored = stream_score_drafts(spark, sample_dir).toPandas().merge(outcomes)
    assert reference_auc(scored.team_100_win, scored.probability) > 0.65


def test_late_arriving_rows_with_lower_ids_are_processed(spark, tmp_path):
    picks = [
        {**row, "id": row_id} for row_id, row in enumerate(make_lineup("a"), start=1)
    ]
    observations = [
        {"id": row_id, "puuid": f"p{row_id}", "patch": "1.1"} for row_id in range(1, 11)
    ]
    data_dir = tmp_path / "data"
    target_dir = str(tmp_path / "target")
    for name, row_slice in {"first": slice(5, None), "second": slice(5)}.items():
        write_rows(
            data_dir / "player_stats.parquet" / name, "player_stats", picks[row_slice]
        )
        write_rows(
            data_dir / "rank_observations.parquet" / name,
            "rank_observations",
            observations[row_slice],
        )
        drafts_df = stream_complete_drafts(spark, str(data_dir), target_dir, waves=1)
        ranks_df = stream_current_ranks(spark, str(data_dir), target_dir, waves=1)
    assert (rows_of(drafts_df, "match_id"), ranks_df.count()) == ([("a",)], 10)
