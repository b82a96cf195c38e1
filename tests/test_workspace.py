"""Test that scratch tables are kept while in scope and deleted afterwards."""

import pytest
from matchloom.sources import files
from matchloom.workspace import run_concurrently, materialize, temporary_results
from tests.support import SimulatedCrash


def materialize_single_file(spark) -> str:
    return files.from_uri(materialize(spark.range(1, numPartitions=1)).inputFiles()[0])


def test_temporary_results_are_deleted_only_when_their_own_context_exits(spark):
    with temporary_results(spark):
        with temporary_results(spark):
            inner_paths = run_concurrently(
                spark, lambda _: materialize_single_file(spark), range(2)
            )
        outer_path = materialize_single_file(spark)
        assert [files.exists(spark, path) for path in (*inner_paths, outer_path)] == [
            False,
            False,
            True,
        ]
    assert not files.exists(spark, outer_path)
    assert files.exists(spark, materialize_single_file(spark))


def test_temporary_results_are_deleted_on_error_and_earlier_results_are_kept(spark):
    earlier_path = materialize_single_file(spark)
    with pytest.raises(SimulatedCrash), temporary_results(spark):
        temporary_path = materialize_single_file(spark)
        raise SimulatedCrash
    assert (files.exists(spark, earlier_path), files.exists(spark, temporary_path)) == (
        True,
        False,
    )
