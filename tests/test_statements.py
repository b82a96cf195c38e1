"""Test each job against its reference SQL on the sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchloom.catalog import discover_jobs
from matchloom.statements import get_job_sql
from tests.support import assert_tables_equal, query_duckdb

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, folder):
    """Yield a future for each selected job's result. On small tables, running jobs concurrently is much faster."""
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(lambda job: job(spark, folder).toArrow(), JOBS[name])
        for name in dict.fromkeys(selected_jobs)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(results, folder, name):
    assert_tables_equal(
        results[name].result(), query_duckdb(folder, get_job_sql(JOBS[name]))
    )
