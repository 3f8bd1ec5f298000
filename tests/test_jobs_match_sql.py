"""Test that each job with reference SQL returns exactly the same rows as its query."""

import pytest

from apron.jobs import discover_jobs
from tests.comparing import assert_same_rows, run_duckdb_query, get_reference_sql
from tests.side_by_side import get_selected_names, run_concurrently

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def stated_results(request, spark, input_dir):
    def run_job(name: str):
        return JOBS_WITH_SQL[name](spark, input_dir).toArrow()

    return run_concurrently(run_job, get_selected_names(request))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(input_dir, stated_results, name):
    expected = run_duckdb_query(input_dir, get_reference_sql(JOBS_WITH_SQL[name]))
    assert expected.num_rows > 0
    assert_same_rows(stated_results[name].result(), expected)
