"""Tests that every job exactly matches its reference SQL statement and handles empty tables.

On small tables, single-threaded query planning dominates a job's runtime, so a fixture runs the jobs concurrently
and each test reports the result of one job.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from ledgerloom.catalog import jobs
from ledgerloom.sql_statements import load_statement, list_statement_names
from tests.comparison import assert_matches_sql
from tests.sample_data import MANY_PARTITIONS_CONF, settings, get_bound_jobs


def run_checks_concurrently(spark, folder, request) -> dict[str, Future]:
    def check_job(name):
        result_df = get_bound_jobs()[name](spark, folder)
        if name in list_statement_names():
            assert_matches_sql(result_df, load_statement(name), folder)
        else:
            assert result_df.collect() == []

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(check_job, name)
            for name in {test.callspec.params["name"] for test in selected_tests}
        }


@pytest.fixture(scope="module", params=["small", "rough"])
def outcomes(spark, request):
    with settings(spark, MANY_PARTITIONS_CONF if request.param == "rough" else {}):
        return run_checks_concurrently(
            spark, request.getfixturevalue(f"{request.param}_folder"), request
        )


@pytest.fixture(scope="module")
def outcomes_on_empty_tables(spark, empty_folder, request):
    return run_checks_concurrently(spark, empty_folder, request)


@pytest.mark.parametrize("name", list_statement_names())
def test_job_matches_reference_sql(outcomes, name):
    outcomes[name].result()


@pytest.mark.parametrize("name", jobs())
def test_job_handles_empty_tables(outcomes_on_empty_tables, name):
    outcomes_on_empty_tables[name].result()
