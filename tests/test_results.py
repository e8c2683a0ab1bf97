"""Test every job with an exact result against its SQL or brute-force reference implementation."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from placemill.jobs import JOBS
from placemill.sources.tables import SCHEMAS
from tests.expected import EXACT_JOBS, expected_rows
from tests.support import Tables, add_rows, assert_same_rows, rows_of, session_settings


@pytest.fixture(scope="module")
def empty(tmp_path_factory) -> Tables:
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        add_rows(folder, name, [])
    return Tables(str(folder))


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs' rows.

    Small jobs spend most of their time in query planning, so several run concurrently.
    """

    def run_job(job, folder):
        return rows_of(JOBS[job](spark, folder))

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    codegen_settings = {
        "spark.sql.codegen.wholeStage": "true",
        "spark.sql.codegen.factoryMode": "FALLBACK",
    }
    with session_settings(spark, codegen_settings), ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["data"]).folder
            )
            for case in (item.callspec.params for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("data", ["awkward", "crawled", "empty"])
def test_job_returns_expected_rows(request, results, job, data):
    expected = expected_rows(job, request.getfixturevalue(data))
    assert (
        expected or data != "awkward"
    ), "the awkward tables should give every job work"
    assert_same_rows(results[job, data].result(), expected)
