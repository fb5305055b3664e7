"""Test every job end to end on empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.twins import run_reference_query
from tillhouse.registry import get_all_jobs
from tillhouse.sql_twins import list_query_names

JOBS = get_all_jobs()
JOBS_WITH_REFERENCE_QUERY = [name for name in list_query_names() if name in JOBS]

# These jobs report on tables or columns, so they return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    **{name: 1 for name in JOBS if name.startswith("validate_")},
    "order_field_conflicts": 26,
    "raw_column_profile": 87,
    "warehouse_expectations": 16,
    "warehouse_full_refresh": 10,
    "warehouse_incremental_refresh": 4,
    "warehouse_refresh_restart": 10,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' jobs concurrently, since no single job is large enough to use all cores."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def run_job(name: str, source_dir: str):
        return JOBS[name](spark, source_dir).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["source"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["source"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["empty_source"])
@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(results, name, source):
    assert results[name, source].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
