"""Compare each job that has an exact result with its reference SQL on four input datasets."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallygrid.plans.registry import JOBS
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None))
}

JOBS_REQUIRING_HISTORY = {
    "status_report_full_history",
    "status_report_by_blocks",
    "status_report_sql_entry",
    "status_report_case_insensitive",
    "status_report_as_of",
    "status_report_earlier_edition",
    "status_report_export",
    "status_report_from_files",
    "status_report_backfill_restart",
    "status_report_refresh",
    "consolidated_report_release",
}


@pytest.fixture(scope="module")
def runs(request, setting, any_input):
    """Run the selected jobs concurrently, since a single job would leave most cores idle."""
    session, data_dir = any_input
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    job_names = [
        params["name"] for params in selected_params if params["setting"] == setting
    ]

    def run_job(name):
        return JOBS[name](session, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(runs, setting, name):
    data_dir, futures = runs
    if setting == "silent" and name in JOBS_REQUIRING_HISTORY:
        assert "NO_ACTIVE_TRANSACTIONS" in str(futures[name].exception())
        return
    actual = futures[name].result()
    expected = run_sql(data_dir, STATEMENTS[name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0 or setting == "silent"
    assert_same_rows(actual, expected)
