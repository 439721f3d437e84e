"""Check that each job with reference SQL matches it exactly, avoids costly plan operators and has no side effects."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyline.catalog import JOBS
from tallyline.portable_sql import read_job_sql, get_sql_path
from tests.support import (
    NO_BROADCAST,
    bag,
    get_executed_plan,
    run_sql,
    settings,
    spark_types,
)

JOBS_WITH_SQL = [job for job in JOBS.values() if get_sql_path(job).exists()]
SESSION_ZONE_JOBS = (
    "timesheets_active_first_week",
    "usage_report_job",
    "nightly_report_job",
)


def settings_for(job, tables):
    """Return config overrides for edge-case data: no broadcasts, and a non-UTC zone unless the job depends on it."""
    time_zone = "UTC" if job.__name__ in SESSION_ZONE_JOBS else "America/Los_Angeles"
    return (
        {"spark.sql.session.timeZone": time_zone, **NO_BROADCAST}
        if tables == "awkward_dir"
        else {}
    )


def compare(session, job, tables, data_dir):
    expected = run_sql(data_dir, read_job_sql(job))
    assert expected.num_rows or tables == "empty_dir"
    with settings(session, settings_for(job, tables)):
        conf_before = session.conf.getAll
        result = job(session, data_dir)
        assert result.dtypes == list(zip(expected.column_names, spark_types(expected)))
        assert bag(result) == bag(expected)
        assert session.conf.getAll == conf_before
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython|InMemoryTableScan",
            get_executed_plan(result),
        )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently in separate sessions, since one small job leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for case in selected_cases:
        job, tables = case["job"], case["tables"]
        futures[job, tables] = pool.submit(
            compare, spark.newSession(), job, tables, request.getfixturevalue(tables)
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
