"""The end-to-end batch report: read the events, run the three queries, then validate and print the results."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyline.operators.grouping import union_by_name
from tallyline.plans.report import questions
from tallyline.plans.report.questions import TOP_N, ReportResults
from tallyline.plans.report.suites import (
    FIRST_WEEK_TASK,
    INPUT_TASK,
    LOCATION_DEVICE_TASK,
    TASKS,
    TOP_LOCATIONS_TASK,
    build_report_suites,
    apply_column_case,
)
from tallyline.quality import runner
from tallyline.quality.checks import Suite
from tallyline.quality.documents import load_suites, save_suite
from tallyline.quality.verdicts import failed_checks, print_task_result, summarize
from tallyline.session import DEFAULT_APP_NAME, open_session
from tallyline.sources.tables import register_events, table_path
from tallyline.sources.workspace import (
    checkpoint,
    resolve_job_dir,
    materialize,
    iter_concurrent_results,
)


class Task(NamedTuple):
    """A task's heading, the number of result rows to print, and its required input columns."""

    heading: str
    shown_rows: int
    needs: tuple[str, ...]


REPORT_TASKS = {
    INPUT_TASK: Task("a. The input", 0, ()),
    TOP_LOCATIONS_TASK: Task("b. Busiest locations", 20, ("location_id",)),
    FIRST_WEEK_TASK: Task(
        "c. Timesheets in a month's first week",
        50,
        ("company_id", "product_area", "created_at"),
    ),
    LOCATION_DEVICE_TASK: Task(
        "d. Events per location and device", 50, ("location_id", "device_os")
    ),
}


class Report(NamedTuple):
    """The full results of a run, and the check outcomes if it was validated."""

    answers: ReportResults
    outcomes: DataFrame | None


def launch_report(
    location: str,
    master: str | None = None,
    app_name: str = DEFAULT_APP_NAME,
    settings: Mapping[str, object] | None = None,
    **options,
) -> Report:
    """Get or create a Spark session with ``settings`` applied and call ``run_report``."""
    return run_report(open_session(master, app_name, settings), location, **options)


def run_report(
    spark: SparkSession,
    location: str,
    n: int = TOP_N,
    validate: bool = False,
    save_suites: bool = False,
    suite_dir: str | None = None,
    upper_case: bool = False,
) -> Report:
    """Run the report on the events at ``location``, leaving them registered as view T.

    ``validate`` checks the input and each result and prints the outcomes; failed checks do not stop the run.
    ``save_suites`` first writes the four standard suites to ``suite_dir``. Otherwise, the validation suites
    are loaded from ``suite_dir`` if it is given. Set ``upper_case`` for events with upper-case column
    names: the results and the standard suites then use upper-case names too.
    """
    events = register_events(spark, location)
    suites = build_report_suites(n, upper_case)
    if save_suites:
        suite_dir = resolve_job_dir(spark, suite_dir, "suites")
        for suite in suites.values():
            print(f"saved {save_suite(spark, suite, suite_dir)}")
    elif validate and suite_dir:
        suites = load_suites(spark, suite_dir, TASKS)
    return report_on(events, n, suites if validate else None, upper_case)


def report_on(
    events: DataFrame,
    n: int = TOP_N,
    suites: Mapping[str, Suite] | None = None,
    upper_case: bool = False,
) -> Report:
    """Run the four tasks concurrently and print their results in order, with check outcomes if ``suites`` is given.

    The tasks are independent. A task with missing input columns reports them, has no result, and fails all checks.
    """
    spark = events.sparkSession
    columns = {name.lower() for name in events.columns}
    missing = {
        task: [name for name in spec.needs if name not in columns]
        for task, spec in REPORT_TASKS.items()
    }
    steps = {
        INPUT_TASK: lambda: events,
        TOP_LOCATIONS_TASK: lambda: apply_column_case(
            checkpoint(questions.get_top_locations(events, n)), upper_case
        ),
        FIRST_WEEK_TASK: lambda: apply_column_case(
            materialize(questions.first_week_flags(events)), upper_case
        ),
        LOCATION_DEVICE_TASK: lambda: apply_column_case(
            materialize(questions.location_device_counts(events)), upper_case
        ),
    }

    def run_task(task: str) -> tuple[DataFrame | None, DataFrame | None, list[Row]]:
        result = None if missing[task] else steps[task]()
        if not suites:
            return result, None, []
        task_outcomes = _validate_result(
            spark, result, suites[task], ordered=task == TOP_LOCATIONS_TASK
        )
        return result, task_outcomes, failed_checks(task_outcomes)

    results, outcomes = [], []
    for task, (result, task_outcomes, failures) in zip(
        TASKS,
        iter_concurrent_results(spark, *[partial(run_task, task) for task in TASKS]),
    ):
        heading, num_rows, _ = REPORT_TASKS[task]
        if missing[task]:
            print(f"{heading}: cannot run without {', '.join(missing[task])}")
        elif num_rows:
            print(heading)
            result.show(num_rows, truncate=False)
        if suites:
            details = suites[task].explain(
                None if missing[task] else result.schema, task == TOP_LOCATIONS_TASK
            )
            print_task_result(task, failures, details=details)
        results.append(result)
        outcomes.append(task_outcomes)
    return Report(
        ReportResults(*results[1:]), union_by_name(outcomes) if suites else None
    )


def usage_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report and return the union of its three full results."""
    return run_report(spark, table_path(data_dir, "usage_events")).answers.stacked()


def validated_report_job(
    spark: SparkSession,
    data_dir: str,
    suite_dir: str | None = None,
    upper_case: bool = False,
) -> DataFrame:
    """Run the report with validation, save its four suites and return a validation summary per task."""
    events_path = table_path(data_dir, "usage_events")
    report = run_report(
        spark,
        events_path,
        validate=True,
        save_suites=True,
        suite_dir=suite_dir,
        upper_case=upper_case,
    )
    return summarize(report.outcomes)


def get_task_outcomes(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """Run the validated report on events that may be missing columns and return the outcomes of tasks 'a' to 'd'."""
    summary = summarize(report_on(events, n, build_report_suites(n)).outcomes)
    task_id = F.element_at(
        F.lit(list("abcd")),
        F.array_position(F.lit(list(TASKS)), F.col("task")).cast("int"),
    )
    outcome = (
        F.when(F.col("row_count").isNull(), "cannot_run")
        .when(F.col("passed"), "passed")
        .otherwise("failed")
    )
    return summary.select(
        task_id.alias("task"), outcome.alias("outcome"), "row_count", "failed_checks"
    )


def _validate_result(
    spark: SparkSession, result: DataFrame | None, suite: Suite, ordered: bool
) -> DataFrame:
    if result is None:
        return runner.build_cannot_run_outcomes(spark, suite)
    return checkpoint(
        runner.validate(result, suite, ordered=ordered, with_row_count=True)
    )
