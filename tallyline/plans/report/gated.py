"""The report with quality gates: each result must pass validation before it is published and the next task runs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from tallyline.plans.report.questions import (
    TOP_N,
    get_top_locations,
    first_week_flags,
    location_device_counts,
)
from tallyline.plans.report.suites import (
    FIRST_WEEK_TASK,
    INPUT_TASK,
    LOCATION_DEVICE_TASK,
    TASKS,
    TOP_LOCATIONS_TASK,
    build_report_suites,
    apply_column_case,
)
from tallyline.quality.checks import Suite
from tallyline.quality.runner import validate
from tallyline.quality.verdicts import print_task_result
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable
from tallyline.sources.tables import create_literal_df, read_table
from tallyline.sources.workspace import resolve_job_dir


class TaskRun(NamedTuple):
    """The outcome of one task: passed (with its row count), failed (with the failed checks), or skipped."""

    task: str
    outcome: str
    row_count: int | None = None
    failures: Sequence[Row] = ()


def run_gated_report(
    events: DataFrame, output_dir: str, n: int = TOP_N, upper_case: bool = False
) -> list[TaskRun]:
    """Run the four tasks in order, stopping at the first failure. Write valid results to ``output_dir/<task>``."""
    steps = {
        TOP_LOCATIONS_TASK: lambda: get_top_locations(events, n),
        FIRST_WEEK_TASK: lambda: first_week_flags(events),
        LOCATION_DEVICE_TASK: lambda: location_device_counts(events),
    }
    suites = build_report_suites(n, upper_case)
    runs = [_validate_result(events, suites[INPUT_TASK])]
    for task, step in steps.items():
        if runs[-1].failures:
            break
        table = OutputTable(events.sparkSession, join_path(output_dir, task))
        with table.staging(apply_column_case(step(), upper_case)) as staged:
            runs.append(_validate_result(staged.read(), suites[task]))
            if not runs[-1].failures:
                table.replace(staged)
    return runs + [TaskRun(task, "skipped") for task in TASKS[len(runs) :]]


def gated_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inputs: Sequence[str] = ("usage_events", "usage_export"),
    upper_case: bool = False,
) -> DataFrame:
    """Run the gated report on each input table and log every task's outcome.

    A validation failure on one input does not block the others.
    """
    output_dir = resolve_job_dir(spark, output_dir, "gated-report")
    entries = []
    for name in inputs:
        print(f"Gated report on {name}")
        runs = run_gated_report(
            read_table(spark, data_dir, name),
            join_path(output_dir, name),
            upper_case=upper_case,
        )
        entries += [
            (name, task_id, run.outcome, run.row_count)
            for task_id, run in zip("abcd", runs, strict=True)
        ]
    log = OutputTable(spark, join_path(output_dir, "run_log"))
    log.replace(
        create_literal_df(
            spark,
            entries,
            "input_name string, task string, outcome string, row_count bigint",
        )
    )
    return log.read()


def _validate_result(result: DataFrame, suite: Suite) -> TaskRun:
    ordered = suite.task == TOP_LOCATIONS_TASK
    outcomes = validate(result, suite, ordered=ordered, with_row_count=True).collect()
    failures = [outcome for outcome in outcomes if not outcome.success]
    print_task_result(
        suite.task, failures, details=suite.explain(result.schema, ordered)
    )
    if failures:
        return TaskRun(suite.task, "failed", failures=failures)
    return TaskRun(suite.task, "passed", outcomes[0].row_count)
