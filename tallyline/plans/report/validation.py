"""Validate the report's input and results, per task or per arrival date of new data."""

from collections import ChainMap
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.usage import arrival_date
from tallyline.operators.grouping import group_counts, union_by_name
from tallyline.plans.report import questions
from tallyline.plans.report.questions import TOP_N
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
from tallyline.quality.documents import (
    load_suite_files,
    load_suites,
    save_suite,
    get_suite_path,
)
from tallyline.quality.runner import validate
from tallyline.quality.stored import validate_location
from tallyline.quality.verdicts import report_outcomes, summarize, validate_and_announce
from tallyline.sources.files import join_path, exists
from tallyline.sources.outputs import OutputTable
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import checkpoint, resolve_job_dir, run_concurrently


def validate_tasks(
    datasets: Mapping[str, DataFrame],
    suites: Mapping[str, Suite],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run each task's suite on its dataset in a single job, then print and return the outcomes."""
    # Only the top-locations result is ordered, and only it can be missing a group (one whose events have no location).
    task_options = {
        TOP_LOCATIONS_TASK: {
            "ordered": True,
            "slices_of": datasets.get(FIRST_WEEK_TASK),
        }
    }
    task_outcomes = [
        validate(
            dataset,
            suites[task],
            by=by,
            with_row_count=True,
            **task_options.get(task, {})
        )
        for task, dataset in datasets.items()
    ]
    outcomes = checkpoint(union_by_name(task_outcomes))
    explanations = [
        suites[task].explain(df.schema, task == TOP_LOCATIONS_TASK)
        for task, df in datasets.items()
    ]
    report_outcomes(outcomes, datasets, by, details=ChainMap(*explanations))
    return outcomes


def validate_input_schema(
    spark: SparkSession, data_dir: str, upper_case: bool = False
) -> DataFrame:
    """Validate that the events have the seven expected column types before they are queried."""
    events = read_table(spark, data_dir, "usage_events")
    return validate_and_announce(
        events, build_report_suites(upper_case=upper_case)[INPUT_TASK]
    )


def validate_top_locations(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Validate the top-locations result: columns, row count, keys and sort order."""
    result = questions.top_locations(spark, data_dir, n)
    return validate_and_announce(
        checkpoint(result), build_report_suites(n)[TOP_LOCATIONS_TASK], ordered=True
    )


def validate_first_week_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the Timesheets flags: expected columns and one row per company."""
    result = questions.timesheets_active_first_week(spark, data_dir)
    return validate_and_announce(result, build_report_suites()[FIRST_WEEK_TASK])


def validate_location_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the location and device counts: expected columns, one row per pair and positive counts."""
    result = questions.events_by_location_device(spark, data_dir)
    return validate_and_announce(result, build_report_suites()[LOCATION_DEVICE_TASK])


def revalidate_new_data(
    spark: SparkSession,
    data_dir: str,
    suite_dir: str | None = None,
    upper_case: bool = False,
) -> DataFrame:
    """Validate the feed and its derived results against the saved suites, per arrival date.

    Suites missing from ``suite_dir`` are saved first; existing ones are used unchanged. All dates are
    validated in the same passes by grouping on the arrival date.
    """
    suite_dir = resolve_job_dir(spark, suite_dir, "suites")
    for suite in build_report_suites(upper_case=upper_case).values():
        if not exists(spark, get_suite_path(suite_dir, suite.task)):
            save_suite(spark, suite, suite_dir)
    group_cols = ["arrival_date"]
    feed = read_table(spark, data_dir, "usage_feed").select("*", arrival_date())
    results = [
        apply_column_case(result, upper_case)
        for result in questions.compute_results(feed, by=group_cols)
    ]
    datasets = dict(zip(TASKS, (feed, *results), strict=True))
    return summarize(
        validate_tasks(datasets, load_suites(spark, suite_dir, TASKS), group_cols),
        group_cols,
    )


def validate_files_with_saved_suites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the events and two location tables with upper-case columns, and validate them against saved suites.

    The table sorted by id is not a top-N result, so it demonstrates that suite's row count and order checks failing.
    """
    output_dir, suites = resolve_job_dir(
        spark, output_dir, "validated-files"
    ), build_report_suites(upper_case=True)
    events = apply_column_case(
        read_table(spark, data_dir, "usage_events"), upper_case=True
    )
    tables = {
        name: OutputTable(spark, join_path(output_dir, name))
        for name in ("events", "all_by_id", "top_list")
    }
    counts_by_id = group_counts(
        events.filter("LOCATION_ID IS NOT NULL"), ["LOCATION_ID"], "TOTAL_COUNT"
    ).orderBy("LOCATION_ID")
    run_concurrently(
        spark,
        lambda: tables["events"].replace(events),
        lambda: tables["all_by_id"].replace(counts_by_id),
    )
    counts_desc = (
        tables["all_by_id"]
        .read()
        .orderBy("TOTAL_COUNT", "LOCATION_ID", ascending=[False, True])
    )
    tables["top_list"].replace(counts_desc.limit(TOP_N))

    input_suite_path, top_suite_path = (
        save_suite(spark, suites[task], output_dir)
        for task in (INPUT_TASK, TOP_LOCATIONS_TASK)
    )
    saved_suites = load_suite_files(
        spark,
        {
            "events": input_suite_path,
            "all_by_id": top_suite_path,
            "top_list": top_suite_path,
        },
    )
    outcomes = union_by_name(
        validate_location(spark, table.path, saved_suites[name])
        for name, table in tables.items()
    )
    return outcomes.withColumnRenamed("task", "dataset").drop("expectation_type")
