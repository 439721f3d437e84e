"""A reusable daily aggregate of the events that serves the standard report queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.time import first_week_of_month, in_utc_date_range
from tallyline.functions.usage import arrival_date, event_date, is_timesheets
from tallyline.operators.grouping import group_flag
from tallyline.plans.report.questions import (
    FIRST_WEEK_FLAG,
    TOP_N,
    ReportResults,
    get_top_locations_from_counts,
)
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable, date_of
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import resolve_job_dir


def summarize_by_day(events: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count all events and Timesheets events per UTC date, company, location and device, keeping null keys."""
    # Group by location first so that, if the aggregation spills, its output order compresses well.
    summary = events.groupBy(
        "location_id", event_date(), "company_id", "device_os", *by
    ).agg(
        F.count("*").alias("total_events"),
        F.count_if(is_timesheets()).alias("timesheet_events"),
    )
    keys = ["event_date", "company_id", "location_id", "device_os"]
    return summary.select(*keys, "total_events", "timesheet_events", *by)


def compute_results_from_summary(summary: DataFrame, n: int = TOP_N) -> ReportResults:
    """Compute the three report results from the summary. They match those computed from the raw events."""
    used_in_first_week = (F.col("timesheet_events") > 0) & first_week_of_month(
        "event_date"
    )
    return ReportResults(
        get_top_locations_from_counts(summary, n),
        group_flag(summary, ["company_id"], used_in_first_week, FIRST_WEEK_FLAG),
        summary.groupBy("location_id", "device_os").agg(
            F.sum("total_events").alias("total_events")
        ),
    )


def daily_usage_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the daily summary and the report results derived from it.

    Writes the ``summary`` and ``answers`` tables and returns the summary.
    """
    output_dir = resolve_job_dir(spark, output_dir, "daily-summary")
    summary = _load_or_build_summary(spark, data_dir, output_dir, refresh=True)
    OutputTable(spark, join_path(output_dir, "answers")).replace(
        compute_results_from_summary(summary).stacked()
    )
    return summary


def report_from_daily_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Return the three report results for the events and the feed combined, reading the feed incrementally.

    The events are summarized on the first run. Each run adds the feed's new arrival dates to the
    ``feed_summary`` table and recomputes the latest stored partition, which may have been incomplete.
    """
    output_dir = resolve_job_dir(spark, output_dir, "daily-summary")
    history = _load_or_build_summary(spark, data_dir, output_dir, refresh=False)
    feed_summary = OutputTable(
        spark, join_path(output_dir, "feed_summary"), partition_by="arrival_date"
    )
    stored_dates = sorted(set(map(date_of, feed_summary.file_sizes())))
    feed = read_table(spark, data_dir, "usage_feed")
    if stored_dates:
        feed = feed.filter(
            in_utc_date_range(
                F.col("received_at"), date.fromisoformat(stored_dates[-1]), date.max
            )
        )
    updates = summarize_by_day(feed.select("*", arrival_date()), by=["arrival_date"])
    feed_summary.swap(
        updates.hint("rebalance", "arrival_date"),
        feed_summary.file_sizes(stored_dates[-1:]),
    )
    return compute_results_from_summary(
        history.unionByName(feed_summary.read().drop("arrival_date")), n
    ).stacked()


def _load_or_build_summary(
    spark: SparkSession, data_dir: str, output_dir: str, refresh: bool
) -> DataFrame:
    table = OutputTable(spark, join_path(output_dir, "summary"))
    if refresh or not table.exists():
        table.replace(summarize_by_day(read_table(spark, data_dir, "usage_events")))
    return table.read()
