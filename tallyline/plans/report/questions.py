"""The three standard report queries on usage events, plus ad hoc SQL queries."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.usage import is_local_first_week_timesheets
from tallyline.operators.grouping import (
    group_counts,
    group_flag,
    union_by_name,
    top_n_groups,
)
from tallyline.sources.tables import run_query, read_table, register_events, table_path
from tallyline.sources.workspace import checkpoint, materialize, run_concurrently

TOP_N = 20
FIRST_WEEK_FLAG = "timesheets_active_first_week"

ACTIONS_IN_AREA_SQL = """
    SELECT event_action, count(*) AS total_events, count(DISTINCT company_id) AS companies,
           max(created_at) AS last_seen_at
    FROM T
    WHERE product_area = :area
    GROUP BY event_action
"""
DEFAULT_AREA = "Manager's Log"


class ReportResults(NamedTuple):
    """The results of report tasks b, c and d. Task a reads the input.

    A result is None if the input is missing one of its required columns.
    """

    top_locations: DataFrame | None
    first_week_flags: DataFrame | None
    location_device_counts: DataFrame | None

    def stacked(self) -> DataFrame:
        """Union the results into one DataFrame, with nulls in the columns that a task does not use."""
        renames = {"total_count": "total", "total_events": "total"}
        task_dfs = [
            result.withColumnsRenamed(renames).withColumn("task", F.lit(task))
            for task, result in zip("bcd", self, strict=True)
            if result is not None
        ]
        df = union_by_name(task_dfs)
        order = [
            "task",
            "company_id",
            "location_id",
            "device_os",
            "total",
            FIRST_WEEK_FLAG,
        ]
        return df.select(
            *sorted(df.columns, key=lambda name: order.index(name.lower()))
        )


def get_top_locations(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """Return (location_id, total_count) for the top ``n`` non-null locations by event count, descending."""
    return top_n_groups(events, "location_id", n, "total_count")


def get_top_locations_from_counts(
    counts: DataFrame, n: int = TOP_N, by: Sequence[str] = ()
) -> DataFrame:
    """Like ``get_top_locations``, but roll up finer-grained ``total_events`` counts to avoid scanning the events."""
    return top_n_groups(
        counts, "location_id", n, "total_count", weight="total_events", by=by
    )


def first_week_flags(
    events: DataFrame, by: Sequence[str] = (), used: Column | None = None
) -> DataFrame:
    """Flag whether each company (including null) used Timesheets on days 1-7 of a month, in the session time zone.

    For pre-aggregated events, pass ``used`` as the condition that identifies such usage.
    """
    used = is_local_first_week_timesheets() if used is None else used
    return group_flag(events, [*by, "company_id"], used, FIRST_WEEK_FLAG)


def location_device_counts(
    events: DataFrame, by: Sequence[str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Count events per location and device, grouping on the raw values and keeping null keys.

    Additional aggregates in ``also`` are computed in the same pass.
    """
    return group_counts(
        events, [*by, "location_id", "device_os"], "total_events", also=also
    )


def compute_results(
    events: DataFrame, n: int = TOP_N, by: Sequence[str] = ()
) -> ReportResults:
    """Eagerly compute and materialize the three results for reuse, reading each event column once."""
    flags, counts = run_concurrently(
        events.sparkSession,
        lambda: materialize(first_week_flags(events, by)),
        lambda: materialize(location_device_counts(events, by)),
    )
    return ReportResults(
        checkpoint(get_top_locations_from_counts(counts, n, by)), flags, counts
    )


def load_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw usage events and register them as SQL view T."""
    return register_events(spark, table_path(data_dir, "usage_events"))


def top_locations(spark: SparkSession, data_dir: str, n: int = TOP_N) -> DataFrame:
    """Return the locations with the most events, breaking ties by ascending id."""
    return get_top_locations(read_table(spark, data_dir, "usage_events"), n)


def timesheets_active_first_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each company ever used Timesheets in the first seven days of a month.

    Like the rest of the report, this uses the session time zone, whereas the other jobs use UTC.
    """
    return first_week_flags(read_table(spark, data_dir, "usage_events"))


def events_by_location_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per location and device operating system."""
    return location_device_counts(read_table(spark, data_dir, "usage_events"))


def sql_over_events_view(
    spark: SparkSession,
    data_dir: str,
    question: str = ACTIONS_IN_AREA_SQL,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query against view T. The default query summarizes the actions in one product area.

    The view stays registered for further queries.
    """
    load_usage_events(spark, data_dir)
    return run_query(
        spark, question, {"area": DEFAULT_AREA} if parameters is None else parameters
    )
