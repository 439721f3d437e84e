"""The history table: all events, partitioned by UTC date. Events without a timestamp have a null date."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.usage import event_date
from tallyline.operators.copies import compare_row_counts, distinct_rows, find_new_rows
from tallyline.operators.joins import FILTER_CAPACITY, prefilter
from tallyline.operators.skew import SALT_COLUMN, HotKeys
from tallyline.operators.time_ranges import compute_time_coverage
from tallyline.plans.report.questions import location_device_counts
from tallyline.sources.outputs import OutputTable, date_of, is_in_dates
from tallyline.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import resolve_job_dir

# A date partition with at most this many rows is written as a single file.
MIN_FILE_ROWS = 500_000
# Files are sorted by timestamp and use small Parquet pages, so selective time filters read only the matching pages.
FILE_OPTIONS = {"parquet.page.row.count.limit": 1000}


def get_history_table(spark: SparkSession, path: str) -> OutputTable:
    """Return the date-partitioned event table at ``path``."""
    return OutputTable(spark, path, partition_by="event_date", **FILE_OPTIONS)


def get_or_create_history(
    spark: SparkSession, data_dir: str, path: str | None
) -> OutputTable:
    """Return the history table at ``path``, populating it from the usage events on first use."""
    history = get_history_table(spark, resolve_job_dir(spark, path, "history"))
    if not history.exists():
        overwrite_events(
            history, read_table(spark, data_dir, "usage_events").select(*EVENT_COLUMNS)
        )
    return history


def sort_by_time(events: DataFrame) -> DataFrame:
    """Sort events within each partition by date and timestamp, the history table's write order."""
    return events.sortWithinPartitions("event_date", "created_at")


def overwrite_events(
    history: OutputTable, events: DataFrame, date_counts: DataFrame | None = None
) -> None:
    """Overwrite the history table with ``events``, keeping duplicates.

    Skewed dates are salted by row count. A rebalance alone splits by byte size, which stays small for highly
    duplicated data. Pass ``date_counts``, the event count per UTC date, to skip the scan that detects skewed dates.
    """
    salted = HotKeys(
        events.select("*", event_date()), ["event_date"], MIN_FILE_ROWS, date_counts
    ).sliced_rows()
    history.replace(
        sort_by_time(
            salted.hint("rebalance", "event_date", SALT_COLUMN).drop(SALT_COLUMN)
        )
    )


def append_events(
    history: OutputTable, events: DataFrame, batch: int | None = None
) -> list[str]:
    """Append ``events``, which must have an ``event_date`` column, as a small number of new files.

    Unlike a repartition, a rebalance spreads a skewed date across many tasks.
    """
    return history.append(sort_by_time(events.hint("rebalance", "event_date")), batch)


def add_new_events(history: OutputTable, events: DataFrame) -> list[str]:
    """Deduplicate ``events`` and append those not already in the history table.

    The operation is idempotent and never rewrites existing files. Returns the names of the new files.
    """
    incoming = events.select(*EVENT_COLUMNS, event_date())
    if history.exists():
        return append_events(
            history, find_new_rows(possible_copies(history, incoming), incoming)
        )
    return append_events(history, distinct_rows(incoming))


def possible_copies(history: OutputTable, incoming: DataFrame) -> DataFrame:
    """Return the stored rows that may duplicate a row of ``incoming``, which must have an ``event_date`` column.

    A few late-arriving events must not trigger a full scan or shuffle of large date partitions. The scan therefore
    skips rows far from any incoming timestamp, and the dates with the fewest incoming events, up to the filter's
    capacity, are prefiltered against those events.
    """
    date_counts, time_filter = compute_time_coverage(incoming, "created_at")
    sparse_dates = _select_dates_within_budget(date_counts, FILTER_CAPACITY)
    file_sizes = history.file_sizes(date_counts)
    sparse_rows = history.read_files(
        name for name in file_sizes if date_of(name) in sparse_dates
    ).filter(time_filter)
    dense_rows = history.read_files(
        name for name in file_sizes if date_of(name) not in sparse_dates
    ).filter(time_filter)
    return prefilter(
        sparse_rows, incoming.filter(is_in_dates("event_date", sparse_dates))
    ).unionByName(dense_rows)


def read_period(history: OutputTable, first_date: date, last_date: date) -> DataFrame:
    """Read the events in an inclusive date range. The explicit schema stops Spark from opening other dates' files."""
    events = history.spark.read.schema(
        f"{EVENT_SCHEMA.toDDL()}, event_date date"
    ).parquet(history.path)
    return events.filter(F.col("event_date").between(first_date, last_date))


def write_events_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the events partitioned by date, overwriting any existing table, and return per-partition statistics."""
    history = get_history_table(spark, resolve_job_dir(spark, output_dir, "history"))
    overwrite_events(history, read_table(spark, data_dir, "usage_events"))
    by_date = history.read().groupBy("event_date")
    return by_date.agg(
        F.count("*").alias("total_events"),
        F.count_distinct("company_id").alias("companies"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )


def month_report_from_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date(2024, 3, 1),
    last_date: date = date(2024, 3, 31),
) -> DataFrame:
    """Count events per location and device in a date range, reading only the matching partitions."""
    return location_device_counts(
        read_period(
            get_or_create_history(spark, data_dir, output_dir), first_date, last_date
        )
    )


def merge_feed_into_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new and late events to the history table, skipping duplicates, and return per-date counts."""
    history = get_or_create_history(spark, data_dir, output_dir)
    added_rows = history.read_files(
        add_new_events(history, read_table(spark, data_dir, "usage_feed"))
    )
    return compare_row_counts(
        added_rows.select("event_date"), history.read().select("event_date")
    ).select(
        "event_date",
        (F.col("right_rows") - F.col("left_rows")).alias("rows_before"),
        F.col("left_rows").alias("rows_added"),
        F.col("right_rows").alias("rows_after"),
    )


def _select_dates_within_budget(
    date_counts: Mapping[str | None, int], budget: int
) -> set[str | None]:
    """Return as many dates as possible, smallest first, whose total row count does not exceed ``budget``."""
    dates = sorted(date_counts, key=date_counts.get)
    running_totals = accumulate(date_counts[day] for day in dates)
    return {
        day for day, total in zip(dates, running_totals, strict=True) if total <= budget
    }
