"""Predefined data quality checks on the raw tables. Each check_ job returns one outcome row per check."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyline.functions.usage import event_date
from tallyline.operators.grouping import union_by_name
from tallyline.quality import checks
from tallyline.quality.checks import Check, SortKey, Suite
from tallyline.quality.offenders import get_top_unexpected_values
from tallyline.quality.runner import validate
from tallyline.sources.schemas import EVENT_COLUMNS, EVENT_SCHEMA
from tallyline.sources.tables import read_table

HISTORY_START = datetime(2024, 1, 1, tzinfo=UTC)
HISTORY_END = datetime(2024, 7, 1, tzinfo=UTC)
MAX_VALID_TIME = datetime(2030, 1, 1, tzinfo=UTC)

EVENT_RANGES = (
    checks.between("company_id", min_value=0, strict_min=True),
    checks.between("location_id", min_value=0),
    checks.between("user_id", min_value=-1, max_value=2**31 - 1),
    checks.between("created_at", HISTORY_START, HISTORY_END, strict_max=True),
    checks.between("created_at", max_value=MAX_VALID_TIME),
)


def check_tables(
    spark: SparkSession, data_dir: str, **checks_by_table: Sequence[Check]
) -> DataFrame:
    """Run checks on the named tables, using the table name as each outcome's task."""
    return union_by_name(
        validate(read_table(spark, data_dir, table), Suite(table, table_checks))
        for table, table_checks in checks_by_table.items()
    )


def check_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by checking that the legacy export has the seven event columns and their types."""
    schema_checks = [
        check
        for column, type_name in checks.get_type_names(EVENT_SCHEMA).items()
        for check in (checks.column_exists(column), checks.of_type(column, type_name))
    ]
    return check_tables(spark, data_dir, usage_export=schema_checks)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every event column."""
    return check_tables(
        spark,
        data_dir,
        usage_events=[checks.not_null(column) for column in EVENT_COLUMNS],
    )


def check_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids and timestamps in the events that are outside their allowed ranges."""
    return check_tables(spark, data_dir, usage_events=EVENT_RANGES)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a duplicate value in a single column."""
    return check_tables(
        spark,
        data_dir,
        usage_events=[
            checks.unique("user_id"),
            checks.unique("created_at"),
            checks.unique("event_action"),
        ],
        usage_feed=[checks.unique("record_id")],
        usage_export=[checks.unique("line_no")],
    )


def check_compound_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a duplicate composite key, including fully duplicated events."""
    return check_tables(
        spark,
        data_dir,
        usage_events=[
            checks.compound_unique("location_id", "device_os"),
            checks.compound_unique("user_id", "created_at"),
            checks.compound_unique(*EVENT_COLUMNS),
        ],
        usage_feed=[checks.compound_unique("delivery_id", "record_id")],
    )


def check_decreasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order event timestamps, by line number in the export and by arrival order in the feed."""
    arrival_desc = (
        SortKey("received_at", descending=True),
        SortKey("record_id", descending=True),
    )
    return check_tables(
        spark,
        data_dir,
        usage_export=[checks.decreasing("created_at", "line_no")],
        usage_feed=[checks.decreasing("created_at", *arrival_desc)],
    )


def top_offending_values(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Return the values that most often fail the events' range and uniqueness checks, to help find the root cause."""
    suite = Suite(
        "usage_events", [*EVENT_RANGES, checks.compound_unique("user_id", "created_at")]
    )
    return get_top_unexpected_values(
        read_table(spark, data_dir, "usage_events"), suite, n
    )


def daily_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one suite separately for each UTC event date, to show when data quality changed."""
    suite = Suite(
        "daily",
        [
            checks.not_null("company_id"),
            checks.not_null("location_id"),
            checks.between("user_id", min_value=0, strict_min=True),
            checks.compound_unique("user_id", "created_at"),
        ],
    )
    events = read_table(spark, data_dir, "usage_events").select("*", event_date())
    return validate(events, suite, by=["event_date"]).drop("task", "expectation_type")
