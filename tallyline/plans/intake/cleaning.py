"""Row-level feed cleaning: quarantine invalid rows and deduplicate resent events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.rows import true_condition_names
from tallyline.functions.usage import is_invalid_event, row_rules
from tallyline.operators.copies import deduplicate_by_key
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable
from tallyline.sources.schemas import EVENT_COLUMNS
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import resolve_job_dir, run_concurrently


def filter_valid_rows(feed: DataFrame) -> DataFrame:
    """Return the rows that violate no validation rule, unchanged."""
    return feed.filter(~F.coalesce(is_invalid_event(), F.lit(False)))


def bad_rows(feed: DataFrame) -> DataFrame:
    """Return invalid rows with their failed rules in ``reasons``. The scan skips row groups with no invalid rows."""
    return feed.filter(is_invalid_event()).withColumn(
        "reasons", true_condition_names(row_rules())
    )


def quarantine_bad_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into valid rows and quarantined rows annotated with their failure reasons.

    Writes the ``accepted`` and ``quarantine`` tables and returns the quarantined rows.
    """
    output_dir = resolve_job_dir(spark, output_dir, "quarantine")
    feed = read_table(spark, data_dir, "usage_feed")
    accepted = OutputTable(spark, join_path(output_dir, "accepted"))
    quarantine = OutputTable(spark, join_path(output_dir, "quarantine"))
    run_concurrently(
        spark,
        lambda: accepted.replace(filter_valid_rows(feed)),
        lambda: quarantine.replace(bad_rows(feed)),
    )
    return quarantine.read().select(
        "record_id", "delivery_id", *EVENT_COLUMNS, "reasons"
    )


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed with no time limit, keeping each event's first arrival and its occurrence count."""
    return deduplicate_by_key(
        read_table(spark, data_dir, "usage_feed"),
        EVENT_COLUMNS,
        ["received_at", "record_id"],
        "copies",
    )
