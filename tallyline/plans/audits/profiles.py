"""Data profiling jobs, used as the basis for writing and revising checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.rows import all_not_null
from tallyline.functions.text import normalize_text
from tallyline.operators.grouping import count_by_key_sets, group_counts, key_set_name
from tallyline.operators.sketches import estimate_distinct_keys
from tallyline.quality.documents import save_suite
from tallyline.quality.profile import (
    profile_columns,
    suggest_checks,
    suite_from_suggestions,
)
from tallyline.sources.schemas import EVENT_COLUMNS
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import checkpoint, resolve_job_dir

CANDIDATE_KEYS = {
    "company_id": ("company_id",),
    "location_id": ("location_id",),
    "user_id": ("user_id",),
    "user_id,created_at": ("user_id", "created_at"),
    "all_columns": EVENT_COLUMNS,
}


def profile_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every event column: null count, exact distinct count, min, max and maximum string length."""
    return profile_columns(
        read_table(spark, data_dir, "usage_events").select(*EVENT_COLUMNS)
    ).drop("type_name")


def suggest_check_suite(
    spark: SparkSession,
    data_dir: str,
    suite_dir: str | None = None,
    table: str = "usage_feed",
) -> DataFrame:
    """Infer an initial suite from a table's current data, and save it for validating later data."""
    suggestions = checkpoint(suggest_checks(read_table(spark, data_dir, table)))
    save_suite(
        spark,
        suite_from_suggestions(table, suggestions),
        resolve_job_dir(spark, suite_dir, "suites"),
    )
    return suggestions


def approx_unique_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duplicates for each candidate key of the events, avoiding the shuffle of an exact check."""
    estimates = estimate_distinct_keys(
        read_table(spark, data_dir, "usage_events"), CANDIDATE_KEYS
    )
    return estimates.withColumn(
        "approx_surplus", F.col("element_count") - F.col("approx_distinct")
    )


def spelling_variants(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = ("product_area", "device_os"),
) -> DataFrame:
    """List the spelling variants of each product area and device, which exact comparisons split or miss.

    Spellings that differ only in ASCII case and leading or trailing spaces form one group. Events are
    pre-aggregated, so a group has one row per spelling regardless of its event count.
    """
    counts = count_by_key_sets(
        read_table(spark, data_dir, "usage_events"), [[column] for column in columns]
    )
    spellings = counts.dropna("all", subset=list(columns)).select(
        key_set_name(columns).alias("column_name"),
        F.coalesce(*columns).alias("spelling"),
        normalize_text(F.coalesce(*columns)).alias("folded"),
        F.col("key_rows").alias("total_events"),
    )
    window = Window.partitionBy("column_name", "folded")
    return spellings.withColumns(
        {
            "family_events": F.sum("total_events").over(window),
            "usual_spelling": F.min_by(
                "spelling", F.struct(-F.col("total_events"), "spelling")
            ).over(window),
        }
    )


def location_company_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose events are attributed to multiple companies, which distorts per-company results."""
    events = read_table(spark, data_dir, "usage_events").filter(
        all_not_null(["location_id", "company_id"])
    )
    pair_counts = group_counts(events, ["location_id", "company_id"], "filed")
    event_count = F.col("filed")
    locations = pair_counts.groupBy("location_id").agg(
        F.count("*").alias("companies"),
        F.sum(event_count).alias("total_events"),
        F.min_by("company_id", F.struct(-event_count, "company_id")).alias(
            "main_company_id"
        ),
        (F.sum(event_count) - F.max(event_count)).alias("stray_events"),
    )
    return locations.filter(F.col("companies") > 1)
