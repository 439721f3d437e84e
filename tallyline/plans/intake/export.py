"""Conform the legacy export to the event schema, handling schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.rows import true_condition_names
from tallyline.functions.text import blank_to_null, parse_int, parse_utc_timestamp
from tallyline.plans.report.suites import INPUT_TASK, build_report_suites
from tallyline.quality.verdicts import validate_and_announce
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable
from tallyline.sources.schemas import EVENT_COLUMNS
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import resolve_job_dir, run_concurrently


def accepted_lines(export: DataFrame) -> DataFrame:
    """Return distinct lines with no cast failures, as ``line_no`` and the seven event columns."""
    lines = _cast_drifted_columns(export).filter(F.col("offending_columns") == "")
    passthrough_cols = [
        "line_no",
        "user_id",
        "product_area",
        "event_action",
        F.col("platform").alias("device_os"),
    ]
    return (
        lines.select("converted.*", *passthrough_cols)
        .select("line_no", *EVENT_COLUMNS)
        .distinct()
    )


def rejected_lines(export: DataFrame) -> DataFrame:
    """Return distinct lines that fail to cast, with their raw values and ``offending_columns``."""
    return (
        _cast_drifted_columns(export)
        .filter(F.col("offending_columns") != "")
        .drop("converted")
        .distinct()
    )


def conform_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the export to the event schema, rejecting lines with a value that cannot be cast.

    Writes the tables ``accepted``, which must pass the report's input checks, and ``rejected``.
    Returns the accepted rows.
    """
    output_dir = resolve_job_dir(spark, output_dir, "export")
    export = read_table(spark, data_dir, "usage_export")
    accepted = OutputTable(spark, join_path(output_dir, "accepted"))
    rejected = OutputTable(spark, join_path(output_dir, "rejected"))
    staged_accepted, staged_rejected = run_concurrently(
        spark,
        lambda: accepted.stage(accepted_lines(export)),
        lambda: rejected.stage(rejected_lines(export)),
    )
    validate_and_announce(
        staged_accepted.read(), build_report_suites()[INPUT_TASK], raise_on_failure=True
    )
    rejected.replace(staged_rejected)
    accepted.replace(staged_accepted)
    return accepted.read()


def _cast_drifted_columns(export: DataFrame) -> DataFrame:
    """Cast the drifted columns into a ``converted`` struct and list cast failures in ``offending_columns``."""
    source_cols = {
        "company_id": F.col("company_id"),
        "location_id": blank_to_null("location_id"),
        "created_at": blank_to_null("created_at"),
    }
    converted = F.struct(
        source_cols["company_id"].try_cast("int").alias("company_id"),
        parse_int(source_cols["location_id"]).alias("location_id"),
        parse_utc_timestamp(source_cols["created_at"]).alias("created_at"),
    )
    # The explode ensures each value is parsed once; Spark would otherwise inline the parsing into every filter.
    lines = export.withColumn("converted", F.explode(F.array(converted)))
    cast_failures = {
        name: col.isNotNull() & F.col("converted")[name].isNull()
        for name, col in source_cols.items()
    }
    return lines.withColumn("offending_columns", true_condition_names(cast_failures))
