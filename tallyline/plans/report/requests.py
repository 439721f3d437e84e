"""Batch processing of queued client requests for their top locations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.rows import all_not_null, true_condition_names
from tallyline.functions.time import utc_date
from tallyline.operators.periods import top_items_per_request
from tallyline.plans.report.questions import TOP_N
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import resolve_job_dir, run_concurrently


def rejection_reason() -> Column:
    """Return a request's comma-separated validation errors, or an empty string if it is valid."""
    return true_condition_names(
        {
            "no_company": F.col("company_id").isNull(),
            "negative_top_n": F.col("top_n") < 0,
            "period_reversed": F.col("first_date") > F.col("last_date"),
        }
    )


def get_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct invalid requests with their rejection ``reason``."""
    return (
        requests.withColumn("reason", rejection_reason())
        .filter(F.col("reason") != "")
        .distinct()
    )


def process_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return (request_id, place, location_id, total_count) rows for each distinct valid request."""
    valid_requests = requests.filter(rejection_reason() == "").select(
        F.col("request_id").alias("request"),
        F.col("company_id").alias("owner"),
        "first_date",
        "last_date",
        F.coalesce("top_n", F.lit(TOP_N)).alias("n"),
    )
    valid_requests = valid_requests.filter(F.col("n") > 0)
    valid_events = events.filter(
        all_not_null(["company_id", "location_id", "created_at"])
    ).select(
        F.col("company_id").cast("bigint").alias("owner"),
        F.col("location_id").alias("item"),
        utc_date("created_at").alias("date"),
    )
    return top_items_per_request(valid_events, valid_requests.distinct()).toDF(
        "request_id", "place", "location_id", "total_count"
    )


def answer_top_location_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top locations for the company and date range of each queued request.

    Invalid requests are written to the ``refused`` table with their rejection reason.
    """
    requests = read_table(spark, data_dir, "report_requests")
    events = read_table(spark, data_dir, "usage_events")
    rejected_table = OutputTable(
        spark, join_path(resolve_job_dir(spark, output_dir, "requests"), "refused")
    )
    results, _ = run_concurrently(
        spark,
        lambda: process_requests(requests, events),
        lambda: rejected_table.replace(get_rejected_requests(requests)),
    )
    print(
        f"{rejected_table.read().count()} refused requests are listed in {rejected_table.path}"
    )
    return results
