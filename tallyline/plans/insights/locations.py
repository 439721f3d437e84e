"""Top locations by event count: per company, per month and by device."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import normalize_text
from tallyline.functions.time import utc_month
from tallyline.operators.copies import distinct_rows
from tallyline.operators.grouping import group_counts, union_by_name
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import (
    validate_limit,
    top_ranked_rows,
    top_ranked_per_group,
)
from tallyline.operators.sketches import estimate_frequent_items
from tallyline.plans.intake.cleaning import filter_valid_rows
from tallyline.plans.report.questions import TOP_N
from tallyline.sources.schemas import EVENT_COLUMNS
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import checkpoint, materialize


def top_locations_per_company(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return each company's top locations and their share of its events with a non-null location."""
    counts = group_counts(
        _read_events_with_location(spark, data_dir),
        ["company_id", "location_id"],
        "total_count",
    )
    # A struct key makes the join null-safe and lets both sides reuse their partitioning without another shuffle.
    counts = counts.select(
        F.struct("company_id").alias("company"), "location_id", "total_count"
    )
    totals = counts.groupBy("company").agg(F.sum("total_count").alias("company_count"))
    top = top_ranked_per_group(
        counts, ["company"], _order_by_count_desc("total_count"), n
    ).join(totals, "company")
    share = F.col("total_count") / F.col("company_count")
    return top.select(
        "company.company_id",
        "place",
        "location_id",
        "total_count",
        share.alias("company_share"),
    )


def monthly_top_locations(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each month's top locations with their previous month's rank, even if it was outside the top ``n``.

    The previous rank is computed by counting higher-ranked locations, which avoids a full sort of each month.
    """
    keys = ["month_start", "location_id"]
    events = _read_events_with_location(spark, data_dir).filter(
        F.col("created_at").isNotNull()
    )
    counts = materialize(
        group_counts(
            events.withColumn("month_start", utc_month("created_at")),
            keys,
            "total_count",
        )
    )
    top = materialize(
        top_ranked_per_group(
            counts, ["month_start"], _order_by_count_desc("total_count"), n
        )
    )

    prev_counts = counts.withColumn("month_start", F.add_months("month_start", 1)).toDF(
        *keys, "previous_count"
    )
    top_prev_counts = materialize(prev_counts.join(top, keys, "left_semi"))
    location_pairs = join_lookup(
        prev_counts.toDF("month_start", "rival_id", "rival_count"),
        top_prev_counts,
        ["month_start"],
    )
    ranks_at_or_above = (F.col("rival_count") > F.col("previous_count")) | (
        (F.col("rival_count") == F.col("previous_count"))
        & (F.col("rival_id") <= F.col("location_id"))
    )
    prev_rank = F.count("*").cast("int").alias("previous_place")
    prev_rankings = (
        location_pairs.filter(ranks_at_or_above)
        .groupBy(*top_prev_counts.columns)
        .agg(prev_rank)
    )
    rankings = top.join(prev_rankings, keys, "left").fillna({"previous_count": 0})
    return rankings.select(
        "month_start",
        "place",
        "location_id",
        "total_count",
        "previous_count",
        "previous_place",
    )


def top_locations_device_mix(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Break down the top locations' events by normalized device name.

    Locations are ranked first, scanning a single column, so only the top ``n`` are aggregated by device.
    """
    events = _read_events_with_location(spark, data_dir)
    totals = group_counts(events, ["location_id"], "location_events")
    top = top_ranked_rows(totals, _order_by_count_desc("location_events"), n)
    raw_device_counts = group_counts(
        join_lookup(events, top, ["location_id"]), [*top.columns, "device_os"], "events"
    )
    return raw_device_counts.groupBy(
        "location_id", normalize_text("device_os").alias("device"), "place"
    ).agg(
        F.sum("events").alias("total_events"),
        (F.sum("events") / F.max("location_events")).alias("location_share"),
    )


def top_locations_after_cleaning(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Compare the top locations before and after removing invalid and duplicate events.

    Returns one row per location in either ranking, with a null rank where it is absent. Cleaning never increases
    a count, so only the raw top ``n`` are cleaned first, followed by any location whose raw count is at least
    their minimum clean count.
    """
    events = _read_events_with_location(spark, data_dir)
    totals = materialize(group_counts(events, ["location_id"], "total_count"))

    def with_clean_counts(locations: DataFrame) -> DataFrame:
        valid_events = join_lookup(
            filter_valid_rows(events),
            locations.select("location_id"),
            ["location_id"],
            "left_semi",
        )
        clean_counts = group_counts(
            distinct_rows(valid_events.select(*EVENT_COLUMNS)),
            ["location_id"],
            "clean_count",
        )
        return checkpoint(
            locations.join(clean_counts, "location_id", "left").fillna(
                {"clean_count": 0}
            )
        )

    raw_top = with_clean_counts(
        top_ranked_rows(totals, _order_by_count_desc("total_count"), n)
    )
    threshold = raw_top.agg(F.min("clean_count")).first()[0]
    candidates = materialize(
        totals.filter(F.col("total_count") >= threshold).join(
            raw_top, "location_id", "left_anti"
        )
    )
    counts = (
        raw_top
        if candidates.isEmpty()
        else union_by_name([raw_top, with_clean_counts(candidates)])
    )
    clean_top = top_ranked_rows(
        counts.drop("place").filter(F.col("clean_count") > 0),
        _order_by_count_desc("clean_count"),
        n,
    )
    return raw_top.join(
        clean_top.withColumnRenamed("place", "clean_place"),
        [*totals.columns, "clean_count"],
        "full",
    )


def approx_top_locations(
    spark: SparkSession, data_dir: str, n: int = TOP_N, relative_error: float = 1e-4
) -> DataFrame:
    """Estimate the top locations without shuffling a count for every location.

    Each count's error is at most ``relative_error`` times the number of events with a location.
    """
    events = read_table(spark, data_dir, "usage_events")
    estimates = estimate_frequent_items(
        events, "location_id", validate_limit(n), relative_error, "estimated_count"
    )
    return top_ranked_rows(
        estimates, _order_by_count_desc("estimated_count"), n
    ).select("place", *estimates.columns)


def _read_events_with_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_events").filter(
        F.col("location_id").isNotNull()
    )


def _order_by_count_desc(count_col: str) -> list[Column]:
    return [F.desc(count_col), F.asc("location_id")]
