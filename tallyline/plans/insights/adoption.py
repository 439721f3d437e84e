"""Product adoption metrics: variants of the first-week Timesheets flag, active users and retention."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions import time
from tallyline.functions.rows import all_not_null
from tallyline.functions.text import normalize_text
from tallyline.functions.usage import is_first_week_timesheets, is_timesheets
from tallyline.operators.grouping import any_true, group_counts, group_flag
from tallyline.operators.joins import fits_broadcast, join_lookup, prefilter
from tallyline.operators.sketches import HLL_PRECISION, MANY_SKETCHES_SETTINGS
from tallyline.session import default_settings
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import checkpoint

TRIAL_WEEK_MICROS = 168 * time.MICROS_PER_HOUR


def trial_week_events(events: DataFrame, companies: DataFrame) -> DataFrame:
    """Return events in the first 168 hours after their company's sign-up, adding ``micros_since_signup``."""
    candidates = events.filter(all_not_null(["company_id", "created_at"]))
    candidates = candidates.withColumn("company_id", F.col("company_id").cast("bigint"))
    signups = companies.select(
        F.col("company_id").cast("bigint"), "signed_up_at"
    ).filter(all_not_null(["signed_up_at"]))
    if not fits_broadcast(signups):
        candidates = _prefilter_near_signup(candidates, signups)
    elapsed = time.micros_between("signed_up_at", "created_at")
    trial_events = join_lookup(candidates, signups, ["company_id"]).filter(
        (elapsed >= 0) & (elapsed < TRIAL_WEEK_MICROS)
    )
    return trial_events.withColumn("micros_since_signup", elapsed)


def timesheets_active_after_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each company in ``companies`` used Timesheets in its first week after sign-up."""
    companies = read_table(spark, data_dir, "companies")
    events = trial_week_events(read_table(spark, data_dir, "usage_events"), companies)
    trial_stats = events.groupBy("company_id").agg(
        F.count("*").alias("first_week_events"),
        F.min(F.when(is_timesheets(), F.col("created_at"))).alias("first_timesheet_at"),
    )
    company_stats = (
        companies.select("company_id")
        .join(trial_stats, "company_id", "left")
        .fillna({"first_week_events": 0})
    )
    return company_stats.withColumn(
        "timesheets_active", F.col("first_timesheet_at").isNotNull()
    )


def monthly_first_week_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly first-week Timesheets adoption among active companies, with month-over-month retention."""
    events = read_table(spark, data_dir, "usage_events").filter(
        all_not_null(["company_id", "created_at"])
    )
    month = time.utc_month("created_at").alias("month_start")
    monthly_flags = group_flag(
        events, ["company_id", month], is_first_week_timesheets(), "flagged"
    )
    flagged_month = F.when(F.col("flagged"), F.col("month_start"))
    prev_flagged_month = F.lag(flagged_month).over(
        Window.partitionBy("company_id").orderBy("month_start")
    )
    by_month = monthly_flags.withColumn(
        "kept", F.add_months(prev_flagged_month, 1) == flagged_month
    ).groupBy("month_start")
    return by_month.agg(
        F.count("*").alias("active_companies"),
        F.count_if("flagged").alias("flagged_companies"),
        F.count_if("kept").alias("kept_companies"),
        (F.count_if("flagged") / F.count("*")).alias("adoption_rate"),
    )


def first_week_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the first-week Timesheets flag in both UTC and each company's local time zone."""
    events = read_table(spark, data_dir, "usage_events")
    timestamps = events.select(
        "company_id", _representative_timestamp().alias("moment")
    ).distinct()
    time_zones = read_table(spark, data_dir, "companies").select(
        F.col("company_id").try_cast(events.schema["company_id"].dataType),
        time.region_zone_or_utc(F.col("time_zone")).alias("zone_used"),
    )
    with_time_zone = join_lookup(timestamps, time_zones, ["company_id"], "left").fillna(
        {"zone_used": "UTC"}
    )
    return with_time_zone.groupBy("company_id", "zone_used").agg(
        any_true(time.first_week_of_month(time.utc_date("moment"))).alias("active_utc"),
        any_true(
            time.first_week_of_month(time.local_date("moment", F.col("zone_used")))
        ).alias("active_local"),
    )


def approx_monthly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users for each product area, per month and overall.

    One HLL sketch is built per raw product area and month, then merged into the normalized areas and overall rows.
    """
    events = read_table(spark, data_dir, "usage_events").filter(
        F.col("created_at").isNotNull()
    )
    sketches = events.groupBy(
        "product_area", time.utc_month("created_at").alias("month_start")
    ).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users"),
    )
    period_names = F.array(F.date_format("month_start", "yyyy-MM"), F.lit("all"))
    per_period = sketches.withColumn("period_name", F.explode(period_names))
    estimates = per_period.groupBy(
        normalize_text("product_area").alias("area"), "period_name"
    ).agg(
        F.sum("events").alias("total_events"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"),
    )
    with default_settings(spark, MANY_SKETCHES_SETTINGS):
        return checkpoint(estimates)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for monthly sign-up cohorts, split by first-week Timesheets usage.

    Weeks are relative to each company's sign-up. A calendar week overlaps at most two of them, so its first and last
    events identify the active weeks. Events are pre-aggregated to those two timestamps before the join.
    """
    events = read_table(spark, data_dir, "usage_events").filter(
        all_not_null(["company_id", "created_at"])
    )
    calendar_week = time.floor_divide(
        time.epoch_micros("created_at"), TRIAL_WEEK_MICROS
    )
    weekly_spans = events.groupBy(
        "company_id", calendar_week, is_timesheets().alias("is_timesheets")
    ).agg(F.array(F.min("created_at"), F.max("created_at")).alias("ends"))
    signups = read_table(spark, data_dir, "companies").filter(
        all_not_null(["signed_up_at"])
    )
    timestamps = signups.join(weekly_spans, "company_id", "left").withColumn(
        "moment", F.explode_outer("ends")
    )
    week_offset = time.floor_divide(
        time.micros_between("signed_up_at", "moment"), TRIAL_WEEK_MICROS
    ).cast("int")
    companies = timestamps.groupBy(
        "company_id", time.utc_month("signed_up_at").alias("signup_month")
    ).agg(
        any_true(F.col("is_timesheets") & (week_offset == 0)).alias(
            "timesheets_active"
        ),
        F.collect_set(F.when(week_offset >= 0, week_offset)).alias("weeks"),
    )

    # Append a null sentinel week to every company; its count gives the cohort size.
    cohort_keys = ["signup_month", "timesheets_active"]
    weeks = companies.select(
        *cohort_keys,
        F.explode(F.array_append("weeks", F.lit(None).cast("int"))).alias("week_no")
    )
    active_count = F.col("active_companies")
    cohort_size = F.max("active_companies").over(Window.partitionBy(*cohort_keys))
    retention = group_counts(weeks, weeks.columns, "active_companies").select(
        *weeks.columns,
        cohort_size.alias("cohort_companies"),
        active_count,
        (active_count / cohort_size).alias("retention_rate")
    )
    return retention.filter(F.col("week_no").isNotNull())


def _prefilter_near_signup(events: DataFrame, signups: DataFrame) -> DataFrame:
    """Prune events before the join. A trial week always falls within the sign-up calendar week and the next."""

    def epoch_week(timestamp_col: str) -> Column:
        return time.floor_divide(time.epoch_micros(timestamp_col), TRIAL_WEEK_MICROS)

    candidate_weeks = F.explode(
        F.array(epoch_week("signed_up_at"), epoch_week("signed_up_at") + 1)
    )
    candidate_keys = signups.select("company_id", candidate_weeks.alias("week"))
    return prefilter(
        events.withColumn("week", epoch_week("created_at")), candidate_keys
    ).drop("week")


def _representative_timestamp() -> Column:
    """Map an event's time to a representative timestamp with the same first-week flag in every time zone.

    UTC offsets are under 24 hours, so only events near the first-week boundaries need their own
    timestamp. All others map to a constant or null, which leaves few distinct rows to join.
    """
    date = time.utc_date("created_at")
    day = F.dayofmonth(date)
    is_near_boundary = (day <= time.FIRST_WEEK_DAYS + 1) | (date == F.last_day(date))
    mid_week = F.timestamp_micros(F.lit(3 * time.MICROS_PER_DAY))
    timestamp = F.when(day.between(2, time.FIRST_WEEK_DAYS - 1), mid_week)
    return F.when(
        is_timesheets(),
        timestamp.when(
            is_near_boundary, time.truncate("created_at", time.MICROS_PER_SECOND)
        ),
    )
