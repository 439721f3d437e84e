"""Volume thresholds derived from historical baselines instead of hard-coded limits."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.rows import all_not_null
from tallyline.functions.time import in_utc_date_range
from tallyline.functions.usage import event_date
from tallyline.operators.grouping import group_counts
from tallyline.sources.tables import read_table

Period = tuple[date, date]

BASELINE_PERIOD = (date(2024, 1, 1), date(2024, 6, 30))
MONITORING_PERIOD = (date(2024, 7, 1), date(2024, 8, 11))
PERCENTILES = (5, 25, 50, 75, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def daily_volumes(events: DataFrame, period: Period) -> DataFrame:
    """Return (event_date, total_events) for every UTC date in the period, filling missing dates with 0."""
    start_date, end_date = period
    daily_counts = group_counts(
        events.filter(in_utc_date_range(F.col("created_at"), *period)),
        [event_date()],
        "total_events",
    )
    day_offsets = events.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    )
    date_spine = day_offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("event_date")
    )
    return date_spine.join(daily_counts, "event_date", "left").fillna(
        {"total_events": 0}
    )


def learn_volume_bounds(
    spark: SparkSession,
    data_dir: str,
    learning_period: Period = BASELINE_PERIOD,
    watched_period: Period = MONITORING_PERIOD,
    deviations: float = 3.0,
) -> DataFrame:
    """Flag days whose feed row count is an outlier against the historical baseline for that weekday."""
    weekday = F.dayofweek("event_date")
    mean = F.avg("total_events")
    margin = F.stddev_samp("total_events") * deviations
    baseline_volumes = daily_volumes(
        read_table(spark, data_dir, "usage_events"), learning_period
    )
    bounds = baseline_volumes.groupBy(weekday.alias("weekday")).agg(
        mean.alias("expected_events"),
        (mean - margin).alias("lower_bound"),
        (mean + margin).alias("upper_bound"),
    )
    monitored_volumes = daily_volumes(
        read_table(spark, data_dir, "usage_feed"), watched_period
    )
    with_bounds = monitored_volumes.join(
        bounds, weekday == F.col("weekday"), "left"
    ).drop("weekday")
    return with_bounds.withColumn(
        "success",
        F.col("total_events").between(F.col("lower_bound"), F.col("upper_bound")),
    )


def approx_location_count_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the event count per location and active day, to set range check thresholds."""
    events = read_table(spark, data_dir, "usage_events").filter(
        all_not_null(["location_id", "created_at"])
    )
    location_days = group_counts(events, ["location_id", event_date()], "events")
    quantiles = F.percentile_approx(
        "events", [percent / 100 for percent in percents], PERCENTILE_ACCURACY
    )
    summary = location_days.agg(
        quantiles.alias("quantiles"), F.count("*").alias("location_days")
    )
    percentile_map = F.map_from_arrays(F.lit(list(percents)), "quantiles")
    return summary.select(
        F.explode(percentile_map).alias("p", "approx_events"), "location_days"
    )
