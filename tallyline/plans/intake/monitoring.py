"""Feed collector monitoring: volume, latency and outages.

The feed is aggregated per delivery before joining the manifests, so a large delivery cannot skew the join.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.time import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_divide,
    micros_between,
    truncate,
)
from tallyline.functions.usage import arrival_date, delay_micros, is_late
from tallyline.sources.tables import read_table


def feed_arrival_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, lateness and clock error metrics per collector and UTC arrival date."""
    counters = {
        "total_rows": F.count("*"),
        "late_rows": F.count_if(is_late()),
        "early_rows": F.count_if(delay_micros() < 0),
        "untimed_rows": F.count_if(F.col("created_at").isNull()),
    }
    feed = read_table(spark, data_dir, "usage_feed")
    per_delivery = feed.groupBy("delivery_id", arrival_date()).agg(
        *[counter.alias(name) for name, counter in counters.items()],
        F.max(delay_micros()).alias("max_delay"),
    )
    with_manifests = per_delivery.join(
        read_table(spark, data_dir, "deliveries"), "delivery_id", "left"
    )
    return with_manifests.groupBy("arrival_date", "collector").agg(
        F.count("*").alias("deliveries"),
        *[F.sum(name).alias(name) for name in counters],
        floor_divide(F.max("max_delay"), MICROS_PER_SECOND).alias("max_delay_seconds"),
    )


def collector_silences(spark: SparkSession, data_dir: str, hours: int = 6) -> DataFrame:
    """Detect outages: gaps of at least ``hours`` between consecutive arrivals from a collector.

    Such a gap cannot fit within a clock hour, so only each hour's first and last arrivals are sorted,
    regardless of the collector's volume. Deliveries without a collector are excluded.
    """
    if hours < 1:
        raise ValueError(f"hours must be 1 or more, not {hours}")
    feed = read_table(spark, data_dir, "usage_feed")
    per_delivery = feed.groupBy(
        "delivery_id", truncate("received_at", MICROS_PER_HOUR).alias("hour")
    ).agg(F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
    manifests = read_table(spark, data_dir, "deliveries").filter(
        F.col("collector").isNotNull()
    )
    by_hour = per_delivery.join(manifests, "delivery_id").groupBy("collector", "hour")
    gaps = by_hour.agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
    ).select(
        "collector",
        F.lag("last_at")
        .over(Window.partitionBy("collector").orderBy("hour"))
        .alias("silent_from"),
        F.col("first_at").alias("silent_until"),
    )
    gap_micros = micros_between("silent_from", "silent_until")
    outages = gaps.filter(gap_micros >= hours * MICROS_PER_HOUR)
    return outages.withColumn(
        "silent_seconds", floor_divide(gap_micros, MICROS_PER_SECOND)
    )
