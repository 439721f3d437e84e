"""Sessionization of user events."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.time import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_divide,
    micros_between,
)
from tallyline.functions.usage import is_timesheets
from tallyline.operators.grouping import union_by_name
from tallyline.operators.sketches import MERGE_TASKS
from tallyline.operators.skew import MAX_HOT_KEYS
from tallyline.sources.tables import read_table

# Target partition size; the number of partitions scales with the table.
EVENTS_PER_TASK = 500_000
# A user whose event count exceeds this fraction of EVENTS_PER_TASK is a hot key.
HOT_USER_SHARE = 0.5
# Number of salt buckets: a burst in one user's time slot is spread over up to this many tasks.
SLICES_PER_SLOT = 32
COUNT_COLUMNS = ("total_events", "timesheet_events")


def user_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: float = 30
) -> DataFrame:
    """Group each user's events into sessions that end after more than ``gap_minutes`` of inactivity.

    Most events are shuffled once, to the task that sorts their user's events. Hot users are pre-aggregated: events
    in the same gap-length time slot always share a session, so that task receives at most ``SLICES_PER_SLOT`` rows
    per slot. There may be as many sessions as events, so both steps derive their partition count from the input
    row count.
    """
    if gap_minutes < 0:
        raise ValueError(f"gap_minutes must not be negative, not {gap_minutes}")
    gap_micros = round(gap_minutes * 60 * MICROS_PER_SECOND)
    events = read_table(spark, data_dir, "usage_events")
    row_count, hot_users = _estimate_user_skew(events.filter("user_id > 0"))
    num_partitions = max(
        math.ceil(row_count / EVENTS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    valid_events = events.filter("user_id > 0 AND created_at IS NOT NULL")
    is_hot = F.col("user_id").isin(hot_users)
    spans = union_by_name(
        [
            _aggregate_slot_spans(
                valid_events.filter(is_hot), gap_micros, num_partitions
            ),
            _events_to_spans(valid_events.filter(~is_hot)),
        ]
    )
    return _sessionize_spans(spans.repartition(num_partitions, "user_id"), gap_micros)


def _estimate_user_skew(events: DataFrame) -> tuple[int, list[int]]:
    """Return the event count and up to ``MAX_HOT_KEYS`` hot users, using a two-level merge of top-k sketches.

    The list only determines which users are pre-aggregated; it does not affect the resulting sessions.
    """
    sketches = (
        events.withColumn("merger", F.spark_partition_id() % MERGE_TASKS)
        .groupBy("merger")
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(user_id, {MAX_HOT_KEYS}) AS sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an untyped sketch.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("rows"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_HOT_KEYS}) AS sketch"),
    )
    [(row_count, top_users)] = merged.selectExpr(
        "rows", f"approx_top_k_estimate(sketch, {MAX_HOT_KEYS})"
    ).collect() or [(0, [])]
    return row_count, [
        user_id
        for user_id, count in top_users
        if count > HOT_USER_SHARE * EVENTS_PER_TASK
    ]


def _events_to_spans(events: DataFrame) -> DataFrame:
    """Convert each event to a single-event span, which needs no ``last_at``."""
    return events.select(
        "user_id",
        F.col("created_at").alias("first_at"),
        F.lit(1).alias("total_events"),
        F.when(is_timesheets(), 1).otherwise(0).alias("timesheet_events"),
    )


def _aggregate_slot_spans(
    events: DataFrame, gap_micros: int, num_partitions: int
) -> DataFrame:
    """Compute the time span and event counts per user, time slot and salt bucket."""
    salted = events.select(
        "user_id",
        "created_at",
        is_timesheets().alias("is_timesheets"),
        floor_divide(epoch_micros("created_at"), max(gap_micros, 1)).alias("slot"),
        # Salt by source partition id, which spreads even identical rows and is stable across task retries.
        (F.spark_partition_id() % SLICES_PER_SLOT).alias("slice"),
    )
    keys = ["user_id", "slot", "slice"]
    # Repartition first: map-side aggregation would hold all slots of a file split in memory.
    by_slice = salted.repartition(num_partitions, *keys).groupBy(*keys)
    return by_slice.agg(
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.count("*").alias("total_events"),
        F.count_if("is_timesheets").alias("timesheet_events"),
    )


def _sessionize_spans(spans: DataFrame, gap_micros: int) -> DataFrame:
    """Merge each user's spans, which may overlap, into sessions.

    Session counts are the differences between running totals at consecutive session ends. This needs one sort,
    whereas a groupBy would also hold all of a task's sessions in memory.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    running_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = spans.select(
        "user_id",
        "first_at",
        F.min("first_at").over(running_window).alias("first_start"),
        F.lead("first_at").over(user_window).alias("next_start"),
        F.max(F.coalesce("last_at", "first_at")).over(running_window).alias("ended_at"),
        *[F.sum(name).over(running_window).alias(name) for name in COUNT_COLUMNS],
    )
    session_ends = running_totals.filter(
        F.col("next_start").isNull()
        | (micros_between("ended_at", "next_start") > gap_micros)
    )
    return session_ends.select(
        "user_id",
        F.row_number().over(user_window).alias("session_no"),
        F.coalesce(F.lag("next_start").over(user_window), "first_start").alias(
            "started_at"
        ),
        "ended_at",
        *[
            (F.col(name) - F.lag(name, default=0).over(user_window)).alias(name)
            for name in COUNT_COLUMNS
        ],
    )
