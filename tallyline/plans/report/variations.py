"""The report's three query types (top-N, flags and counts), applied to other columns and tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.text import normalize_text
from tallyline.functions.time import FIRST_WEEK_DAYS, first_week_of_month, utc_date
from tallyline.operators.grouping import (
    count_column_values,
    group_counts,
    group_flag,
    key_set_name,
    union_by_name,
    top_n_groups,
)
from tallyline.operators.ranking import top_ranked_per_group
from tallyline.plans.report.questions import TOP_N
from tallyline.sources.tables import read_table

KEY_COLUMNS = (
    "company_id",
    "location_id",
    "user_id",
    "product_area",
    "event_action",
    "device_os",
)
HIGH_PRIORITIES = ("1-URGENT", "2-HIGH")


def top_values_per_column(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = KEY_COLUMNS,
    n: int = TOP_N,
) -> DataFrame:
    """Return the most frequent non-null values of each key column, scanning each column once.

    Ties are broken by ascending value in the column's original type, so ids compare numerically.
    """
    counts = count_column_values(read_table(spark, data_dir, "usage_events"), columns)
    top_values = top_ranked_per_group(
        counts.dropna("all", subset=list(columns)),
        ["key_set"],
        [F.desc("key_rows"), *columns],
        n,
    )
    return top_values.select(
        key_set_name(columns).alias("column_name"),
        "place",
        F.coalesce(*[F.col(column).cast("string") for column in columns]).alias(
            "key_value"
        ),
        F.col("key_rows").alias("total_count"),
    )


def area_first_week_flags(
    spark: SparkSession, data_dir: str, days: int = FIRST_WEEK_DAYS
) -> DataFrame:
    """Flag activity in the first ``days`` days of any month, per company and normalized product area."""
    events = read_table(spark, data_dir, "usage_events")
    keys = ["company_id", normalize_text("product_area").alias("area")]
    return group_flag(
        events,
        keys,
        first_week_of_month(utc_date("created_at"), days),
        "active_first_week",
    )


def frequent_action_counts(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = ("product_area", "event_action", "device_os"),
    min_count: int = 10,
) -> DataFrame:
    """Count events by area, action and device, keeping groups with at least ``min_count`` events."""
    return group_counts(
        read_table(spark, data_dir, "usage_events"), keys, "total_events", min_count
    )


def report_on_order_tables(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Report on order data: top suppliers, first-week high-priority flags per customer, and line status counts."""
    line_items = read_table(spark, data_dir, "lineitem")
    orders = read_table(spark, data_dir, "orders")
    is_priority_first_week = F.col("o_orderpriority").isin(
        *HIGH_PRIORITIES
    ) & first_week_of_month("o_orderdate")
    results = {
        "b": top_n_groups(line_items, "l_suppkey", n, "total").withColumnRenamed(
            "l_suppkey", "group_id"
        ),
        "c": group_flag(
            orders,
            [F.col("o_custkey").alias("group_id")],
            is_priority_first_week,
            "active_first_week",
        ),
        "d": group_counts(line_items, ["l_returnflag", "l_linestatus"], "total"),
    }
    combined = union_by_name(
        result.withColumn("task", F.lit(task)) for task, result in results.items()
    )
    return combined.select(
        "task", "group_id", "l_returnflag", "l_linestatus", "total", "active_first_week"
    )
