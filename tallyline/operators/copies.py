"""Operators for deduplicating and comparing rows. All comparisons are null-safe.

They use aggregations instead of joins or row numbering, so any number of duplicates collapses to one
row per task before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.operators.grouping import order_timestamps_first


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_column: str
) -> DataFrame:
    """Keep the first row per key in ``order_by`` order, and add the key's row count as ``count_column``."""
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    first_row = F.min(F.struct(*order_by, *other_columns)).alias("_first")
    grouped = df.groupBy(*order_timestamps_first(df, keys)).agg(
        first_row, F.count("*").alias(count_column)
    )
    return grouped.select(*keys, "_first.*", count_column).select(
        *df.columns, count_column
    )


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows. Equivalent to ``distinct``, but faster when the aggregation spills."""
    return (
        df.select(*order_timestamps_first(df, df.columns))
        .distinct()
        .select(*df.columns)
    )


def compare_row_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row in two DataFrames with the same schema, as ``left_rows`` and ``right_rows``."""
    tagged = left.withColumn("_left", F.lit(True)).unionByName(
        right.withColumn("_left", F.lit(False))
    )
    return tagged.groupBy(*order_timestamps_first(left, left.columns)).agg(
        F.count_if("_left").alias("left_rows"),
        F.count_if(~F.col("_left")).alias("right_rows"),
    )


def find_new_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming`` that are not in ``existing``."""
    return (
        compare_row_counts(incoming, existing)
        .filter(F.col("right_rows") == 0)
        .select(*incoming.columns)
    )
