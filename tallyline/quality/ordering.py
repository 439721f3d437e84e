"""Count increases between consecutive values of a column without moving the table to a single partition.

The ordered rows are split into contiguous blocks, one per partition. Increases are counted within each block
independently, and only each block's first and last values are passed on for comparison across block boundaries.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tallyline.functions.rows import named
from tallyline.operators.skew import shuffle_partitions
from tallyline.quality.checks import SortKey


def count_increases(
    df: DataFrame, column: str, order_by: Sequence[SortKey] = (), by: Sequence[str] = ()
) -> DataFrame:
    """Count a column's non-null values (``values``) and increases over the previous value (``rises``) per ``by`` group.

    Ties in ``order_by`` are broken by descending value. Without ``order_by``, the existing row order
    of ``df`` is used.
    """
    sort_columns = [
        named(key.column).alias(f"_order{i}") for i, key in enumerate(order_by)
    ]
    values_df = df.select(*by, named(column).alias("_value"), *sort_columns).filter(
        F.col("_value").isNotNull()
    )
    if not order_by:
        block_stats = _compare_in_windows(_with_row_positions(values_df, by), by)
    elif by or not _has_arrow_compatible_order(values_df.schema["_value"].dataType):
        indexed_df = _with_row_positions(
            _range_partition_and_sort(values_df, order_by, by), by
        )
        # The window's default hash partitioning would assign several of these evenly sized blocks to the same task.
        block_stats = _compare_in_windows(
            indexed_df.repartitionById(shuffle_partitions(df.sparkSession), "_block"),
            by,
        )
    else:
        block_stats = _compare_within_partitions(
            _range_partition_and_sort(values_df, order_by, by)
        )
    group_stats = block_stats.groupBy(*by).agg(
        F.coalesce(F.sum("values"), F.lit(0)).alias("values"),
        F.coalesce(F.sum("rises"), F.lit(0)).alias("rises"),
        # Collects one element per partition, regardless of the row count.
        F.sort_array(F.collect_list(F.struct("_block", "first", "last"))).alias(
            "_ends"
        ),
    )
    return group_stats.select(
        *by,
        "values",
        (F.col("rises") + _count_boundary_increases(F.col("_ends"))).alias("rises"),
    )


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[SortKey], by: Sequence[str]
) -> DataFrame:
    directions = [
        F.desc_nulls_last if key.descending else F.asc_nulls_last for key in order_by
    ]
    sort_order = [
        *by,
        *[direction(f"_order{i}") for i, direction in enumerate(directions)],
        F.desc("_value"),
    ]
    # Rows that also tie on value are interchangeable, so the source partition id can safely split them across ranges.
    partitioned_df = df.withColumn("_task", F.spark_partition_id()).repartitionByRange(
        *sort_order, "_task"
    )
    return partitioned_df.sortWithinPartitions(*sort_order)


def _has_arrow_compatible_order(data_type: DataType) -> bool:
    """Return whether Arrow orders this type as Spark does. They differ for NaN, collated strings and nested values."""
    is_exact = isinstance(
        data_type,
        (IntegralType, DecimalType, DateType, TimestampType, TimestampNTZType),
    )
    return is_exact or data_type == StringType()


def _compare_within_partitions(df: DataFrame) -> DataFrame:
    """Compute block statistics for each partition in a single pass, with no additional shuffle or sort."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        value_count = 0
        increase_count = 0
        first = None
        last = []
        for column in (batch["_value"] for batch in batches if len(batch)):
            values = pa.concat_arrays([*last, column])
            value_count = value_count + len(column)
            increase_count = (
                increase_count + pc.greater(values[1:], values[:-1]).true_count
            )
            first, last = first or column[:1], [column[-1:]]
        if value_count:
            stats = [
                [TaskContext.get().partitionId()],
                [value_count],
                [increase_count],
                first,
                *last,
            ]
            yield pa.record_batch(stats, ["_block", "values", "rises", "first", "last"])

    value_type = df.schema["_value"].dataType.simpleString()
    schema = (
        f"_block long, values long, rises long, first {value_type}, last {value_type}"
    )
    return df.select("_value").mapInArrow(summarize_partition, schema)


def _with_row_positions(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.select(
        *by,
        "_value",
        F.spark_partition_id().alias("_block"),
        F.monotonically_increasing_id().alias("_position"),
    )


def _compare_in_windows(indexed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute statistics per block and group using window functions. Supports values of any type."""
    window = Window.partitionBy("_block", *by).orderBy("_position")
    value = F.col("_value")
    lag_lead_df = indexed_df.withColumns(
        {"_before": F.lag(value).over(window), "_after": F.lead(value).over(window)}
    )
    return lag_lead_df.groupBy("_block", *by).agg(
        F.count("*").alias("values"),
        F.count_if(value > F.col("_before")).alias("rises"),
        F.max(F.when(F.col("_before").isNull(), value)).alias("first"),
        F.max(F.when(F.col("_after").isNull(), value)).alias("last"),
    )


def _count_boundary_increases(boundaries: Column) -> Column:
    return F.size(
        F.filter(
            boundaries,
            lambda block, i: block["first"] > F.get(boundaries, i - 1)["last"],
        )
    )
