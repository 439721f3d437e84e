"""Top-n operators that never sort a whole table or a whole group in one task."""

from collections.abc import Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_LIMIT = 2**31 - 1


def validate_limit(n: int) -> int:
    """Check that ``n`` is a non-negative integer and return it, capped at ``MAX_LIMIT``."""
    if isinstance(n, bool) or not isinstance(n, Integral) or n < 0:
        raise ValueError(f"n must be a whole number of 0 or more, not {n!r}")
    return min(int(n), MAX_LIMIT)


def top_rows(
    df: DataFrame, order: Sequence[Column], n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` rows of the table, or of each ``by`` group, sorted by ``order``."""
    if not by:
        return df.orderBy(*order).limit(validate_limit(n))
    return (
        top_ranked_per_group(df, by, order, n)
        .sortWithinPartitions(*by, "place")
        .drop("place")
    )


def top_ranked_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int | Column
) -> DataFrame:
    """Return the top ``n`` rows per group with a 1-based rank in ``place``. ``order`` must break all ties.

    Each task keeps its local top ``n`` rows per group before the group is merged. Spark does this
    automatically for a small constant ``n``; a large or column-valued ``n`` costs an extra shuffle.
    """
    if not isinstance(n, Column):
        n = validate_limit(n)
    if isinstance(n, Column) or n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = df.withColumn("_task", F.spark_partition_id())
        df = _filter_by_rank(with_partition_id, [*by, "_task"], order, n).drop(
            "_task", "place"
        )
    return _filter_by_rank(df, by, order, n)


def top_ranked_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``place``. The limit is applied before ranking."""
    return top_rows(df, order, n).withColumn(
        "place", F.row_number().over(Window.orderBy(*order))
    )


def _filter_by_rank(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int | Column
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= n)
