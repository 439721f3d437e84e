"""Salting of hot keys, so that a shuffle on (keys, salt) spreads them over many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SALT_COLUMN = "_slice"
# Only this many of the most frequent keys are salted. Any other key holds under 0.01% of the rows.
MAX_HOT_KEYS = 10_000
SLICES_PER_PARTITION = 4


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """Detects and salts keys with more than ``min_slice_rows`` rows, using an exact count per key.

    Salt buckets grow beyond that size once there are enough of them to fill the shuffle partitions evenly.
    Null is treated as a regular key. Pass ``counts`` (the key columns, then their row count) to skip counting.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        min_slice_rows: int,
        counts: DataFrame | None = None,
    ):
        self._rows = df
        self._key = F.struct(*keys)
        counts = df.groupBy(*keys).count() if counts is None else counts
        hot_counts = counts.toDF(*keys, "_rows").filter(F.col("_rows") > min_slice_rows)
        top_keys = hot_counts.orderBy(F.desc("_rows"), *keys).limit(MAX_HOT_KEYS)
        balanced_size = F.sum("_rows") / (
            SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
        )
        with_bucket_size = top_keys.agg(
            F.collect_list(F.struct(self._key.alias("_hot_key"), "_rows")).alias(
                "keys"
            ),
            F.greatest(balanced_size, F.lit(min_slice_rows)).alias("slice_rows"),
        ).select(F.inline("keys"), "slice_rows")
        self._slices = with_bucket_size.select(
            "_hot_key", F.ceil(F.col("_rows") / F.col("slice_rows")).alias("_slices")
        )

    def sliced_rows(self) -> DataFrame:
        """Return the rows with ``SALT_COLUMN`` added. The salt is 0 unless the key is hot."""
        # Salting by source partition separates even identical rows and, unlike rand(), is stable across task retries.
        with_partition_id = self._rows.withColumn("_task", F.spark_partition_id())
        return self._with_slice(with_partition_id, F.pmod("_task", "_slices")).drop(
            "_task"
        )

    def copy_per_slice(self, other: DataFrame) -> DataFrame:
        """Replicate each row of ``other``, which has the same key columns, once per salt value of its key."""
        return self._with_slice(other, explode_range("_slices"))

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(self._slices), self._key == F.col("_hot_key"), "left"
        )
        return (
            joined.fillna({"_slices": 1})
            .withColumn(SALT_COLUMN, salt)
            .drop("_hot_key", "_slices")
        )


def explode_range(limit: str) -> Column:
    """Explode each row into one row per integer from 0 up to, but excluding, the column ``limit``."""
    return F.explode(F.sequence(F.lit(0), F.col(limit) - 1))
