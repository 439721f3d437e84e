"""Sketch-based estimates with a fixed shuffle size per task, regardless of key cardinality."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import any_not_null, named, row_hash
from tallyline.sources.workspace import checkpoint

# 2 ** 14 registers give a standard error of 0.8%, and near-exact counts for a few hundred keys.
HLL_PRECISION = 14
MERGE_TASKS = 256
# Spark falls back to sort-based aggregation above this many sketch groups per task (128 by default).
MANY_SKETCHES_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}
# A frequent-items sketch's error is at most this * rows / tracked items. It may omit counts up to twice that bound.
SKETCH_ERROR = 2.625
# Spark's maximum sketch size. Error bounds that would need a larger sketch fall back to exact counts.
MAX_ITEMS_TRACKED = 1_000_000


def estimate_frequent_items(
    df: DataFrame, key: str, n: int, relative_error: float, count_as: str
) -> DataFrame:
    """Estimate the most frequent non-null values of ``key``, returning at least ``n``, or all if there are fewer.

    Counts are accurate to within ``relative_error`` times the row count. A value is omitted only if ``n`` others
    have a higher estimate, or if its count does not exceed that error bound.
    Partial frequent-items sketches are merged in two stages, so that no single task has to merge them all.
    """
    capacity = max(math.ceil(2 * SKETCH_ERROR / relative_error), n)
    values = df.select(named(key).alias("item")).filter(F.col("item").isNotNull())
    if capacity > MAX_ITEMS_TRACKED:
        return values.groupBy("item").count().toDF(key, count_as)
    merge_groups = values.withColumn(
        "merger", F.spark_partition_id() % MERGE_TASKS
    ).groupBy("merger")
    sketches = merge_groups.agg(
        F.expr(f"approx_top_k_accumulate(item, {capacity}) AS sketch")
    )
    # Group by a constant so that an empty table yields no sketch rather than an untyped one.
    merged = sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch")
    )
    top_items = checkpoint(
        merged.selectExpr(f"inline(approx_top_k_estimate(sketch, {max(n, 1)}))")
    )
    if top_items.count() < n:
        # Too few frequent values, so pad with others. They are rare enough for a count of 1 to be within the error bound.
        padding = values.groupBy(
            F.pmod(F.xxhash64("item"), F.lit(capacity + 16 * n))
        ).agg(F.min("item").alias("item"))
        top_items = (
            top_items.union(padding.select("item", F.lit(1)))
            .groupBy("item")
            .agg(F.max("count"))
        )
    return top_items.toDF(key, count_as)


def estimate_distinct_keys(
    df: DataFrame, keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the row count and approximate distinct count of each named key in one scan.

    Returns (target, element_count, approx_distinct). Rows that are null in all of a key's columns are
    ignored. Partial sketches are merged in two stages, so that no single task has to merge them all.
    """
    hashes, partials, estimates = [], [], []
    for i, (name, columns) in enumerate(keys.items()):
        hashes.append(
            F.when(any_not_null(columns), row_hash(columns)).alias(f"hash{i}")
        )
        partials.append(F.count(f"hash{i}").alias(f"rows{i}"))
        partials.append(F.hll_sketch_agg(f"hash{i}", HLL_PRECISION).alias(f"sketch{i}"))
        row_count = F.coalesce(F.sum(f"rows{i}"), F.lit(0))
        distinct_count = F.least(
            row_count, F.hll_sketch_estimate(F.hll_union_agg(f"sketch{i}"))
        )
        estimates.append(F.struct(F.lit(name), row_count, distinct_count))
    # Hash before the aggregation to benefit from codegen; a sketch function's arguments are interpreted.
    hashed = df.select(*hashes, (F.spark_partition_id() % MERGE_TASKS).alias("merger"))
    sketches = hashed.groupBy("merger").agg(*partials)
    per_key = sketches.agg(F.array(*estimates).alias("estimates")).select(
        F.inline("estimates")
    )
    return per_key.toDF("target", "element_count", "approx_distinct")
