"""Choose and maintain the physical layout: partition keys, file sizes and compression."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.time import utc_month
from tallyline.functions.usage import event_date
from tallyline.operators.compaction import (
    TARGET_FILE_BYTES,
    ContentMismatchError,
    compact,
    count_files_per_date,
)
from tallyline.operators.copies import compare_row_counts
from tallyline.operators.grouping import (
    count_by_key_sets,
    group_counts,
    key_set_name,
    union_by_name,
)
from tallyline.sources.outputs import OutputTable
from tallyline.sources.schemas import TEXT_COLUMNS
from tallyline.sources.tables import list_data_files, read_table, table_path
from tallyline.sources.workspace import checkpoint, resolve_job_dir

PARTITION_SCHEMES = {
    "date": ("event_date",),
    "month": ("event_month",),
    "company_id": ("company_id",),
    "location_id": ("location_id",),
    "product_area": ("product_area",),
    "device_os": ("device_os",),
    "date_device": ("event_date", "device_os"),
}


def compare_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition count and skew for each candidate partition key.

    The exact median is computed from a histogram of partition sizes. N rows yield fewer than sqrt(2N) distinct sizes,
    so the window stays small regardless of the key's cardinality.
    """
    events = read_table(spark, data_dir, "usage_events")
    keyed_events = events.select(
        "*", event_date(), utc_month("created_at").alias("event_month")
    )
    partition_sizes = count_by_key_sets(keyed_events, list(PARTITION_SCHEMES.values()))
    histogram = group_counts(
        partition_sizes, ["key_set", F.col("key_rows").alias("size")], "partitions"
    )
    window = Window.partitionBy("key_set")
    reaches_median = F.sum("partitions").over(window.orderBy("size")) * 2 >= F.sum(
        "partitions"
    ).over(window)
    by_scheme = histogram.withColumn("reaches_middle", reaches_median).groupBy(
        "key_set"
    )
    return by_scheme.agg(
        key_set_name(list(PARTITION_SCHEMES)).alias("scheme"),
        F.sum("partitions").alias("partition_count"),
        F.min("size").alias("smallest_rows"),
        F.min(F.when(F.col("reaches_middle"), F.col("size"))).alias("median_rows"),
        F.max("size").alias("largest_rows"),
        (F.max("size") / F.sum(F.col("size") * F.col("partitions"))).alias(
            "largest_share"
        ),
    ).drop("key_set")


def compact_arrivals(
    feed: OutputTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a feed partitioned by ``arrival_date`` and return per-date metrics from before and after."""

    def count_files(alias: str) -> DataFrame:
        return (
            count_files_per_date(feed)
            .select(F.col("date").cast("date"), "files")
            .toDF("arrival_date", alias)
        )

    metrics = [
        checkpoint(group_counts(feed.read(), ["arrival_date"], "rows_before")),
        count_files("files_before"),
    ]
    compact(feed, target_file_bytes)
    by_date = feed.read().groupBy("arrival_date")
    metrics.append(
        by_date.agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("delivery_id").alias("deliveries"),
        )
    )
    metrics.append(count_files("files_after"))
    metric_cols = (
        "rows_before",
        "rows_after",
        "deliveries",
        "files_before",
        "files_after",
    )
    return (
        union_by_name(metrics)
        .groupBy("arrival_date")
        .agg(*[F.max(name).alias(name) for name in metric_cols])
    )


def recompress_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    codec: str = "zstd",
) -> DataFrame:
    """Copy the events using ``codec`` (Zstandard by default), verify that no row changed, and report storage size.

    The copy is committed only if every distinct row has the same count in the source and the copy.
    """
    source = read_table(spark, data_dir, "usage_events")
    target = OutputTable(
        spark, resolve_job_dir(spark, output_dir, "recompressed"), compression=codec
    )
    with target.staging(source) as staged:
        content_metrics = compare_contents(source, staged.read(), codec)
        target.replace(staged)
    paths = {"source": table_path(data_dir, "usage_events"), codec: target.path}
    sizes = union_by_name(
        list_data_files(spark, path).agg(
            F.lit(stage).alias("stage"), F.sum("length").alias("file_bytes")
        )
        for stage, path in paths.items()
    )
    return content_metrics.join(sizes, "stage")


def compare_contents(
    source: DataFrame, target: DataFrame, target_name: str
) -> DataFrame:
    """Verify that ``source`` and ``target`` have the same rows and return content metrics for both, in one shuffle."""
    text_bytes = F.octet_length(F.concat_ws("", *TEXT_COLUMNS))
    stage_metrics = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.coalesce(F.sum(row_count), F.lit(0)).alias("total_rows"),
            F.count_if(row_count > 0).alias("distinct_rows"),
            F.coalesce(F.sum(row_count * text_bytes), F.lit(0)).alias("text_bytes"),
        )
        for stage, row_count in (
            ("source", F.col("left_rows")),
            (target_name, F.col("right_rows")),
        )
    ]
    mismatch_expr = F.count_if(F.col("left_rows") != F.col("right_rows")).alias(
        "differing"
    )
    totals = checkpoint(
        compare_row_counts(source, target).agg(
            F.array(*stage_metrics).alias("stages"), mismatch_expr
        )
    )
    if mismatch_count := totals.first().differing:
        raise ContentMismatchError(
            f"{mismatch_count} distinct rows differ between the events and their {target_name} copy"
        )
    return totals.select(F.inline("stages"))
