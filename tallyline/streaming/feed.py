"""Helpers for reading the feed as a stream, processing its micro-batches and writing side outputs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.usage import arrival_date
from tallyline.operators.compaction import compact_if_needed
from tallyline.session import default_settings
from tallyline.sources import files
from tallyline.sources.outputs import OutputTable
from tallyline.sources.schemas import FEED_SCHEMA
from tallyline.sources.tables import create_empty_df

# A backlog is processed in micro-batches of this size, so a restart reprocesses at most one of them.
MAX_BYTES_PER_BATCH = 256 * 1024**3
# A date partition of a streaming output table is compacted once it has this many small files.
COMPACT_AFTER = 32
BEFORE_FIRST_BATCH = -1

# Keep state on the executors' disks rather than their heaps, and checkpoint only what a batch changed.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession, path: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet file or directory at ``path``, including subdirectories, using the feed schema."""
    # The file source requires a directory unless it is given a glob, so wrap the name as "{name}".
    parent, slash, name = path.rstrip("/").rpartition("/")
    glob_pattern = f"{parent}{slash}{{{name}}}"
    # By default Spark silently ignores files modified more than a week before the newest one.
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        maxFileAge="36500d", recursiveFileLookup=True
    )
    if max_files_per_batch is None:
        return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(
            glob_pattern
        )
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
        glob_pattern
    )


def start_foreach_batch(
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch's new or updated rows and its batch ID.

    With a trigger ``interval`` such as '1 minute' the query runs until it is stopped; without one it ends once
    all available data is processed. A restart can replay the last batch, so ``process_batch`` must be idempotent.
    """
    existing_names = files.list_names(stream_df.sparkSession, output_dir)
    if existing_names and "checkpoint" not in existing_names:
        raise ValueError(
            f"{output_dir} is not empty but has no checkpoint, so the stream cannot tell where to resume"
        )
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option(
        "checkpointLocation", files.join_path(output_dir, "checkpoint")
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with default_settings(stream_df.sparkSession, STATE_SETTINGS):
        return writer.start()


def create_empty_feed(spark: SparkSession) -> DataFrame:
    """Return an empty batch. Process it as ``BEFORE_FIRST_BATCH`` to initialize the tables when no file has arrived."""
    return create_empty_df(spark, FEED_SCHEMA)


def get_side_output_table(spark: SparkSession, path: str) -> OutputTable:
    """Return the table of feed rows written by ``append_side_output``, partitioned by ``arrival_date``."""
    return OutputTable(spark, path, partition_by="arrival_date")


def append_side_output(
    table: OutputTable, df: DataFrame, batch_id: int, compact_after: int = COMPACT_AFTER
) -> None:
    """Append one micro-batch's rows to a side output table, unless that batch is already committed."""
    new_files = table.append(
        df.select("*", arrival_date()).hint("rebalance", "arrival_date"), batch_id
    )
    compact_if_needed(table, compact_after, new_files)
