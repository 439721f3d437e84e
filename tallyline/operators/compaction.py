"""Small-file compaction for date-partitioned tables."""

import math
from collections import defaultdict
from collections.abc import Collection, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import content_fingerprint
from tallyline.operators.copies import compare_row_counts
from tallyline.sources.outputs import Dates, OutputTable, date_of
from tallyline.sources.tables import create_literal_df

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Keep adjacent rows of a small file together in runs of 2 ** 10 so that they still compress well.
RUN_BITS = 10


class ContentMismatchError(Exception):
    """Raised when compacted files do not contain the same rows as their source files."""


def find_small_files(
    sizes: Mapping[str, int], target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, int]:
    """Return the files that are smaller than half the target size."""
    return {name: size for name, size in sizes.items() if 2 * size < target_file_bytes}


def count_files_per_date(table: OutputTable) -> DataFrame:
    """Return the current number of ``files`` and total ``bytes`` for each partition ``date`` (as a string)."""
    stats = [
        (date, len(sizes), sum(sizes.values()))
        for date, sizes in _group_files_by_date(table.file_sizes()).items()
    ]
    return create_literal_df(
        table.spark, stats, "date string, files bigint, bytes bigint"
    )


def compact(
    table: OutputTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    dates: Dates | None = None,
) -> None:
    """Merge each date's small files (see ``find_small_files``) in one Spark job, leaving other files untouched.

    The new files are swapped in only after their row counts and content are verified against the originals.
    """
    if target_file_bytes <= 0:
        raise ValueError(f"target_file_bytes must be positive, not {target_file_bytes}")
    if table.partition_by is None:
        raise ValueError(f"{table.path} is not partitioned")
    small_files = _group_files_by_date(
        find_small_files(table.file_sizes(dates), target_file_bytes)
    )
    # Skip partitions with a single small file, since there is nothing to merge.
    mergeable = {date: sizes for date, sizes in small_files.items() if len(sizes) > 1}
    if mergeable:
        file_names = [name for sizes in mergeable.values() for name in sizes]
        target_counts = {
            date: math.ceil(sum(sizes.values()) / target_file_bytes)
            for date, sizes in mergeable.items()
        }
        source_df = table.read_files(file_names)
        with table.staging(
            _repartition_for_output_files(source_df, table.partition_by, target_counts)
        ) as staged:
            _verify_same_content(source_df, staged.read(), table.partition_by)
            table.swap(staged, file_names)


def compact_if_needed(
    table: OutputTable, min_small_files: int, new_files: Collection[str] | None = None
) -> None:
    """Compact the date partitions that have at least ``min_small_files`` small files.

    Intended for incrementally loaded tables. If ``new_files`` is given, only their partitions are checked.
    """
    small_files = _group_files_by_date(
        find_small_files(
            table.file_sizes(
                None if new_files is None else set(map(date_of, new_files))
            )
        )
    )
    compact(
        table,
        dates=[
            date for date, sizes in small_files.items() if len(sizes) >= min_small_files
        ],
    )


def _group_files_by_date(sizes: Mapping[str, int]) -> dict[str | None, dict[str, int]]:
    grouped = defaultdict(dict)
    for name, size in sizes.items():
        grouped[date_of(name)][name] = size
    return grouped


def _repartition_for_output_files(
    df: DataFrame, date_column: str, target_counts: dict[str | None, int]
) -> DataFrame:
    """Repartition each date into one Spark partition per output file, preserving the original write order."""
    *partition_offsets, n_partitions = accumulate(target_counts.values(), initial=0)
    plan = create_literal_df(
        df.sparkSession,
        zip(target_counts, target_counts.values(), partition_offsets, strict=True),
        "_date string, _files int, _first_task int",
    )
    metadata = {
        name: F.col(f"_metadata.{name}")
        for name in ("file_modification_time", "file_size", "row_index")
    }
    joined = df.withColumns(metadata).join(
        F.broadcast(plan), F.col(date_column).eqNullSafe(F.to_date("_date"))
    )
    run_hash = F.xxhash64(
        "file_modification_time", "file_size", F.shiftright("row_index", RUN_BITS)
    )
    partition_id = (F.col("_first_task") + F.pmod(run_hash, "_files")).cast("int")
    return (
        joined.repartitionById(n_partitions, partition_id)
        .sortWithinPartitions(date_column, *metadata)
        .select(*df.columns)
    )


def _verify_same_content(
    source_df: DataFrame, compacted_df: DataFrame, date_column: str
) -> None:
    def compute_digest(df: DataFrame) -> DataFrame:
        fingerprint = content_fingerprint(df.columns).alias("content")
        return df.groupBy(date_column).agg(F.count("*").alias("rows"), fingerprint)

    digests = compare_row_counts(
        compute_digest(source_df), compute_digest(compacted_df)
    )
    if mismatch := digests.filter(F.col("left_rows") != F.col("right_rows")).first():
        raise ContentMismatchError(
            f"the compacted files of {mismatch[date_column]} differ from the original ones"
        )
