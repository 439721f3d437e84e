"""Stored aggregates with one row per key, updated incrementally without rereading the source events."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.operators.compaction import TARGET_FILE_BYTES, find_small_files
from tallyline.operators.joins import join_lookup
from tallyline.sources.outputs import Dates, OutputTable, StagedFiles, date_of


class RunningTotals:
    """A table with one row per key, whose measures are merged with aggregates such as sum, min, max and OR.

    Null is treated as a regular key. A merge rewrites only the files that contain one of its keys, and compacts
    small files so they do not accumulate. Files are range-partitioned by key, so a batch of nearby keys touches few.
    """

    def __init__(
        self,
        table: OutputTable,
        keys: Sequence[str],
        aggregations: Mapping[str, Callable[[str], Column]],
        target_file_bytes: int = TARGET_FILE_BYTES // 8,
    ):
        self.table = table
        self.keys = keys
        self.combine = aggregations
        self.target_file_bytes = target_file_bytes

    def merge(self, changes: DataFrame, batch: int | None = None) -> Dates:
        """Upsert ``changes`` into the stored aggregates and return the affected dates.

        ``changes`` has one row per key. Merging the same ``batch`` number again is a no-op.
        """
        table = self.table
        changes = changes.select(*self.keys, *self.combine)
        with table.staging(
            changes.hint("rebalance", table.partition_by)
            if table.partition_by
            else changes
        ) as staged:
            dates = set(map(date_of, staged.names))
            if old_files := self._files_to_rewrite(staged, dates):
                combined = (
                    table.read_files(old_files)
                    .unionByName(staged.read())
                    .repartitionByRange(*self.keys)
                )
                measures = [
                    agg_func(name).alias(name)
                    for name, agg_func in self.combine.items()
                ]
                table.swap(
                    combined.groupBy(*self.keys).agg(*measures), old_files, batch
                )
            else:
                table.append(staged, batch)
        return dates

    def _files_to_rewrite(self, changes: StagedFiles, dates: Dates) -> list[str]:
        sizes = self.table.file_sizes(dates)
        file_names = list(find_small_files(sizes, self.target_file_bytes))
        if large_files := sizes.keys() - file_names:
            key = F.struct(*self.keys).alias("key")
            stored_keys = self.table.read_files(large_files).select(
                key, self.table.file_name().alias("file")
            )
            matched = join_lookup(
                stored_keys, changes.read().select(key), ["key"], "left_semi"
            )
            file_names += [
                row.file for row in matched.select("file").distinct().collect()
            ]
        return file_names
