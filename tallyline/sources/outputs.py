"""Output tables stored as plain Parquet directories, optionally partitioned by date.

Spark's overwrite mode deletes existing data before the new data is written, and cannot overwrite a path it is
reading. New files are therefore *staged* in a hidden subdirectory, where they can be validated. A *swap* then writes
a manifest of the files to add and remove, moves the new files in and removes the old ones. If a run is interrupted
during a swap, the next run to open the table completes it from the manifest.

Only files written by the current run are ever deleted. Older files are archived in ``<table>.superseded``.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tallyline.session import default_settings
from tallyline.sources import files
from tallyline.sources.files import Folder, join_path
from tallyline.sources.tables import create_empty_df

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark's default, INT96, is larger, has no statistics for data skipping, and is not read as an instant by other engines.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Readers ignore names that start with an underscore.
STAGED = "_staged-"
INCOMING = "_incoming"
SWAP_NOTE = "swap.json"
LAST_BATCH = "_last_batch"
VISIBLE_GLOB = "[^_.]*"

# Partition values as ISO date strings. None means the null partition, or an entire unpartitioned table.
Dates = Collection[str | None]


def is_in_dates(column: str, dates: Dates) -> Column:
    """Return a predicate testing whether a date column is in ``dates``. It never evaluates to null."""
    date_array = F.from_json(
        F.lit(json.dumps(list(filter(None, dates)))), "array<string>"
    ).cast("array<date>")
    return F.coalesce(F.array_contains(date_array, F.col(column)), F.lit(None in dates))


def date_of(name: str) -> str | None:
    """Parse the partition date from the table-relative path of a partition directory or data file."""
    value = name.partition("/")[0].partition("=")[2]
    return None if value in ("", NULL_PARTITION) else value


@dataclass(frozen=True)
class StagedFiles:
    """Files that have been written but not yet committed to their table."""

    table: "OutputTable"
    folder: str
    names: list[str]
    schema: StructType

    def read(self) -> DataFrame:
        """Read the staged files. The result is valid only until they are committed."""
        return self.table.spark.read.schema(self.schema).parquet(
            join_path(self.table.path, self.folder, "files")
        )


class OutputTable:
    """A single-writer Parquet table at ``path``, optionally partitioned by one date column.

    ``options`` are passed to Spark's Parquet writer. Write methods accept a DataFrame or ``StagedFiles`` and return
    the new file names. ``batch`` is a monotonically increasing ID, such as a streaming batch ID, that makes writes
    idempotent: a write is skipped if its batch has already been committed.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None, **options
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.partition_by = partition_by
        self._options = options
        self._folder = Folder(spark, self.path)
        # Placeholder file that lets readers infer the schema of an empty partitioned table.
        self._empty_file = f"{partition_by}={NULL_PARTITION}/empty.parquet"
        self._schema = None
        self._own = set()
        self._finish_swap()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "OutputTable":
        """Open an existing table, inferring its partition column from the directory layout."""
        return cls(spark, path, _partition_column(Folder(spark, path)))

    def exists(self) -> bool:
        """Return whether the table has been written at least once."""
        self._finish_swap()
        return self._folder.any_name(VISIBLE_GLOB) is not None

    def last_batch(self) -> int | None:
        """Return the last committed batch ID, if any."""
        return (
            int(files.read_text(self.spark, join_path(self.path, LAST_BATCH)))
            if self._folder.has(LAST_BATCH)
            else None
        )

    def has_batch(self, batch: int | None) -> bool:
        """Return whether ``batch`` has already been committed."""
        self._finish_swap()
        return (
            batch is not None
            and (last_committed := self.last_batch()) is not None
            and batch <= last_committed
        )

    def dates(self) -> Dates:
        """Return the dates of the table's partition directories without listing their files."""
        self._finish_swap()
        return [date_of(name) for name in self._folder.sizes(f"{self.partition_by}=*")]

    def file_sizes(self, dates: Dates | None = None) -> dict[str, int]:
        """Return data file sizes in bytes, keyed by table-relative path and optionally filtered to ``dates``."""
        self._finish_swap()
        if self.partition_by is None:
            return self._folder.sizes(VISIBLE_GLOB)
        partition_values = (
            ["*"] if dates is None else [date or NULL_PARTITION for date in dates]
        )
        listings = (
            self._folder.sizes(f"{self.partition_by}={value}/{VISIBLE_GLOB}")
            for value in partition_values
        )
        return {
            name: size
            for sizes in listings
            for name, size in sizes.items()
            if name != self._empty_file
        }

    def file_name(self) -> Column:
        """Return a column with the table-relative path of each row's source file."""
        return F.substring_index(
            "_metadata.file_path", "/", -2 if self.partition_by else -1
        )

    def read(self) -> DataFrame:
        """Read the table. As with ``spark.read.parquet``, the partition column comes last."""
        return self.spark.read.schema(self._stored_schema()).parquet(self.path)

    def read_files(self, names: Iterable[str]) -> DataFrame:
        """Read only the given data files of the table."""
        if paths := [join_path(self.path, name) for name in names]:
            return (
                self.spark.read.schema(self._stored_schema())
                .option("basePath", self.path)
                .parquet(*paths)
            )
        return create_empty_df(self.spark, self._stored_schema())

    def stage(self, df: DataFrame) -> StagedFiles:
        """Write ``df`` to a staging directory without committing it to the table."""
        return self._stage(df, self.partition_by)

    @contextmanager
    def staging(self, df: DataFrame) -> Iterator[StagedFiles]:
        """Stage ``df`` and delete the staged files on exit unless they have been committed."""
        staged = self.stage(df)
        try:
            yield staged
        finally:
            self._take_out([staged.folder])

    def replace(
        self, data: DataFrame | StagedFiles, batch: int | None = None
    ) -> list[str]:
        """Overwrite the entire table with ``data``."""
        return self.swap(data, None, batch)

    def append(
        self, data: DataFrame | StagedFiles, batch: int | None = None
    ) -> list[str]:
        """Append ``data`` without modifying existing data files."""
        return self.swap(data, (), batch)

    def swap(
        self,
        data: DataFrame | StagedFiles,
        old_files: Iterable[str] | None,
        batch: int | None = None,
    ) -> list[str]:
        """Replace ``old_files`` with ``data``. If ``old_files`` is None, replace all data files."""
        if self.has_batch(batch):
            return []
        self._check_layout(data.schema, same_columns=old_files is not None)
        old_files = self._replaceable_files() if old_files is None else list(old_files)
        staged = data if isinstance(data, StagedFiles) else self.stage(data)
        manifest = {
            "incoming": staged.names,
            "outgoing": old_files,
            "batch": batch,
            "schema": staged.schema.jsonValue(),
        }
        files.write_text(
            self.spark,
            join_path(self.path, staged.folder, SWAP_NOTE),
            json.dumps(manifest),
        )
        self._begin_swap(staged)
        self._finish_swap()
        return staged.names

    def clear_abandoned(self) -> None:
        """Remove uncommitted staging directories from the table directory."""
        self._take_out(self._folder.sizes(f"{STAGED}*"))

    def _stage(self, df: DataFrame, partition_by: str | None) -> StagedFiles:
        staging_dir = f"{STAGED}{uuid.uuid4().hex}"
        path = join_path(self.path, staging_dir, "files")
        self._own.add(staging_dir)
        with default_settings(df.sparkSession, WRITE_SETTINGS):
            df.write.options(**self._options).parquet(path, partitionBy=partition_by)
        names = Folder(self.spark, path).sizes(
            f"*/{VISIBLE_GLOB}" if partition_by else VISIBLE_GLOB
        )
        return StagedFiles(self, staging_dir, list(names), self._as_stored(df.schema))

    def _begin_swap(self, staged: StagedFiles) -> None:
        """Commit the swap with a single rename. After this point, either this run or a later one will complete it."""
        self._folder.move(staged.folder, join_path(self.path, INCOMING))
        self._own.discard(staged.folder)
        self._own.update([INCOMING, *staged.names])

    def _finish_swap(self) -> None:
        """Complete the pending swap, if any, from its manifest. Each step is idempotent."""
        if self._folder.has(join_path(INCOMING, SWAP_NOTE)):
            manifest = json.loads(
                files.read_text(self.spark, join_path(self.path, INCOMING, SWAP_NOTE))
            )
            self._schema = StructType.fromJson(manifest["schema"])
            self._move_in(manifest["incoming"])
            self._take_out(manifest["outgoing"])
            if manifest["incoming"]:
                self._take_out([self._empty_file])
            elif self._any_file() is None:
                self._add_empty_file()
            if manifest["batch"] is not None:
                files.write_text(
                    self.spark, join_path(self.path, LAST_BATCH), str(manifest["batch"])
                )
        self._take_out([INCOMING])

    def _move_in(self, names: Collection[str]) -> None:
        """Move incoming files into the table. New partitions are moved as whole directories."""
        new_entries = {
            entry
            for entry in {name.partition("/")[0] for name in names}
            if not self._folder.has(entry)
        }
        for name in [
            *new_entries,
            *[name for name in names if name.partition("/")[0] not in new_entries],
        ]:
            if self._folder.has(join_path(INCOMING, "files", name)):
                self._folder.move(
                    join_path(INCOMING, "files", name), join_path(self.path, name)
                )

    def _take_out(self, names: Iterable[str]) -> None:
        existing_names = [name for name in names if self._folder.has(name)]
        archive_dir = join_path(f"{self.path}.superseded", uuid.uuid4().hex)
        if not self._own.issuperset(existing_names):
            print(f"superseded files of an earlier run are kept in {archive_dir}")
        for name in existing_names:
            if name in self._own:
                self._folder.delete(name)
                self._own.remove(name)
            else:
                self._folder.move(name, join_path(archive_dir, name))

    def _add_empty_file(self) -> None:
        staged = self._stage(
            create_empty_df(self.spark, self._schema).drop(self.partition_by), None
        )
        self._folder.move(
            join_path(staged.folder, "files", staged.names[0]),
            join_path(self.path, self._empty_file),
        )
        self._own.add(self._empty_file)
        self._take_out([staged.folder])

    def _replaceable_files(self) -> list[str]:
        names = list(self.file_sizes())
        if unexpected := [
            name for name in names if not name.rpartition("/")[2].startswith("part-")
        ]:
            raise ValueError(
                f"{self.path} is not replaced, since it holds more than a job's output: {unexpected[0]}"
            )
        return names

    def _check_layout(self, schema: StructType, same_columns: bool) -> None:
        if not self.exists():
            return
        if _partition_column(self._folder) != self.partition_by:
            raise ValueError(
                f"{self.path} has another partitioning than {self.partition_by}"
            )
        if (
            same_columns
            and self._as_stored(schema).simpleString()
            != self._stored_schema().simpleString()
        ):
            raise ValueError(
                f"the new rows lack the columns of {self.path}: {self._stored_schema().simpleString()}"
            )

    def _as_stored(self, schema: StructType) -> StructType:
        return StructType(
            sorted(schema, key=lambda field: field.name == self.partition_by)
        )

    def _any_file(self) -> str | None:
        return self._folder.any_name(
            f"{self.partition_by}=*/{VISIBLE_GLOB}"
            if self.partition_by
            else VISIBLE_GLOB
        )

    def _stored_schema(self) -> StructType:
        if self._schema is None:
            if (name := self._any_file()) is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            schema = self.spark.read.parquet(join_path(self.path, name)).schema
            self._schema = (
                schema.add(self.partition_by, DateType())
                if self.partition_by
                else schema
            )
        return self._schema


def _partition_column(folder: Folder) -> str | None:
    partition_dir = folder.any_name("*=*")
    return partition_dir and partition_dir.partition("=")[0]
