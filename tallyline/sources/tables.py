"""Input tables. Each table is a ``<name>.parquet`` file or directory in the data directory."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyline.sources.files import join_path

EVENTS_VIEW = "T"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_location(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet file or directory using its stored schema."""
    return spark.read.parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_location(spark, table_path(data_dir, name))


def register_events(
    spark: SparkSession, location: str, view: str = EVENTS_VIEW
) -> DataFrame:
    """Create or replace a temp view over the events at a file, directory or object store URI.

    No cleaning or casting is applied. Object store access uses the session's settings.
    """
    read_location(spark, location).createOrReplaceTempView(view)
    return spark.table(view)


def run_query(
    spark: SparkSession, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SQL query with ``:name`` parameter markers. Parameters are bound, never interpolated into the SQL."""
    return spark.sql(query, args=dict(parameters or {}))


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the ``path`` and ``length`` of the data files at ``location`` without reading their content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
        .select("path", "length")
    )


def literal_structs(rows: Iterable[tuple], schema: str) -> Column:
    """Build a constant struct array from a few rows of strings and numbers. Much faster than one literal per value."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    return F.from_json(
        F.lit(json.dumps(records)), ArrayType(struct_type), {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows. Unlike ``createDataFrame``, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_structs(rows, schema))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *[F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )
