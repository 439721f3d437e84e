"""Helpers shared by the tests."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyline.sources.outputs import OutputTable

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
MANY_PARTITIONS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark, rows, schema):
    """Create a JVM-backed DataFrame with the rows spread across multiple partitions."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def collect_rows(df):
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def bag(result, digits=9):
    """Convert a DataFrame or Arrow table to a multiset of rows, rounding floats to ``digits`` significant digits."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def normalize_column(column):
        if pa.types.is_floating(column.type):
            return [
                value and float(f"{value:.{digits}g}") for value in column.to_pylist()
            ]
        return (
            column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        ).to_pylist()

    return Counter(zip(*map(normalize_column, table.columns)))


def records(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_sql(data_dir, sql):
    """Run SQL in DuckDB with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(df):
    return re.findall(r"\bExchange (\w+)", get_executed_plan(df))


def parquet_files(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    }


def max_files_per_partition(table_dir):
    return max(
        Counter(path.parent for path in Path(table_dir).glob("*=*/*.parquet")).values()
    )


def spark_types(table):
    """Return an Arrow table's Spark type names. DuckDB sums integers as decimal(38,0), which is mapped to bigint."""
    type_names = [
        field.dataType.simpleString() for field in from_arrow_schema(table.schema)
    ]
    return ["bigint" if name == "decimal(38,0)" else name for name in type_names]


def sum_plan_metric(df, node_name, metric):
    """Execute the query and sum a metric over the plan nodes whose name contains ``node_name``."""

    def walk_plan(node):
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk_plan(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    matching_nodes = [
        node
        for node in walk_plan(df._jdf.queryExecution().executedPlan())
        if node_name in node.nodeName()
    ]
    return sum(node.metrics().apply(metric).value() for node in matching_nodes)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopping_at_commit(monkeypatch, number, after=False):
    """Simulate a crash just before the ``number``-th file swap, or just after it begins if ``after`` is set."""
    original_begin_swap = OutputTable._begin_swap
    commit_counter = count(1)

    def failing_begin_swap(*args):
        should_fail = next(commit_counter) == number
        if after or not should_fail:
            original_begin_swap(*args)
        if should_fail:
            raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(OutputTable, "_begin_swap", failing_begin_swap)
        yield
