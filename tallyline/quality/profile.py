"""Exact column profiling and profile-based check suggestions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType, StructField

from tallyline.functions.text import format_as_string
from tallyline.operators.grouping import count_column_values
from tallyline.quality import checks
from tallyline.quality.checks import Check, Suite


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column: type, row/null/distinct counts, min and max as strings, and max string length.

    Each column is scanned once to compute value counts, and all statistics are derived from those counts.
    """
    aliases = [f"_column{i}" for i in range(len(df.columns))]
    value_counts = count_column_values(df.toDF(*aliases), aliases)

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("key_rows"))), F.lit(0))

    def build_profile(field: StructField, value: Column) -> Column:
        total_rows = count_rows_where(F.col("key_set") == 0)
        length = (
            F.length(value)
            if isinstance(field.dataType, StringType)
            else F.lit(None).cast("int")
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(type(field.dataType).__name__).alias("type_name"),
            total_rows.alias("total_rows"),
            (total_rows - count_rows_where(value.isNotNull())).alias("null_count"),
            F.count(value).alias("distinct_count"),
            format_as_string(F.min(value), field.dataType).alias("min_value"),
            format_as_string(F.max(value), field.dataType).alias("max_value"),
            F.max(length).alias("max_length"),
        )

    profiles = [
        build_profile(field, F.col(alias))
        for field, alias in zip(df.schema, aliases, strict=True)
    ]
    return value_counts.agg(F.array(*profiles).alias("profiles")).select(
        F.inline("profiles")
    )


def suggest_checks(df: DataFrame) -> DataFrame:
    """Return one row for each type, not-null, uniqueness and range check that the columns of ``df`` pass."""
    non_null_count = F.col("total_rows") - F.col("null_count")
    is_integral = F.col("column_name").isin(
        [f.name for f in df.schema if isinstance(f.dataType, IntegralType)]
    )
    conditions = {
        checks.OF_TYPE: F.lit(True),
        checks.NOT_NULL: (non_null_count > 0) & (F.col("null_count") == 0),
        checks.UNIQUE: (non_null_count > 0)
        & (F.col("distinct_count") == non_null_count),
        checks.BETWEEN: (non_null_count > 0) & is_integral,
    }
    suggested_types = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
    check_type = F.col("expectation_type")
    suggestions = profile_columns(df).withColumn(
        "expectation_type", F.explode(suggested_types)
    )
    return suggestions.select(
        F.col("column_name").alias("target"),
        check_type,
        F.when(check_type == checks.OF_TYPE, F.col("type_name")).alias("type_name"),
        F.when(
            check_type == checks.BETWEEN, F.col("min_value").try_cast("bigint")
        ).alias("min_value"),
        F.when(
            check_type == checks.BETWEEN, F.col("max_value").try_cast("bigint")
        ).alias("max_value"),
    )


def suite_from_suggestions(task: str, suggestions: DataFrame) -> Suite:
    """Collect the output of ``suggest_checks`` (at most four rows per column) into a suite."""
    suggested_checks = [
        Check(
            row.expectation_type,
            row.target,
            type_=row.type_name,
            min_value=row.min_value,
            max_value=row.max_value,
        )
        for row in suggestions.collect()
    ]
    return Suite(task, suggested_checks)
