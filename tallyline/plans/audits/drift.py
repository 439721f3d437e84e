"""Data drift detection that compares each arrival date of the feed with the stored events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.usage import arrival_date
from tallyline.operators.grouping import group_counts
from tallyline.operators.joins import join_lookup
from tallyline.quality.profile import suggest_checks, suite_from_suggestions
from tallyline.quality.runner import validate
from tallyline.sources.schemas import TEXT_COLUMNS
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import materialize, run_concurrently


def value_shares(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return (``by``, column_name, value, rows, share) for each value of the string ``columns``, including null."""
    values = df.unpivot(list(by), list(columns), "column_name", "value")
    counts = materialize(group_counts(values, values.columns, "rows"))
    totals = counts.groupBy(*by, "column_name").agg(F.sum("rows").alias("total"))
    with_totals = join_lookup(counts, totals, [*by, "column_name"])
    return with_totals.select(
        *counts.columns, (F.col("rows") / F.col("total")).alias("share")
    )


def feed_value_drift(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Measure how each arrival date's distribution of areas, actions and devices drifts from the stored events.

    ``overlap`` is the intersection of the two distributions: 1 if they are identical, 0 if they are disjoint.
    ``new_values`` and ``new_rows`` count values absent from the stored events, such as a new spelling, and their rows.
    """
    baseline, daily = run_concurrently(
        spark,
        lambda: value_shares(read_table(spark, data_dir, "usage_events"), columns),
        lambda: value_shares(
            _read_feed_with_arrival_date(spark, data_dir), columns, by=["arrival_date"]
        ),
    )
    baseline = baseline.select("column_name", "value", "share").toDF(
        "usual_column", "usual_value", "usual_share"
    )
    same_value = (F.col("column_name") == F.col("usual_column")) & F.col(
        "value"
    ).eqNullSafe(F.col("usual_value"))
    is_new = F.col("usual_share").isNull()
    by_day_and_column = daily.join(baseline, same_value, "left").groupBy(
        "arrival_date", "column_name"
    )
    return by_day_and_column.agg(
        F.sum("rows").alias("total_rows"),
        F.count_if(is_new).alias("new_values"),
        F.sum(F.when(is_new, F.col("rows")).otherwise(0)).alias("new_rows"),
        F.sum(F.when(is_new, 0.0).otherwise(F.least("share", "usual_share"))).alias(
            "overlap"
        ),
    )


def check_feed_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each arrival date of the feed against checks inferred from the stored events."""
    suite = suite_from_suggestions(
        "usage_events", suggest_checks(read_table(spark, data_dir, "usage_events"))
    )
    return validate(
        _read_feed_with_arrival_date(spark, data_dir), suite, by=["arrival_date"]
    )


def _read_feed_with_arrival_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "usage_feed").select("*", arrival_date())
