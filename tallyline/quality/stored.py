"""Dataset validation in storage order: by file path, then by row index within each file."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.quality.checks import DECREASING, Check, SortKey, Suite
from tallyline.quality.runner import validate
from tallyline.quality.verdicts import report_outcomes
from tallyline.sources.tables import read_location
from tallyline.sources.workspace import checkpoint

STORED_ORDER = {
    "_stored_file": "_metadata.file_path",
    "_stored_row": "_metadata.row_index",
}


def validate_location(
    spark: SparkSession, location: str, *suites: Suite, by: Sequence[str] = ()
) -> DataFrame:
    """Evaluate suites on the Parquet files at ``location``, print the results and return the outcomes.

    Order checks without ``order_by`` use storage order, regardless of the order in which Spark reads the files.
    """
    df = read_location(spark, location)
    indexed_df = df.withColumns(
        {name: F.col(field) for name, field in STORED_ORDER.items()}
    )
    suites_with_order = [
        Suite(suite.task, map(_with_default_order, suite.checks)) for suite in suites
    ]
    outcomes = checkpoint(validate(indexed_df, *suites_with_order, by=by))
    details = {
        key: text
        for suite in suites
        for key, text in suite.explain(df.schema, ordered=True).items()
    }
    report_outcomes(outcomes, [suite.task for suite in suites], by, details=details)
    return outcomes


def _with_default_order(check: Check) -> Check:
    needs_default_order = check.expectation_type == DECREASING and not check.order_by
    return (
        replace(check, order_by=tuple(map(SortKey, STORED_ORDER)))
        if needs_default_order
        else check
    )
