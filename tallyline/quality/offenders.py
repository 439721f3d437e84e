"""Report the unexpected values that caused checks to fail, for root cause analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import any_not_null, named
from tallyline.functions.text import format_as_string
from tallyline.operators.grouping import count_by_key_sets
from tallyline.operators.ranking import top_ranked_per_group
from tallyline.quality.checks import BETWEEN, COMPOUND_UNIQUE, UNIQUE, Suite
from tallyline.quality.runner import out_of_range
from tallyline.sources.tables import create_literal_df, literal_structs

LABEL_SCHEMA = "task string, seq int, expectation_type string, target string"


def get_top_unexpected_values(df: DataFrame, suite: Suite, n: int) -> DataFrame:
    """Return the ``n`` most frequent unexpected values for each range and uniqueness check in a suite.

    The columns are task, seq, expectation_type, target, place, offending_value (a JSON array with one
    string per column) and offending_rows. Ties are broken by ascending value. Passing checks produce no rows.
    """
    labels = []
    key_sets = []
    key_exprs = {}
    formatted_values = []
    min_counts = []
    for seq, check in enumerate(suite.checks):
        if check.expectation_type not in (
            BETWEEN,
            UNIQUE,
            COMPOUND_UNIQUE,
        ) or not check.can_run(df.schema):
            continue
        is_range_check = check.expectation_type == BETWEEN
        aliases = {
            f"_key{seq}_{i}": column for i, column in enumerate(check.key_columns)
        }
        for alias, column in aliases.items():
            # Null out in-range values so that partial aggregation collapses them to one key before the shuffle.
            key_exprs[alias] = (
                F.when(out_of_range(check), named(column))
                if is_range_check
                else named(column)
            )
        labels.append((suite.task, seq, check.expectation_type, check.target))
        key_sets.append(list(aliases))
        formatted_values.append(
            F.array(
                *[
                    format_as_string(F.col(alias), df.schema[column].dataType)
                    for alias, column in aliases.items()
                ]
            )
        )
        min_counts.append(1 if is_range_check else 2)
    if not labels:
        return create_literal_df(
            df.sparkSession,
            [],
            f"{LABEL_SCHEMA}, place int, offending_value string, offending_rows bigint",
        )

    key_set = F.col("key_set")
    counts = count_by_key_sets(df.withColumns(key_exprs), key_sets)
    violations = counts.filter(
        any_not_null(list(key_exprs))
        & (F.col("key_rows") >= F.lit(min_counts)[key_set])
    )
    top_violations = top_ranked_per_group(
        violations, ["key_set"], [F.desc("key_rows"), *key_exprs], n
    )
    return top_violations.withColumn(
        "label", literal_structs(labels, LABEL_SCHEMA)[key_set]
    ).select(
        "label.*",
        "place",
        F.to_json(F.array(*formatted_values)[key_set]).alias("offending_value"),
        F.col("key_rows").alias("offending_rows"),
    )
