"""Suite evaluation. The result is a lazy DataFrame with one outcome row per check.

Row count, null and range checks from all suites share a single table scan. Uniqueness checks share
another, unless they span many columns, and each order check needs its own. A scan reads only the columns
it needs and produces one row of metrics per slice, from which each check's counts are derived.
Duplicate checks are evaluated once, and schema checks read no rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.rows import any_of, named
from tallyline.operators.grouping import count_by_key_sets, union_by_name
from tallyline.quality import checks as kinds
from tallyline.quality.checks import Check, Suite
from tallyline.quality.ordering import count_increases
from tallyline.sources.tables import literal_structs

# Up to this many counters are computed in the same aggregation as a single uniqueness check, saving a table scan.
# Beyond that, the wider shuffle rows would cost more than the extra scan.
MAX_KEY_PASS_COUNTERS = 2
MAX_COUNT = 2**63 - 1


class _CountExpressions(NamedTuple):
    """A check's element count and unexpected count, as SQL expressions over the metric columns."""

    elements: str
    unexpected: str


CANNOT_RUN = _CountExpressions("0", "1")


@dataclass
class _MetricPlan:
    """The metrics to compute from a table's rows, each with a generated alias."""

    needs_row_count: bool
    counters: dict[str, Column] = field(default_factory=dict)
    key_sets: dict[frozenset[str], str] = field(default_factory=dict)
    order_checks: dict[Check, str] = field(default_factory=dict)

    def request(self, check: Check, schema: StructType) -> _CountExpressions:
        """Register the metrics a runnable check needs and return its count expressions."""
        match check.expectation_type:
            case kinds.COLUMN_EXISTS:
                return _CountExpressions(
                    "1", "0" if check.column in schema.fieldNames() else "1"
                )
            case kinds.OF_TYPE:
                return _CountExpressions(
                    "1",
                    (
                        "0"
                        if kinds.get_type_names(schema).get(check.column) == check.type_
                        else "1"
                    ),
                )
            case kinds.ROW_COUNT:
                self.needs_row_count = True
                return _CountExpressions(
                    "row_count",
                    f"coalesce(abs(try_subtract(row_count, {check.value:d})), {MAX_COUNT})",
                )
            case kinds.NOT_NULL:
                return _CountExpressions(
                    "row_count",
                    f"row_count - {self._count_values(check.column, schema)}",
                )
            case kinds.BETWEEN:
                out_of_range_alias = f"outside{len(self.counters)}"
                self.counters[out_of_range_alias] = out_of_range(check)
                return _CountExpressions(
                    self._count_values(check.column, schema), out_of_range_alias
                )
            case kinds.DECREASING:
                prefix = self.order_checks.setdefault(
                    check, f"order{len(self.order_checks)}"
                )
                return _CountExpressions(f"{prefix}_values", f"{prefix}_rises")
            case _:
                prefix = self.key_sets.setdefault(
                    frozenset(check.key_columns), f"key{len(self.key_sets)}"
                )
                return _CountExpressions(f"{prefix}_rows", f"{prefix}_repeats")

    def compute(
        self, df: DataFrame, by: Sequence[str], slices: DataFrame | None
    ) -> DataFrame:
        """Return one row of metrics per slice. Metrics default to zero if their scan has no rows for the slice."""
        metric_dfs = [
            _compute_order_metrics(df, check, prefix, by)
            for check, prefix in self.order_checks.items()
        ]
        if len(self.key_sets) == 1 and len(self.counters) <= MAX_KEY_PASS_COUNTERS:
            metric_dfs.append(
                _compute_uniqueness_metrics(df, self.key_sets, self.counters, by)
            )
        else:
            if self.key_sets:
                metric_dfs.append(
                    _compute_uniqueness_metrics(df, self.key_sets, {}, by)
                )
            if self.counters or (self.needs_row_count and not self.key_sets):
                metric_dfs.append(_compute_row_counts(df, self.counters, by))
        if slices is not None:
            metric_dfs.append(slices.select(*by))
        if len(metric_dfs) <= 1:
            return metric_dfs[0] if metric_dfs else _single_row(df.sparkSession)
        unioned_df = union_by_name(metric_dfs)
        metric_names = [name for name in unioned_df.columns if name not in by]
        return unioned_df.groupBy(*by).agg(
            *[F.expr(f"coalesce(max({name}), 0) AS {name}") for name in metric_names]
        )

    def _count_values(self, column: str, schema: StructType) -> str:
        alias = f"values{schema.fieldNames().index(column)}"
        self.counters[alias] = named(column).isNotNull()
        return alias


def validate(
    df: DataFrame,
    *suites: Suite,
    by: Sequence[str] = (),
    slices_of: DataFrame | None = None,
    ordered: bool = False,
    with_row_count: bool = False,
) -> DataFrame:
    """Evaluate the suites on ``df``, or separately on each slice defined by the ``by`` columns.

    Returns ``by``, task, seq, expectation_type, target, element_count (elements evaluated),
    unexpected_count (violations) and success; ``with_row_count`` adds the slice's row_count. A check
    that cannot run reports 0 elements and 1 unexpected instead of raising. ``ordered`` lets order checks
    rely on the existing row order of ``df``. Slices present in ``slices_of`` are validated even if
    ``df`` has no rows for them.
    """
    plan = _MetricPlan(needs_row_count=with_row_count or bool(by))
    count_exprs = {
        check: (
            plan.request(check, df.schema)
            if check.can_run(df.schema, ordered)
            else CANNOT_RUN
        )
        for check in dict.fromkeys(check for suite in suites for check in suite.checks)
    }
    metrics_df = plan.compute(df, by, slices_of if by else None)
    return _outcomes(
        metrics_df, suites, count_exprs, [*by, "row_count"] if with_row_count else by
    )


def build_cannot_run_outcomes(spark: SparkSession, *suites: Suite) -> DataFrame:
    """Return outcomes for suites whose table is missing, with every check marked as unable to run."""
    count_exprs = {check: CANNOT_RUN for suite in suites for check in suite.checks}
    return _outcomes(_single_row(spark), suites, count_exprs, ())


def out_of_range(check: Check) -> Column:
    """Return a predicate for rows that violate a range check. Null values evaluate to null or false."""
    value, violations = named(check.column), []
    if check.min_value is not None:
        violations.append(
            value <= check.min_value if check.strict_min else value < check.min_value
        )
    if check.max_value is not None:
        violations.append(
            value >= check.max_value if check.strict_max else value > check.max_value
        )
    return any_of(violations)


def _single_row(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1)


def _compute_row_counts(
    df: DataFrame, counters: Mapping[str, Column], by: Sequence[str]
) -> DataFrame:
    """Count all rows and the rows matching each condition, without shuffling the input rows."""
    aggregations = [
        F.count_if(condition).alias(name) for name, condition in counters.items()
    ]
    return df.groupBy(*by).agg(F.count("*").alias("row_count"), *aggregations)


def _compute_uniqueness_metrics(
    df: DataFrame,
    key_sets: Mapping[frozenset[str], str],
    counters: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    """Count rows per key, then sum the row counts of duplicate keys."""
    aliases = {
        column: f"_key{i}"
        for i, column in enumerate(sorted(frozenset.union(*key_sets)))
    }
    aliased_sets = [
        [aliases[column] for column in sorted(columns)] for columns in key_sets
    ]
    keyed_df = df.select(
        *by,
        *[named(column).alias(alias) for column, alias in aliases.items()],
        *[condition.alias(name) for name, condition in counters.items()],
    )
    key_counts = count_by_key_sets(
        keyed_df, aliased_sets, by, [F.count_if(name).alias(name) for name in counters]
    )

    def sum_if(column: str, condition: str, name: str) -> Column:
        return F.expr(
            f"coalesce(sum({column}) FILTER (WHERE {condition}), 0) AS {name}"
        )

    totals = [
        sum_if("key_rows", "key_set = 0", "row_count"),
        *[sum_if(name, "key_set = 0", name) for name in counters],
    ]
    for i, (keys, prefix) in enumerate(
        zip(aliased_sets, key_sets.values(), strict=True)
    ):
        not_all_null = " OR ".join(f"{key} IS NOT NULL" for key in keys)
        has_key = f"key_set = {i} AND ({not_all_null})"
        totals.append(sum_if("key_rows", has_key, f"{prefix}_rows"))
        totals.append(
            sum_if("key_rows", f"{has_key} AND key_rows > 1", f"{prefix}_repeats")
        )
    return key_counts.groupBy(*by).agg(*totals)


def _compute_order_metrics(
    df: DataFrame, check: Check, prefix: str, by: Sequence[str]
) -> DataFrame:
    return count_increases(df, check.column, check.order_by, by).toDF(
        *by, f"{prefix}_values", f"{prefix}_rises"
    )


def _outcomes(
    metrics_df: DataFrame,
    suites: Sequence[Suite],
    count_exprs: Mapping[Check, _CountExpressions],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Explode each slice's metrics row into one outcome row per check."""
    entries = [
        (suite.task, seq, check)
        for suite in suites
        for seq, check in enumerate(suite.checks)
    ]
    labels = literal_structs(
        [
            (task, seq, check.expectation_type, check.target)
            for task, seq, check in entries
        ],
        "task string, seq int, expectation_type string, target string",
    )
    elements_sql = ", ".join(count_exprs[check].elements for _, _, check in entries)
    unexpected_sql = ", ".join(count_exprs[check].unexpected for _, _, check in entries)
    check_structs = F.arrays_zip(
        labels.alias("_label"),
        F.expr(f"array({elements_sql})").cast("array<bigint>").alias("element_count"),
        F.expr(f"array({unexpected_sql})")
        .cast("array<bigint>")
        .alias("unexpected_count"),
    )
    counts_df = metrics_df.select(*keep_columns, F.inline(check_structs)).select(
        *keep_columns, "_label.*", "element_count", "unexpected_count"
    )
    return counts_df.withColumn("success", F.col("unexpected_count") == 0)
