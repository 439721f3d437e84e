"""The suite store: a table of (task, target_table, suite_json) whose checks are loaded at runtime."""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.functions.rows import named
from tallyline.operators.grouping import union_by_name
from tallyline.quality.checks import BETWEEN, OF_TYPE, ROW_COUNT, Suite, get_type_names
from tallyline.quality.documents import explode_checks, parse_documents, to_suite
from tallyline.quality.runner import build_cannot_run_outcomes, validate
from tallyline.quality.verdicts import report_outcomes
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable
from tallyline.sources.tables import create_literal_df, read_table
from tallyline.sources.workspace import checkpoint, resolve_job_dir

KNOWN_TARGETS = ("usage_events", "usage_feed", "usage_export", "deliveries")

SuitesByTarget = dict[str | None, list[Suite]]


def read_suite_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the store as (task, target_table, checks). Unparseable documents are reported and have null checks."""
    store = parse_documents(read_table(spark, data_dir, "check_suites"))
    for row in store.filter(F.col("checks").isNull()).select("task").toLocalIterator():
        print(f"{row.task}: unreadable")
    return store


def group_suites_by_target(
    store: DataFrame, targets: Collection[str] = KNOWN_TARGETS
) -> SuitesByTarget:
    """Group the parsed suites by target table, with suites for unknown tables under None.

    Suites are the configuration used to build the queries, so they must be collected to the driver.
    """
    suites = defaultdict(list)
    for row in store.filter(F.col("checks").isNotNull()).collect():
        suites[row.target_table if row.target_table in targets else None].append(
            to_suite(row)
        )
    return suites


def read_targets(
    spark: SparkSession, data_dir: str, suites: SuitesByTarget
) -> dict[str, DataFrame]:
    """Read the known target tables of the suites."""
    return {
        table: read_table(spark, data_dir, table)
        for table in suites
        if table is not None
    }


def run_suites(
    spark: SparkSession, targets: Mapping[str, DataFrame], suites: SuitesByTarget
) -> DataFrame:
    """Run the suites from ``group_suites_by_target`` and return their outcomes. Suites for one table share its scans."""
    outcomes = [validate(df, *suites[table]) for table, df in targets.items()]
    return union_by_name(
        [*outcomes, build_cannot_run_outcomes(spark, *suites.get(None, ()))]
    )


def load_stored_suites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the checks of the stored suites with typed arguments, and print which documents cannot be parsed."""
    return explode_checks(read_suite_store(spark, data_dir)).select(
        "task",
        "seq",
        "target_table",
        "expectation_type",
        "target",
        "type_name",
        "expected_rows",
        "min_value",
        "max_value",
        "strict_min",
        "strict_max",
        "order_by",
    )


def run_stored_suites(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stored suite on its target table and write each check's outcome to the ``outcomes`` table."""
    outcomes = OutputTable(
        spark,
        join_path(resolve_job_dir(spark, output_dir, "stored-suites"), "outcomes"),
    )
    suites = group_suites_by_target(read_suite_store(spark, data_dir))
    outcomes.replace(run_suites(spark, read_targets(spark, data_dir, suites), suites))
    return outcomes.read()


def report_suite_failures(
    spark: SparkSession, data_dir: str, raise_on_failure: bool = False
) -> DataFrame:
    """Report each stored suite's verdict (passed, failed or unreadable) and list its failed checks."""
    store = read_suite_store(spark, data_dir)
    suites = group_suites_by_target(store)
    targets = read_targets(spark, data_dir, suites)
    outcomes = checkpoint(run_suites(spark, targets, suites))
    schemas = _schemas_by_suite(targets, suites)
    details = {
        key: text
        for suite, schema in schemas.items()
        for key, text in suite.explain(schema).items()
    }
    report_outcomes(
        outcomes,
        sorted(suite.task for suite in schemas),
        raise_on_failure=raise_on_failure,
        details=details,
    )

    failed = (
        outcomes.filter(~F.col("success"))
        .groupBy("task")
        .agg(F.sort_array(F.collect_list("seq")).alias("seqs"))
    )
    verdict = (
        F.when(F.col("checks").isNull(), "unreadable")
        .when(F.col("seqs").isNull(), "passed")
        .otherwise("failed")
    )
    return store.join(failed, "task", "left").select(
        "task",
        "target_table",
        verdict.alias("verdict"),
        F.coalesce(F.array_size("checks"), F.lit(0)).alias("checks"),
        F.coalesce(F.array_size("seqs"), F.lit(0)).alias("failed_checks"),
        F.concat_ws(",", F.col("seqs").cast("array<string>")).alias("failed_seqs"),
    )


def explain_failed_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected and observed values for each failed check of the stored suites."""
    store = read_suite_store(spark, data_dir)
    suites = group_suites_by_target(store)
    targets = read_targets(spark, data_dir, suites)
    schema_info = [
        (
            suite.task,
            seq,
            schema is not None and check.can_run(schema),
            get_type_names(schema or ()).get(check.column),
        )
        for suite, schema in _schemas_by_suite(targets, suites).items()
        for seq, check in enumerate(suite.checks)
    ]
    schema_info_df = create_literal_df(
        spark, schema_info, "task string, seq int, can_run boolean, found_type string"
    )
    failed = checkpoint(
        run_suites(spark, targets, suites)
        .filter(~F.col("success"))
        .join(explode_checks(store).drop("expectation_type", "target"), ["task", "seq"])
        .join(schema_info_df, ["task", "seq"])
    )

    def null_unless(expectation_type: str, *names: str) -> list[Column]:
        return [
            F.when(_is_runnable_expectation(expectation_type), F.col(name)).alias(name)
            for name in names
        ]

    with_min_max = failed.join(
        _compute_min_max(failed, targets), ["target_table", "column"], "left"
    )
    report = with_min_max.withColumnRenamed("type_name", "expected_type").select(
        *[
            "task",
            "seq",
            "expectation_type",
            "target",
            "element_count",
            "unexpected_count",
            "can_run",
        ],
        *null_unless(OF_TYPE, "expected_type", "found_type"),
        *null_unless(ROW_COUNT, "expected_rows"),
        *null_unless(
            BETWEEN,
            "min_value",
            "max_value",
            "strict_min",
            "strict_max",
            "found_min",
            "found_max",
        ),
    )
    report = checkpoint(report)
    for failure in report.orderBy("task", "seq").toLocalIterator():
        print(
            ", ".join(
                f"{name}={value}"
                for name, value in failure.asDict().items()
                if value is not None
            )
        )
    return report


def _schemas_by_suite(
    targets: Mapping[str, DataFrame], suites: SuitesByTarget
) -> dict[Suite, StructType | None]:
    return {
        suite: table and targets[table].schema
        for table in suites
        for suite in suites[table]
    }


def _is_runnable_expectation(expectation_type: str) -> Column:
    return F.col("can_run") & (F.col("expectation_type") == expectation_type)


def _compute_min_max(failed: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the min and max of each column that fails a range check, in one scan per table."""
    schema = "target_table string, column string, found_min double, found_max double"
    parts = [create_literal_df(failed.sparkSession, [], schema)]
    out_of_range = (
        failed.filter(_is_runnable_expectation(BETWEEN))
        .groupBy("target_table")
        .agg(F.collect_set("column"))
    )
    for table, columns in out_of_range.collect():
        min_max = [
            F.struct(
                F.lit(name),
                *[agg(named(name)).cast("double") for agg in (F.min, F.max)],
            )
            for name in columns
        ]
        per_column = (
            targets[table]
            .agg(F.array(*min_max).alias("ends"))
            .select(F.lit(table), F.inline("ends"))
        )
        parts.append(per_column.toDF(*parts[0].columns))
    return union_by_name(parts)
