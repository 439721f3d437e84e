"""Serialize and parse suites as JSON documents, stored in files or in a table column.

A document is readable if it is a single valid JSON object whose ``expectations`` is an array of objects.
Unknown fields are ignored, and an argument of the wrong JSON type is treated as missing. Documents are
parsed in Spark as variants, which, unlike ``from_json``, distinguish 20 from "20".
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyline.quality.checks import BETWEEN, Check, SortKey, Suite
from tallyline.session import default_settings
from tallyline.sources import files
from tallyline.sources.tables import create_literal_df
from tallyline.sources.workspace import checkpoint

# JSON allows duplicate keys in an object. The last value is used.
PARSE_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def get_suite_path(suite_dir: str, task: str) -> str:
    """Return the path of a task's suite file."""
    return files.join_path(suite_dir, f"expectation_{task}.json")


def serialize_suite(suite: Suite) -> str:
    """Serialize a suite to a JSON string."""
    expectations = [
        {
            "expectation_type": check.expectation_type,
            "meta": {},
            "kwargs": _get_check_arguments(check),
        }
        for check in suite.checks
    ]
    # The fields of a stored suite, in their conventional order.
    document = {
        "expectation_suite_name": suite.task,
        "meta": {},
        "ge_cloud_id": None,
        "data_asset_type": "Dataset",
        "expectations": expectations,
    }
    return json.dumps(document, indent=2, allow_nan=False)


def save_suite(spark: SparkSession, suite: Suite, suite_dir: str) -> str:
    """Write ``expectation_<task>.json`` to ``suite_dir``, overwriting any existing file, and return its path."""
    path = get_suite_path(suite_dir, suite.task)
    files.write_text(spark, path, serialize_suite(suite))
    return path


def load_suites(
    spark: SparkSession, suite_dir: str, tasks: Sequence[str]
) -> dict[str, Suite]:
    """Load the saved suites for ``tasks``. Raises an error if a file is missing or unreadable."""
    return load_suite_files(
        spark, {task: get_suite_path(suite_dir, task) for task in tasks}
    )


def load_suite_files(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, Suite]:
    """Load suites like ``load_suites``, but from an explicit mapping of task name to file path."""
    documents = [(task, files.read_text(spark, path)) for task, path in paths.items()]
    with default_settings(spark, PARSE_SETTINGS):
        rows = _with_checks(
            create_literal_df(spark, documents, "task string, suite_json string")
        ).collect()
    if unreadable_paths := [paths[row.task] for row in rows if row.checks is None]:
        raise ValueError(f"not a readable suite: {', '.join(unreadable_paths)}")
    return {row.task: to_suite(row) for row in rows}


def parse_documents(documents: DataFrame) -> DataFrame:
    """Eagerly replace ``suite_json`` with ``checks``: an array of checks with typed arguments, or null if unreadable.

    Integer bounds are also returned as ``min_whole`` or ``max_whole``, since a double
    cannot represent every bigint exactly.
    """
    with default_settings(documents.sparkSession, PARSE_SETTINGS):
        return checkpoint(_with_checks(documents))


def explode_checks(parsed: DataFrame) -> DataFrame:
    """Explode ``parse_documents`` output to one row per check, with its position ``seq``, arguments and ``target``."""
    exploded = parsed.select("*", F.posexplode("checks").alias("seq", "check")).select(
        "*", "check.*"
    )
    target = F.coalesce("column", F.array_join("column_list", ","), F.lit(""))
    return exploded.withColumn("target", target).drop("checks", "check")


def to_suite(row: Row) -> Suite:
    """Convert a successfully parsed row from ``parse_documents`` to a runnable suite."""
    return Suite(row.task, [_to_check(entry) for entry in row.checks])


def _with_checks(documents: DataFrame) -> DataFrame:
    expectations = _as_array(
        _get_field(_parse_json_strict("suite_json"), "expectations"), "OBJECT"
    )
    return documents.withColumn(
        "checks", F.transform(expectations, _parse_arguments)
    ).drop("suite_json")


def _get_check_arguments(check: Check) -> dict:
    always_included = (
        ("min_value", "max_value") if check.expectation_type == BETWEEN else ()
    )
    arguments = {
        field.name: getattr(check, field.name)
        for field in fields(check)[1:]
        if getattr(check, field.name) != field.default or field.name in always_included
    }
    if any(isinstance(value, date) for value in arguments.values()):
        raise ValueError(f"a stored suite can only hold numbers as bounds: {check}")
    if check.order_by:
        if len(check.order_by) > 1 or check.order_by[0].descending:
            raise ValueError(
                f"a stored suite can only order by one ascending column: {check}"
            )
        arguments["order_by"] = check.order_by[0].column
    return arguments


def _to_check(row: Row) -> Check:
    return Check(
        expectation_type=row.expectation_type,
        column=row.column,
        column_list=tuple(row.column_list or ()),
        type_=row.type_name,
        value=row.expected_rows,
        min_value=row.min_value if row.min_whole is None else row.min_whole,
        max_value=row.max_value if row.max_whole is None else row.max_whole,
        strict_min=row.strict_min,
        strict_max=row.strict_max,
        order_by=() if row.order_by is None else (SortKey(row.order_by),),
    )


def _parse_json_strict(json_col: Column | str) -> Column:
    """Parse a JSON string as a variant, returning null if it is malformed.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the string is
    wrapped in an array followed by its own digest, which is the second element only if there is no trailing content.
    """
    digest = F.md5(json_col)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(',"'), digest, F.lit('"]'))
    )
    return F.when(
        F.try_variant_get(wrapped, "$[1]", "string") == digest,
        F.try_variant_get(wrapped, "$[0]", "variant"),
    )


def _parse_arguments(entry: Column) -> Column:
    def get_argument(name: str) -> Column:
        return _get_field(entry, f"kwargs.{name}")

    return F.struct(
        _as_string(_get_field(entry, "expectation_type")).alias("expectation_type"),
        _as_string(get_argument("column")).alias("column"),
        _as_array(get_argument("column_list"), "STRING")
        .cast("array<string>")
        .alias("column_list"),
        _as_string(get_argument("type_")).alias("type_name"),
        _as_long(get_argument("value")).alias("expected_rows"),
        _as_double(get_argument("min_value")).alias("min_value"),
        _as_double(get_argument("max_value")).alias("max_value"),
        _as_long(get_argument("min_value")).alias("min_whole"),
        _as_long(get_argument("max_value")).alias("max_whole"),
        _is_true(get_argument("strict_min")).alias("strict_min"),
        _is_true(get_argument("strict_max")).alias("strict_max"),
        _as_string(get_argument("order_by")).alias("order_by"),
    )


def _get_field(value: Column, path: str) -> Column:
    return F.try_variant_get(value, f"$.{path}", "variant")


def _has_type(value: Column, type_pattern: str) -> Column:
    return F.coalesce(
        F.schema_of_variant(value).rlike(f"^({type_pattern})"), F.lit(False)
    )


def _as_array(value: Column, element_type: str) -> Column:
    items = value.try_cast("array<variant>")
    return F.when(F.forall(items, lambda item: _has_type(item, element_type)), items)


def _as_string(value: Column) -> Column:
    return F.when(_has_type(value, "STRING"), value.try_cast("string"))


def _as_double(value: Column) -> Column:
    return F.when(_has_type(value, "BIGINT|DECIMAL|DOUBLE"), value.try_cast("double"))


def _as_long(value: Column) -> Column:
    return F.when(_as_double(value) % 1 == 0, value.try_cast("bigint"))


def _is_true(value: Column) -> Column:
    return _has_type(value, "BOOLEAN") & value.try_cast("boolean")
