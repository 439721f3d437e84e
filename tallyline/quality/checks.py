"""The eight check types and the suites that group them. Checks are plain data, evaluated by ``runner``."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import NamedTuple

from pyspark.sql.types import (
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Expectation type names used in stored suites.
COLUMN_EXISTS = "expect_column_to_exist"
OF_TYPE = "expect_column_values_to_be_of_type"
ROW_COUNT = "expect_table_row_count_to_equal"
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
COMPOUND_UNIQUE = "expect_compound_columns_to_be_unique"
BETWEEN = "expect_column_values_to_be_between"
DECREASING = "expect_column_values_to_be_decreasing"

REQUIRED_ARGUMENTS = {
    COLUMN_EXISTS: ("column",),
    OF_TYPE: ("column", "type_"),
    ROW_COUNT: ("value",),
    NOT_NULL: ("column",),
    UNIQUE: ("column",),
    COMPOUND_UNIQUE: ("column_list",),
    BETWEEN: ("column",),
    DECREASING: ("column",),
}

Bound = int | float | date | None


class SortKey(NamedTuple):
    """A sort column and direction for a ``decreasing`` check. Nulls sort last."""

    column: str
    descending: bool = False


@dataclass(frozen=True)
class Check:
    """A single expectation on a table. The fields after the first are its arguments, named as in stored suites."""

    expectation_type: str | None
    column: str | None = None
    column_list: tuple[str, ...] = ()
    type_: str | None = None
    value: int | None = None
    min_value: Bound = None
    max_value: Bound = None
    strict_min: bool = False
    strict_max: bool = False
    order_by: tuple[SortKey, ...] = ()

    @property
    def target(self) -> str:
        """The checked column, a comma-separated list of columns, or an empty string for a table-level check."""
        return ",".join(self.column_list) if self.column is None else self.column

    @property
    def key_columns(self) -> tuple[str, ...]:
        """The columns whose values the check validates."""
        if self.expectation_type == COMPOUND_UNIQUE:
            return self.column_list
        return (
            (self.column,)
            if self.expectation_type in (NOT_NULL, UNIQUE, BETWEEN, DECREASING)
            else ()
        )

    def can_run(self, schema: StructType, ordered: bool = False) -> bool:
        """Return whether the check has all required arguments and is compatible with ``schema``.

        Column names must match exactly. ``ordered`` indicates that the input row order is meaningful,
        in which case a ``decreasing`` check without ``order_by`` uses that order.
        """
        required_args = REQUIRED_ARGUMENTS.get(self.expectation_type)
        if required_args is None or any(
            getattr(self, name) in (None, "", ()) for name in required_args
        ):
            return False
        if not set(self.key_columns) <= set(schema.fieldNames()):
            return False
        if self.expectation_type == DECREASING:
            return (
                all(key.column in schema.fieldNames() for key in self.order_by)
                if self.order_by
                else ordered
            )
        if self.expectation_type == BETWEEN:
            is_temporal = isinstance(self.min_value, date) or isinstance(
                self.max_value, date
            )
            allowed_types = (
                (DateType, TimestampType, TimestampNTZType)
                if is_temporal
                else NumericType
            )
            return isinstance(schema[self.column].dataType, allowed_types)
        return True

    def explain(self, schema: StructType | None, ordered: bool = False) -> str:
        """Return the detail message to show on failure, or an empty string if the check's counts are sufficient."""
        if schema is None or not self.can_run(schema, ordered):
            return "cannot run"
        if self.expectation_type == OF_TYPE:
            return f"expected {self.type_}, found {get_type_names(schema).get(self.column, 'no such column')}"
        if self.expectation_type == ROW_COUNT:
            return f"expected {self.value} rows"
        if self.expectation_type == BETWEEN:
            min_op = ">" if self.strict_min else ">="
            max_op = "<" if self.strict_max else "<="
            bounds = {min_op: self.min_value, max_op: self.max_value}
            return "expected " + " and ".join(
                f"{op} {bound}" for op, bound in bounds.items() if bound is not None
            )
        return ""


@dataclass(frozen=True)
class Suite:
    """An ordered collection of checks for one task."""

    task: str
    checks: Sequence[Check]

    def __post_init__(self):
        object.__setattr__(self, "checks", tuple(self.checks))

    def explain(
        self, schema: StructType | None, ordered: bool = False
    ) -> dict[tuple[str, int], str]:
        """Return the ``Check.explain`` messages keyed by (task, seq). ``schema`` is None for a missing table."""
        return {
            (self.task, seq): check.explain(schema, ordered)
            for seq, check in enumerate(self.checks)
        }

    def with_columns_renamed(self, rename: Callable[[str], str]) -> "Suite":
        """Return a copy of the suite with ``rename`` (for example ``str.upper``) applied to every column name."""
        renamed_checks = [
            replace(
                check,
                column=check.column and rename(check.column),
                column_list=tuple(map(rename, check.column_list)),
                order_by=tuple(
                    SortKey(rename(key.column), key.descending)
                    for key in check.order_by
                ),
            )
            for check in self.checks
        ]
        return Suite(self.task, renamed_checks)


def column_exists(column: str) -> Check:
    """Expect the table to have a column with exactly this name."""
    return Check(COLUMN_EXISTS, column)


def of_type(column: str, type_name: str) -> Check:
    """Expect the column to exist and have the given Spark type, such as 'LongType'."""
    return Check(OF_TYPE, column, type_=type_name)


def row_count_equals(value: int) -> Check:
    """Expect the table to have exactly ``value`` rows."""
    return Check(ROW_COUNT, value=value)


def not_null(column: str) -> Check:
    """Expect the column to contain no nulls."""
    return Check(NOT_NULL, column)


def unique(column: str) -> Check:
    """Expect the column's non-null values to be unique."""
    return Check(UNIQUE, column)


def compound_unique(*columns: str) -> Check:
    """Expect the columns to form a unique composite key. Nulls compare equal; all-null keys are ignored."""
    return Check(COMPOUND_UNIQUE, column_list=columns)


def between(
    column: str,
    min_value: Bound = None,
    max_value: Bound = None,
    strict_min: bool = False,
    strict_max: bool = False,
) -> Check:
    """Expect non-null values to be within the bounds. Bounds are inclusive unless strict; None means unbounded."""
    return Check(
        BETWEEN,
        column,
        min_value=min_value,
        max_value=max_value,
        strict_min=strict_min,
        strict_max=strict_max,
    )


def decreasing(column: str, *order_by: str | SortKey) -> Check:
    """Expect non-null values to be non-increasing when sorted by ``order_by``, or in input order if it is omitted."""
    sort_keys = tuple(SortKey(key) if isinstance(key, str) else key for key in order_by)
    return Check(DECREASING, column, order_by=sort_keys)


def get_type_names(schema: StructType) -> dict[str, str]:
    """Map each column name to its type name, as used by ``of_type``."""
    return {field.name: type(field.dataType).__name__ for field in schema}
