"""Pure-Python reference implementation of the data quality checks, over lists of dictionaries."""

import json
from collections import Counter
from itertools import pairwise

NUMERIC_TYPES = ("IntegerType", "LongType", "DoubleType")
CANNOT_RUN = (0, 1)


def parse_expectations(suite_json):
    """Return the suite's expectations, or None if the suite is malformed."""
    try:
        checks = json.loads(suite_json)["expectations"]
    except (TypeError, ValueError, KeyError):
        return None
    return (
        checks
        if type(checks) is list and all(type(check) is dict for check in checks)
        else None
    )


def get_argument(check, name, *allowed_types):
    value = check["kwargs"].get(name) if type(check.get("kwargs")) is dict else None
    if type(value) is list and not all(type(item) is str for item in value):
        return None
    return value if type(value) in allowed_types else None


def outcome(check, rows, schema):
    """Return (expectation_type, target, element_count, unexpected_count, success).

    ``schema`` maps column names to type names, or is None if the table is missing.
    """
    check_type = check.get("expectation_type")
    check_type = check_type if type(check_type) is str else None
    column = get_argument(check, "column", str)
    column_list = get_argument(check, "column_list", list)
    n_elements, n_unexpected = (
        CANNOT_RUN
        if schema is None
        else counts(check_type, check, column, column_list, rows, schema)
    )
    return (
        check_type,
        ",".join(column_list or ()) if column is None else column,
        n_elements,
        n_unexpected,
        n_unexpected == 0,
    )


def explain_check(check, rows, schema):
    """Return whether a check can run, plus its expected and actual types, expected row count, or range details."""
    check_type = check.get("expectation_type")
    column = get_argument(check, "column", str)
    if (
        schema is None
        or counts(
            check_type,
            check,
            column,
            get_argument(check, "column_list", list),
            rows,
            schema,
        )
        is CANNOT_RUN
    ):
        return False, *[None] * 9
    match check_type:
        case "expect_column_values_to_be_of_type":
            return (
                True,
                get_argument(check, "type_", str),
                schema.get(column),
                *[None] * 7,
            )
        case "expect_table_row_count_to_equal":
            return (
                True,
                None,
                None,
                get_argument(check, "value", int, float),
                *[None] * 6,
            )
        case "expect_column_values_to_be_between":
            values = [float(row[column]) for row in rows if row[column] is not None]
            bounds = [
                get_argument(check, name, int, float)
                for name in ("min_value", "max_value")
            ]
            strict = [
                bool(get_argument(check, name, bool))
                for name in ("strict_min", "strict_max")
            ]
            return (
                True,
                *[None] * 3,
                *[bound and float(bound) for bound in bounds],
                *strict,
                min(values),
                max(values),
            )
    return True, *[None] * 9


def counts(check_type, check, column, column_list, rows, schema):
    values = [row[column] for row in rows if row.get(column) is not None]
    type_name = get_argument(check, "type_", str)
    order_by = get_argument(check, "order_by", str)
    value, low, high = (
        get_argument(check, name, int, float)
        for name in ("value", "min_value", "max_value")
    )
    match check_type:
        case "expect_column_to_exist" if column:
            return 1, int(column not in schema)
        case "expect_column_values_to_be_of_type" if column and type_name:
            return 1, int(schema.get(column) != type_name)
        case "expect_table_row_count_to_equal" if value is not None and value % 1 == 0:
            return len(rows), abs(len(rows) - int(value))
        case "expect_column_values_to_not_be_null" if column in schema:
            return len(rows), len(rows) - len(values)
        case "expect_column_values_to_be_unique" if column in schema:
            return repeats(values)
        case "expect_compound_columns_to_be_unique" if column_list and set(
            column_list
        ) <= set(schema):
            keys = [tuple(row[name] for name in column_list) for row in rows]
            return repeats([key for key in keys if set(key) != {None}])
        case "expect_column_values_to_be_between" if (
            schema.get(column) in NUMERIC_TYPES
        ):
            excluded = [
                bound
                for bound, flag in ((low, "strict_min"), (high, "strict_max"))
                if get_argument(check, flag, bool)
            ]
            in_range = [
                v
                for v in values
                if (low is None or v >= low) and (high is None or v <= high)
            ]
            return len(values), len(values) - len(
                [v for v in in_range if v not in excluded]
            )
        case "expect_column_values_to_be_decreasing" if (
            column in schema and order_by in schema
        ):
            pairs = [
                (row[column], row[order_by]) for row in rows if row[column] is not None
            ]
            pairs.sort(key=lambda pair: pair[0])
            pairs = sorted(reversed(pairs), key=lambda pair: (pair[1] is None, pair[1]))
            return len(values), sum(
                current[0] > previous[0] for previous, current in pairwise(pairs)
            )
    return CANNOT_RUN


def repeats(keys):
    return len(keys), sum(count for count in Counter(keys).values() if count > 1)
