"""Row-level expressions over multiple columns."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, list(conditions) or [F.lit(False)])


def any_not_null(columns: Sequence[str]) -> Column:
    """Return whether at least one of the columns is non-null."""
    return any_of(named(column).isNotNull() for column in columns)


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return reduce(operator.and_, [named(column).isNotNull() for column in columns])


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or an empty string if none is true."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the columns. Unlike plain xxhash64, it distinguishes (1, null) from (null, 1)."""
    return F.xxhash64(
        *[part for column in map(named, columns) for part in (column.isNull(), column)]
    )


def content_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum that changes if a row is dropped, duplicated or modified."""
    return F.sum(row_hash(columns).cast("decimal(38,0)"))
