"""Column helpers and conventions shared by all corpus operators.

Null text is treated as an empty string. Operators preserve their other input columns, but output columns
overwrite input columns of the same name.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.rows import named

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(column).cast("string")), F.lit(""))


def word_count(column: str) -> Column:
    """Count the words in a text column."""
    return F.regexp_count(sanitize_text(column), F.lit(WORD_PATTERN)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def columns_except(df: DataFrame, excluded: Iterable[str]) -> list[Column]:
    """Return the columns of ``df`` whose names are not in ``excluded`` (case-insensitive)."""
    excluded_lower = {name.lower() for name in excluded}
    return [named(name) for name in df.columns if name.lower() not in excluded_lower]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns. Downstream filters on them do not recompute the struct."""
    fields = df.select(struct).schema[0].dataType.fieldNames()
    return df.select(*columns_except(df, fields), F.inline(F.array(struct)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
