"""String normalization, formatting and strict parsing."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampType

from tallyline.functions.time import format_utc_timestamp

# Anchored with \z, since $ would accept a trailing newline.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def normalize_text(text: Column | str) -> Column:
    """Trim spaces (U+0020 only) and lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def format_as_string(value: Column, data_type: DataType) -> Column:
    """Format a value as a string. Timestamps are formatted in UTC with microsecond precision."""
    return (
        F.when(value.isNotNull(), format_utc_timestamp(value))
        if isinstance(data_type, TimestampType)
        else value.cast("string")
    )


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces and return null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def parse_int(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as an int; return null for other input or on overflow."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_utc_timestamp(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp; return null for other formats or invalid dates."""
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )
