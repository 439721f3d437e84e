"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
FIRST_WEEK_DAYS = 7


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every bigint."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def epoch_micros(timestamp: Column | str) -> Column:
    """Return microseconds since the Unix epoch. The input is cast so that checks can still report schema drift."""
    return F.unix_micros(
        (F.col(timestamp) if isinstance(timestamp, str) else timestamp).try_cast(
            "timestamp_ltz"
        )
    )


def truncate(timestamp: Column | str, unit_micros: int) -> Column:
    """Truncate ``timestamp`` to the UTC second, hour or day, given the unit's length in microseconds."""
    timestamp_micros = epoch_micros(timestamp)
    return F.timestamp_micros(
        timestamp_micros - F.pmod(timestamp_micros, F.lit(unit_micros))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp using arithmetic, which is far cheaper than a time zone conversion."""
    return F.date_from_unix_date(
        floor_divide(epoch_micros(timestamp), MICROS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    # date_format always uses the session time zone, whereas to_csv accepts a timeZone option.
    return F.to_csv(
        F.struct(timestamp),
        {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"},
    )


def local_date(timestamp: Column | str, time_zone: Column) -> Column:
    """Return the date of a timestamp in ``time_zone``, accounting for daylight saving time."""
    return utc_date(F.from_utc_timestamp(timestamp, time_zone))


def in_utc_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Return whether a timestamp is in an inclusive UTC date range. Supports Parquet predicate pushdown."""
    return timestamp.between(
        datetime.combine(start_date, time.min, UTC),
        datetime.combine(end_date, time.max, UTC),
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds; negative if ``end`` is before ``start``."""
    return epoch_micros(end) - epoch_micros(start)


def first_week_of_month(
    date_or_timestamp: Column | str, days: int = FIRST_WEEK_DAYS
) -> Column:
    """Return whether a date or timestamp falls on day 1 to ``days`` of its month.

    Timestamps are interpreted in the session time zone; pass ``utc_date(timestamp)`` to use UTC.
    """
    return F.dayofmonth(date_or_timestamp) <= days


def region_zone_or_utc(time_zone: Column) -> Column:
    """``zone`` if it is exactly an IANA region name such as America/Chicago, else 'UTC'."""
    dummy_parts = [F.lit(part) for part in (2000, 1, 1, 0, 0, 0)]
    # Java also accepts offsets, abbreviations and SystemV/ names, none of which is an IANA region.
    is_region = time_zone.contains("/") & ~time_zone.startswith("SystemV/")
    return F.when(
        is_region & F.try_make_timestamp(*dummy_parts, time_zone).isNotNull(), time_zone
    ).otherwise("UTC")
