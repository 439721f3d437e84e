"""Row-level business rules for usage events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.rows import any_of
from tallyline.functions.time import (
    MICROS_PER_HOUR,
    first_week_of_month,
    micros_between,
    utc_date,
)

# The only two spellings of product_area that count as Timesheets.
TIMESHEETS_SPELLINGS = ("Timesheets", "timesheets")
LATE_THRESHOLD_HOURS = 24


def event_date() -> Column:
    """Return the UTC date of the event, according to the device clock."""
    return utc_date("created_at").alias("event_date")


def arrival_date() -> Column:
    """Return the UTC date on which a feed row was received."""
    return utc_date("received_at").alias("arrival_date")


def is_timesheets() -> Column:
    """Return whether the event belongs to the Timesheets product area."""
    return F.col("product_area").isin(*TIMESHEETS_SPELLINGS)


def is_first_week_timesheets() -> Column:
    """Return whether the row is a Timesheets event on day 1 to 7 of the month in UTC."""
    return is_timesheets() & first_week_of_month(utc_date("created_at"))


def is_local_first_week_timesheets() -> Column:
    """Like ``is_first_week_timesheets``, but in the session time zone."""
    return is_timesheets() & first_week_of_month(
        F.col("created_at").try_cast("timestamp_ltz")
    )


def delay_micros() -> Column:
    """Return a feed row's arrival delay in microseconds; negative if the device clock ran ahead."""
    return micros_between("created_at", "received_at")


def is_late() -> Column:
    """Return whether a feed row arrived more than a day after its event time; null if a timestamp is missing."""
    return delay_micros() > LATE_THRESHOLD_HOURS * MICROS_PER_HOUR


def placeholder_id_rules() -> dict[str, Column]:
    """Map rule names to violation conditions for placeholder ids (0 or less)."""
    return {
        "company_range": F.col("company_id") <= 0,
        "location_range": F.col("location_id") <= 0,
        "user_range": F.col("user_id") <= 0,
    }


def row_rules() -> dict[str, Column]:
    """Map each rule an event must pass to be stored to its violation condition. A null location or user is allowed."""
    return {
        "company_null": F.col("company_id").isNull(),
        "time_null": F.col("created_at").isNull(),
        **placeholder_id_rules(),
    }


def is_invalid_event() -> Column:
    """Return true if the event violates a row rule, otherwise false or null."""
    return any_of(row_rules().values())
