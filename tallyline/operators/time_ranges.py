"""Range predicates that cover a batch's timestamps, so that a Parquet reader can skip row groups and pages."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyline.functions.time import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_divide,
    utc_date,
)

# The ranges are evaluated for every row read, so more ranges skip more data but cost more per row.
MAX_RANGES = 128
# The start of 1901. Spark rebases earlier bounds to the Julian calendar on pushdown, which can shift them.
EARLIEST_BOUND = -2_177_452_800 * MICROS_PER_SECOND


class TimeCoverage(NamedTuple):
    """A batch's row count per UTC date (a string or None), and a predicate that matches all its timestamps."""

    rows_per_date: dict[str | None, int]
    condition: Column


def compute_time_coverage(
    df: DataFrame, column: str, max_ranges: int = MAX_RANGES
) -> TimeCoverage:
    """Cover the timestamps in ``column``, including null, with at most ``max_ranges`` ranges split at the widest gaps.

    Timestamps are pre-aggregated by second, so each date has at most 86,400 rows regardless of batch size.
    """
    micros = epoch_micros(column)
    date = utc_date(column).cast("string").alias("date")
    per_second = df.groupBy(date, floor_divide(micros, MICROS_PER_SECOND)).agg(
        F.min(micros).alias("first"),
        F.max(micros).alias("last"),
        F.count("*").alias("rows"),
    )
    prev_last = F.lag("last").over(Window.partitionBy("date").orderBy("first"))
    gap = F.when(
        prev_last.isNotNull(), F.array(F.col("first") - prev_last, prev_last, "first")
    )
    top_gaps = F.slice(
        F.sort_array(F.collect_list("gap"), asc=False), 1, max_ranges
    ).alias("gaps")
    by_date = per_second.withColumn("gap", gap).groupBy("date")
    # One row per calendar date.
    dates = by_date.agg(
        F.sum("rows").alias("rows"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        top_gaps,
    )
    dates = dates.collect()

    non_null = sorted((day for day in dates if day.date), key=lambda day: day.first)
    gaps = [gap for day in non_null for gap in day.gaps]
    gaps += [
        [next_day.first - day.last, day.last, next_day.first]
        for day, next_day in zip(non_null, non_null[1:])
    ]
    bounds = sorted(
        bound
        for _, *gap_bounds in sorted(gaps, reverse=True)[: max_ranges - 1]
        for bound in gap_bounds
    )
    bounds = [non_null[0].first, *bounds, non_null[-1].last] if non_null else []
    predicates = [
        _range_predicate(column, first, last)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]
    predicates.append(f"`{column}` IS NULL" if len(non_null) < len(dates) else "false")
    return TimeCoverage(
        {day.date: day.rows for day in dates}, F.expr(" OR ".join(predicates))
    )


def _range_predicate(column: str, first: int, last: int) -> str:
    upper_bound = f"`{column}` <= timestamp_micros({max(last, EARLIEST_BOUND)})"
    return (
        upper_bound
        if first < EARLIEST_BOUND
        else f"`{column}` >= timestamp_micros({first}) AND {upper_bound}"
    )
