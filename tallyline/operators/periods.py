"""Exact top-n items for a batch of requests, each with its own owner, period and n.

Requests for the same owner and period are computed together. Most owners have few periods and are
aggregated with a join. For an owner with many periods that join would pair every period with every row,
so its daily counts are partitioned into tiles of bounded size instead, and each tile emits only its top
items per period. All days of an item fall in the same tiles, so these candidates contain the exact result.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyline.operators.grouping import group_counts
from tallyline.operators.joins import join_lookup
from tallyline.operators.ranking import top_ranked_per_group
from tallyline.operators.skew import explode_range
from tallyline.sources.workspace import materialize

PERIOD_COLUMNS = ["owner", "first_day", "last_day"]
OPEN_END = 2**31 - 1
# Owners with more periods than this are hot and processed in tiles, which caps the join's fan-out per row.
MAX_JOINED_PERIODS = 32
# Approximate number of daily counts and periods per tile. Each tile belongs to one owner.
COUNTS_PER_TILE = 250_000
PERIODS_PER_TILE = 5_000


def top_items_per_request(visits: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``n`` most visited items for each request, breaking ties by item in ascending order.

    ``visits`` has one (owner, item, date) row per event and no nulls. ``requests`` has (request, owner,
    first_date, last_date, n) with n > 0; both dates are inclusive, and a null date leaves that end
    unbounded. Returns (request, place, item, events).
    """
    requests = requests.select(
        "request",
        "owner",
        F.coalesce(F.unix_date("first_date"), F.lit(-OPEN_END)).alias("first_day"),
        F.coalesce(F.unix_date("last_date"), F.lit(OPEN_END)).alias("last_day"),
        "n",
    )
    periods = materialize(
        requests.groupBy(*PERIOD_COLUMNS).agg(F.max("n").alias("depth"))
    )
    hot_owners = materialize(
        group_counts(periods, ["owner"], "periods", min_count=MAX_JOINED_PERIODS + 1)
    )

    # Pre-aggregate visits so that later steps see one row per owner, item and day.
    counts = materialize(
        group_counts(
            visits, ["owner", "item", F.unix_date("date").alias("day")], "events"
        )
    )
    totals = _aggregate_by_join(
        counts, join_lookup(periods, hot_owners, ["owner"], "left_anti")
    )
    if not hot_owners.isEmpty():
        totals = totals.unionByName(_top_items_per_tile(counts, periods, hot_owners))
    ranking = top_ranked_per_group(
        totals, PERIOD_COLUMNS, [F.desc("events"), F.asc("item")], F.col("depth")
    )

    # Build a prefix of each ranking for every power of two up to its depth. A request joins only the shortest prefix
    # that covers it, which has at most 2 * n rows, even if another request for that period has a much larger n.
    prefixes = ranking.withColumn(
        "cut", F.explode(F.sequence(_ceil_log2("place"), _ceil_log2("depth")))
    )
    results = join_lookup(
        requests.withColumn("cut", _ceil_log2("n")), prefixes, [*PERIOD_COLUMNS, "cut"]
    )
    return results.filter(F.col("place") <= F.col("n")).select(
        "request", "place", "item", "events"
    )


def _ceil_log2(length: str) -> Column:
    """Return ceil(log2) of the column ``length``, with a minimum of 1."""
    return F.length(F.bin(F.col(length) - 1))


def _aggregate_by_join(counts: DataFrame, periods: DataFrame) -> DataFrame:
    """Sum each item's events over each of its owner's periods."""
    in_period = join_lookup(counts, periods, ["owner"]).filter(
        F.col("day").between(F.col("first_day"), F.col("last_day"))
    )
    return in_period.groupBy(*PERIOD_COLUMNS, "depth", "item").agg(
        F.sum("events").alias("events")
    )


def _top_items_per_tile(
    counts: DataFrame, periods: DataFrame, hot_owners: DataFrame
) -> DataFrame:
    """Return the top ``depth`` items per period in each tile, an (owner, item bucket, period bucket) group."""
    daily = join_lookup(counts, hot_owners, ["owner"], "left_semi")
    owner_sizes = group_counts(daily, ["owner"], "counts").join(hot_owners, "owner")
    bucket_counts = materialize(
        owner_sizes.select(
            "owner",
            F.ceil(F.col("counts") / COUNTS_PER_TILE).alias("item_shares"),
            F.ceil(F.col("periods") / PERIODS_PER_TILE).alias("period_shares"),
        )
    )
    count_tiles = join_lookup(daily, bucket_counts, ["owner"]).select(
        *daily.columns,
        F.pmod(F.xxhash64("item"), "item_shares").alias("item_share"),
        explode_range("period_shares").alias("period_share"),
    )
    period_tiles = join_lookup(periods, bucket_counts, ["owner"]).select(
        *periods.columns,
        explode_range("item_shares").alias("item_share"),
        F.pmod(F.xxhash64(*PERIOD_COLUMNS), "period_shares").alias("period_share"),
    )
    tile_key = ["owner", "item_share", "period_share"]
    schema = StructType([*periods.schema, daily.schema["item"], daily.schema["events"]])
    return (
        count_tiles.groupBy(*tile_key)
        .cogroup(period_tiles.groupBy(*tile_key))
        .applyInArrow(_make_tile_function(), schema)
    )


def _make_tile_function() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the per-tile UDF. As a closure it is serialized with the task, so executors do not need this package."""

    def top_k_indices(totals: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of the ``k`` largest positive totals, breaking ties by lowest index."""
        threshold = np.partition(totals, -k)[-k] if k < len(totals) else 0
        candidates = np.flatnonzero(totals >= max(threshold, 1))
        return candidates[np.argsort(-totals[candidates], kind="stable")[:k]]

    def select_top_items(counts: pa.Table, periods: pa.Table) -> pa.Table:
        counts = counts.sort_by("day")
        periods = periods.select([*PERIOD_COLUMNS, "depth"]).sort_by(
            [("first_day", "ascending"), ("last_day", "ascending")]
        )
        days = counts["day"].to_numpy()
        events = counts["events"].to_numpy()
        _, item_to_row, row_to_item = np.unique(
            counts["item"].to_numpy(), return_index=True, return_inverse=True
        )
        starts = days.searchsorted(periods["first_day"].to_numpy())
        ends = days.searchsorted(periods["last_day"].to_numpy(), side="right")

        # Maintain per-item totals over a sliding window of rows, updated incrementally for each period.
        totals = np.zeros(len(item_to_row), np.int64)
        prev_start = 0
        prev_end = 0
        chunks = [np.empty((3, 0), np.int64)]
        for i, (start, end, depth) in enumerate(
            zip(starts, ends, periods["depth"].to_pylist(), strict=True)
        ):
            for added in (slice(prev_end, end), slice(start, prev_start)):
                np.add.at(totals, row_to_item[added], events[added])
            for removed in (slice(end, prev_end), slice(prev_start, start)):
                np.subtract.at(totals, row_to_item[removed], events[removed])
            prev_start, prev_end = start, end
            top_indices = top_k_indices(totals, depth)
            chunks.append(
                np.stack(
                    [
                        np.full(len(top_indices), i),
                        item_to_row[top_indices],
                        totals[top_indices],
                    ]
                )
            )

        period_rows, item_rows, top_totals = np.hstack(chunks)
        top_items = periods.take(period_rows).append_column(
            "item", counts["item"].take(item_rows)
        )
        return top_items.append_column("events", pa.array(top_totals))

    return select_top_items
