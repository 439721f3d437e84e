"""Incremental upserts of feed deliveries into the report's stored counts and flags, without a full recompute."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyline.functions.usage import is_first_week_timesheets
from tallyline.operators.grouping import any_true
from tallyline.operators.joins import join_lookup
from tallyline.operators.totals import RunningTotals
from tallyline.plans.report.questions import FIRST_WEEK_FLAG
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable
from tallyline.sources.tables import create_literal_df, read_table
from tallyline.sources.workspace import resolve_job_dir, materialize

BATCHES = 3
INITIAL_FLAG = "initially_active"


class DeliveryTotals:
    """A stored aggregate per key, initialized from the history and updated exactly once per delivery.

    ``measure`` aggregates events and ``merge_func`` merges partial aggregates. The ``current`` table has one row
    per key, and ``names`` gives its initial and current value columns, in that order. Keys missing from the
    history use ``absent`` as their initial value. The ``receipts`` table records the delivery ids of each batch.
    Receipts are written first and are only considered committed once ``current`` has that batch number.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        keys: Sequence[str],
        measure: Column,
        merge_func: Callable[[str], Column],
        names: tuple[str, str],
        absent: Column,
    ):
        self.current = OutputTable(spark, join_path(output_dir, "current"))
        self.receipts = OutputTable(spark, join_path(output_dir, "receipts"))
        self.keys = keys
        self.measure = measure
        self.names = names
        self.absent = absent
        self._totals = RunningTotals(
            self.current, keys, dict.fromkeys(names, merge_func)
        )

    def start(self, history: DataFrame) -> None:
        """Initialize the aggregates from the history if the table does not exist yet."""
        if not self.current.exists():
            self._totals.merge(self._figures(history, initial=self.measure), batch=0)

    def merge(self, feed: DataFrame, batches: int = 1) -> None:
        """Upsert the unprocessed deliveries in ``feed`` in roughly equal batches, never splitting a delivery.

        Each batch commits separately, so an interrupted run resumes with the remaining batches. A batch is a
        range of delivery ids, which lets its scan skip the rest of the feed. An anti join is only needed
        when that range overlaps the range of ids already processed.
        """
        receipts = materialize(
            self._valid_receipts().select(
                "delivery_id", F.col("delivery_id").alias("receipt")
            )
        )
        deliveries = (
            feed.select("delivery_id").distinct().join(receipts, "delivery_id", "left")
        )
        new_id = F.when(F.col("receipt").isNull(), F.col("delivery_id"))
        quantiles = F.percentile_approx(
            new_id, [(i + 1) / batches for i in range(batches)]
        )
        start_id, upper_bounds, max_new_id, max_processed_id = deliveries.agg(
            F.min(new_id), quantiles, F.max(new_id), F.max("receipt")
        ).first()
        if start_id is None:
            return
        # Quantiles are rounded to doubles, so the last batch ends at the exact maximum instead.
        for end_id in sorted(
            {
                max_new_id,
                *[
                    bound
                    for bound in upper_bounds[:-1]
                    if start_id <= bound < max_new_id
                ],
            }
        ):
            in_batch = F.col("delivery_id").between(start_id, end_id)
            batch = feed.filter(in_batch)
            if max_processed_id is not None and start_id < max_processed_id:
                batch = join_lookup(
                    batch,
                    materialize(receipts.filter(in_batch)),
                    ["delivery_id"],
                    "left_anti",
                )
            self._apply(batch)
            start_id = end_id + 1

    def _valid_receipts(self) -> DataFrame:
        """Roll back the receipts of any uncommitted batch and return the committed receipts."""
        if not self.receipts.exists():
            return create_literal_df(self.receipts.spark, [], "delivery_id bigint")
        last_committed_batch = self.current.last_batch()
        if (
            not self.receipts.read()
            .filter(F.col("batch") > last_committed_batch)
            .isEmpty()
        ):
            self.receipts.replace(
                self.receipts.read().filter(F.col("batch") <= last_committed_batch)
            )
        return self.receipts.read()

    def _apply(self, batch: DataFrame) -> None:
        batch_id = self.current.last_batch() + 1
        self.receipts.append(
            batch.select("delivery_id")
            .distinct()
            .withColumn("batch", F.lit(batch_id).cast("bigint"))
        )
        self._totals.merge(self._figures(batch, initial=self.absent), batch_id)

    def _figures(self, events: DataFrame, initial: Column) -> DataFrame:
        return (
            events.groupBy(*self.keys)
            .agg(initial, self.measure)
            .toDF(*self.keys, *self.names)
        )


def open_counts_table(spark: SparkSession, output_dir: str) -> DeliveryTotals:
    """Open the stored event counts per location and device."""
    keys = ["location_id", "device_os"]
    value_columns = ("initial_events", "total_events")
    return DeliveryTotals(
        spark,
        output_dir,
        keys,
        F.count("*"),
        F.sum,
        value_columns,
        F.lit(0).cast("bigint"),
    )


def open_flags_table(spark: SparkSession, output_dir: str) -> DeliveryTotals:
    """Open the stored first-week Timesheets flags per company. The initial flag is null for new companies."""
    flag = any_true(is_first_week_timesheets())
    value_columns = (INITIAL_FLAG, FIRST_WEEK_FLAG)
    return DeliveryTotals(
        spark,
        output_dir,
        ["company_id"],
        flag,
        F.bool_or,
        value_columns,
        F.lit(None).cast("boolean"),
    )


def upsert_location_device_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert the feed's new deliveries into the stored location and device counts."""
    counts = open_counts_table(
        spark, resolve_job_dir(spark, output_dir, "location-device-counts")
    )
    counts.start(read_table(spark, data_dir, "usage_events"))
    counts.merge(read_table(spark, data_dir, "usage_feed"), batches)
    return counts.current.read()


def upsert_first_week_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Upsert new deliveries into the stored Timesheets flags and return each company's flag and ``change_kind``."""
    flags = open_flags_table(
        spark, resolve_job_dir(spark, output_dir, "first-week-flags")
    )
    flags.start(read_table(spark, data_dir, "usage_events"))
    flags.merge(read_table(spark, data_dir, "usage_feed"), batches)
    initial = F.col(INITIAL_FLAG)
    current = F.col(FIRST_WEEK_FLAG)
    change_kind = (
        F.when(initial.isNull(), "new")
        .when(current & ~initial, "turned_on")
        .otherwise("unchanged")
    )
    return flags.current.read().select(
        "company_id", current, change_kind.alias("change_kind")
    )
