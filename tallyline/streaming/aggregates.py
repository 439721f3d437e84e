"""Running aggregates per location, company and hour, held in Spark's state store and upserted into a table."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.rows import any_of
from tallyline.functions.time import MICROS_PER_HOUR, truncate
from tallyline.functions.usage import (
    is_invalid_event,
    is_first_week_timesheets,
    placeholder_id_rules,
)
from tallyline.operators.grouping import any_true
from tallyline.operators.totals import RunningTotals
from tallyline.plans.report.questions import FIRST_WEEK_FLAG
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable
from tallyline.sources.tables import table_path
from tallyline.sources.workspace import resolve_job_dir
from tallyline.streaming.feed import (
    BEFORE_FIRST_BATCH,
    create_empty_feed,
    read_feed_stream,
    start_foreach_batch,
)


@dataclass(frozen=True)
class RunningAggregate:
    """A streaming aggregation written to the ``current`` table, which has one row per key.

    Every metric is monotonic, so ``latest`` can map it to the aggregate function, such as max for a count,
    that selects the newer of a key's stored and updated values.
    """

    aggregate: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]
    latest: Mapping[str, Callable[[str], Column]]

    def start(
        self, feed: DataFrame, output_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        totals = self._totals(feed.sparkSession, output_dir)
        return start_foreach_batch(
            self.aggregate(feed), output_dir, totals.merge, interval
        )

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Return the aggregates as of the last completed micro-batch."""
        return spark.read.parquet(join_path(output_dir, "current"))

    def catch_up(
        self, spark: SparkSession, input_path: str, output_dir: str
    ) -> DataFrame:
        """Process all new files at ``input_path`` and return the aggregates."""
        self.start(read_feed_stream(spark, input_path), output_dir).awaitTermination()
        table = self._totals(spark, output_dir).table
        if not table.exists():
            table.replace(self.aggregate(create_empty_feed(spark)), BEFORE_FIRST_BATCH)
        return self.read(spark, output_dir)

    def _totals(self, spark: SparkSession, output_dir: str) -> RunningTotals:
        return RunningTotals(
            OutputTable(spark, join_path(output_dir, "current")), self.keys, self.latest
        )


def _count_by_location_and_device(feed: DataFrame) -> DataFrame:
    return feed.groupBy("location_id", "device_os").agg(
        F.count("*").alias("total_events"),
        F.max("received_at").alias("last_received_at"),
    )


def _aggregate_first_week_flags(feed: DataFrame) -> DataFrame:
    qualifies = is_first_week_timesheets()
    return feed.groupBy("company_id").agg(
        any_true(qualifies).alias(FIRST_WEEK_FLAG),
        F.min(F.when(qualifies, F.col("created_at"))).alias("first_active_at"),
        F.min(F.when(qualifies, F.col("received_at"))).alias("known_since"),
    )


def _aggregate_hourly_checks(feed: DataFrame) -> DataFrame:
    return feed.groupBy(
        truncate("received_at", MICROS_PER_HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.col("company_id").isNull()).alias("null_companies"),
        F.count_if(F.col("created_at").isNull()).alias("null_times"),
        F.count_if(any_of(placeholder_id_rules().values())).alias("bad_ids"),
        (~any_true(is_invalid_event())).alias("success"),
    )


LOCATION_DEVICE_COUNTS = RunningAggregate(
    _count_by_location_and_device,
    ["location_id", "device_os"],
    {"total_events": F.max, "last_received_at": F.max},
)
FIRST_WEEK_FLAGS = RunningAggregate(
    _aggregate_first_week_flags,
    ["company_id"],
    {FIRST_WEEK_FLAG: F.bool_or, "first_active_at": F.min, "known_since": F.min},
)
HOURLY_CHECKS = RunningAggregate(
    _aggregate_hourly_checks,
    ["hour_start"],
    {
        "total_rows": F.max,
        "null_companies": F.max,
        "null_times": F.max,
        "bad_ids": F.max,
        "success": F.bool_and,
    },
)


def stream_location_device_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain running event counts per location and device from the feed stream."""
    output_dir = resolve_job_dir(spark, output_dir, "streamed-counts")
    return LOCATION_DEVICE_COUNTS.catch_up(
        spark, table_path(data_dir, "usage_feed"), output_dir
    )


def stream_first_week_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag companies from the stream as soon as they use Timesheets in a month's first week."""
    output_dir = resolve_job_dir(spark, output_dir, "streamed-flags")
    return FIRST_WEEK_FLAGS.catch_up(
        spark, table_path(data_dir, "usage_feed"), output_dir
    )


def stream_hourly_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run data quality checks per UTC arrival hour and flag failing hours without stopping the stream."""
    output_dir = resolve_job_dir(spark, output_dir, "hourly-checks")
    return HOURLY_CHECKS.catch_up(spark, table_path(data_dir, "usage_feed"), output_dir)
