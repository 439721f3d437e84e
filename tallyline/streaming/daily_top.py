"""Daily top locations by event count, updated incrementally from the stream.

Counts per day and location would grow without bound in the state store. They are stored in a table partitioned
by date instead, and each micro-batch reads and re-ranks only the affected dates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyline.functions.usage import event_date, is_late
from tallyline.operators.grouping import group_counts
from tallyline.operators.ranking import top_ranked_per_group
from tallyline.operators.totals import RunningTotals
from tallyline.plans.report.questions import TOP_N
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable, is_in_dates
from tallyline.sources.tables import table_path
from tallyline.sources.workspace import resolve_job_dir, run_concurrently
from tallyline.streaming import feed


class DailyTopLocations:
    """Streaming job that maintains the top-N ``lists``, their underlying ``counts`` and a ``late_rows`` side output."""

    def __init__(self, spark: SparkSession, output_dir: str, n: int = TOP_N):
        self.output_dir = output_dir
        self.n = n
        self.lists = OutputTable(spark, join_path(output_dir, "lists"))
        self.late_rows = feed.get_side_output_table(
            spark, join_path(output_dir, "late_rows")
        )
        counts_table = OutputTable(
            spark, join_path(output_dir, "counts"), partition_by="event_date"
        )
        self.counts = RunningTotals(
            counts_table, ["event_date", "location_id"], {"total_count": F.sum}
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query."""
        return feed.start_foreach_batch(
            stream_df, self.output_dir, self.take_in, interval
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently: on replay, tables that already committed it skip it."""
        run_concurrently(
            batch_df.sparkSession,
            lambda: feed.append_side_output(
                self.late_rows, batch_df.filter(is_late()), batch_id
            ),
            lambda: self._update_lists(
                batch_df.filter(F.col("location_id").isNotNull() & ~is_late()), batch_id
            ),
        )

    def _update_lists(self, on_time_df: DataFrame, batch_id: int) -> None:
        dates = self.counts.merge(
            group_counts(on_time_df, [event_date(), "location_id"], "total_count"),
            batch_id,
        )
        counts_df = self.counts.table.read_files(self.counts.table.file_sizes(dates))
        order_by = [F.desc("total_count"), F.asc("location_id")]
        top_df = top_ranked_per_group(counts_df, ["event_date"], order_by, self.n)
        if self.lists.exists():
            top_df = top_df.unionByName(
                self.lists.read().filter(~is_in_dates("event_date", dates))
            )
        self.lists.replace(
            top_df.select("event_date", "place", "location_id", "total_count").hint(
                "rebalance"
            ),
            batch_id,
        )


def stream_daily_top_locations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, n: int = TOP_N
) -> DataFrame:
    """Maintain each UTC day's top locations from the stream, routing rows over a day late to a side output."""
    job = DailyTopLocations(
        spark, resolve_job_dir(spark, output_dir, "daily-top-locations"), n
    )
    job.start(
        feed.read_feed_stream(spark, table_path(data_dir, "usage_feed"))
    ).awaitTermination()
    if not job.lists.exists():
        job.take_in(feed.create_empty_feed(spark), feed.BEFORE_FIRST_BATCH)
    return job.lists.read()
