"""Streaming ingestion into a clean, date-partitioned table.

Duplicates can arrive arbitrarily far apart, so deduplicating in the state store would need unbounded state.
They share an event time, though, so each micro-batch is deduplicated against clean table rows near its event times.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyline.operators.compaction import compact_if_needed
from tallyline.plans.intake.cleaning import bad_rows, filter_valid_rows
from tallyline.plans.storage.history import add_new_events, get_history_table
from tallyline.sources.files import join_path
from tallyline.sources.tables import table_path
from tallyline.sources.workspace import resolve_job_dir, run_concurrently
from tallyline.streaming import feed


class ValidatedIngest:
    """Streaming job that writes valid events to ``clean`` and invalid records, with reasons, to ``quarantine``.

    A date partition of either table is compacted once it has ``compact_after`` small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        compact_after: int = feed.COMPACT_AFTER,
    ):
        self.output_dir = output_dir
        self.compact_after = compact_after
        self.clean = get_history_table(spark, join_path(output_dir, "clean"))
        self.quarantine = feed.get_side_output_table(
            spark, join_path(output_dir, "quarantine")
        )

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Run any compaction left pending by an interrupted run, then start or resume the streaming query."""
        for table in (self.clean, self.quarantine):
            compact_if_needed(table, self.compact_after)
        return feed.start_foreach_batch(
            stream_df, self.output_dir, self.take_in, interval
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently: on replay, the quarantine skips it and its events are deduplicated."""
        batch_df.persist()
        try:
            _, new_files = run_concurrently(
                batch_df.sparkSession,
                lambda: feed.append_side_output(
                    self.quarantine, bad_rows(batch_df), batch_id, self.compact_after
                ),
                lambda: add_new_events(self.clean, filter_valid_rows(batch_df)),
            )
        finally:
            batch_df.unpersist()
        compact_if_needed(self.clean, self.compact_after, new_files)


def stream_validated_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the stream: quarantine invalid rows and store the rest, deduplicated and partitioned by event date."""
    job = ValidatedIngest(spark, resolve_job_dir(spark, output_dir, "ingest"))
    job.start(
        feed.read_feed_stream(spark, table_path(data_dir, "usage_feed"))
    ).awaitTermination()
    if not job.clean.exists():
        job.take_in(feed.create_empty_feed(spark), feed.BEFORE_FIRST_BATCH)
    return job.clean.read()
