"""The nightly load: quarantine bad rows, append deduplicated events, refresh and validate the report, and log it.

A run processes all unlogged arrival dates as one batch, attributing each event to its earliest arrival date
for the daily metrics. The batch is first staged without modifying the target tables, and then applied to
each table under its batch id. This is idempotent, so an interrupted run is recovered by reapplying the batch.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyline.functions.time import in_utc_date_range
from tallyline.functions.usage import (
    arrival_date,
    event_date,
    is_local_first_week_timesheets,
)
from tallyline.operators.grouping import (
    group_counts,
    union_by_name,
    order_timestamps_first,
)
from tallyline.operators.ranking import top_ranked_per_group
from tallyline.operators.totals import RunningTotals
from tallyline.plans.intake.cleaning import bad_rows, filter_valid_rows
from tallyline.plans.report import questions
from tallyline.plans.report.questions import FIRST_WEEK_FLAG, TOP_N
from tallyline.plans.report.suites import INPUT_TASK, RESULT_TASKS, build_report_suites
from tallyline.plans.report.validation import validate_tasks
from tallyline.plans.storage.history import (
    append_events,
    get_history_table,
    possible_copies,
    overwrite_events,
)
from tallyline.quality.verdicts import validate_and_announce
from tallyline.sources.files import join_path
from tallyline.sources.outputs import OutputTable, StagedFiles
from tallyline.sources.schemas import EVENT_COLUMNS
from tallyline.sources.tables import read_table
from tallyline.sources.workspace import resolve_job_dir, materialize, run_concurrently

LOCATION_DEVICE_KEYS = ["location_id", "device_os"]


class _Changes(NamedTuple):
    """A batch's updates to the stored flags and counts, with one row per key."""

    flags: DataFrame
    counts: DataFrame


class NightlyLoad:
    """Maintains the ``history``, ``quarantine``, ``log`` and three result tables under ``output_dir``."""

    def __init__(self, spark: SparkSession, output_dir: str, n: int = TOP_N):
        def open_table(name: str) -> OutputTable:
            return OutputTable(spark, join_path(output_dir, name))

        self.spark = spark
        self.n = n
        self.suites = build_report_suites(n)
        self.history = get_history_table(spark, join_path(output_dir, "history"))
        self.quarantine = open_table("quarantine")
        self.top_locations = open_table("top_locations")
        self.log = open_table("log")
        self.flags = RunningTotals(
            open_table("first_week_flags"), ["company_id"], {FIRST_WEEK_FLAG: F.bool_or}
        )
        self.counts = RunningTotals(
            open_table("location_device_counts"),
            LOCATION_DEVICE_KEYS,
            {"total_events": F.sum},
        )
        self._prepared_events = open_table("last_load_events")
        self._prepared_log = open_table("last_load_log")

    def run(self, events: DataFrame, feed: DataFrame) -> None:
        """Initialize the tables from ``events`` on the first run, then load the unlogged dates in ``feed``."""
        for input_df in (events, feed):
            validate_and_announce(
                input_df, self.suites[INPUT_TASK], raise_on_failure=True
            )
        run_concurrently(
            self.spark,
            lambda: self._start_history_and_flags(events.select(*EVENT_COLUMNS)),
            lambda: self.counts.table.exists()
            or self.counts.merge(questions.location_device_counts(events)),
        )
        last_batch_id = self._prepared_log.last_batch() or 0
        if last_batch_id and not self.log.has_batch(last_batch_id):
            self._finish_stopped_load(feed, last_batch_id)
        logged_dates = _collect_dates(self.log.read()) if last_batch_id else []
        # Safe to collect to the driver: one row per calendar date.
        received_counts = self.spark.createDataFrame(
            group_counts(feed, [arrival_date()], "received_rows").toArrow()
        )
        dates = sorted(set(_collect_dates(received_counts)) - set(logged_dates))
        if dates or not last_batch_id:
            arrivals = _filter_by_arrival_dates(feed, dates)
            with self.quarantine.staging(
                bad_rows(arrivals).hint("rebalance")
            ) as rejected:
                row_counts = union_by_name(
                    [
                        received_counts,
                        group_counts(rejected.read(), ["arrival_date"], "bad_rows"),
                    ]
                )
                changes = self._prepare(arrivals, row_counts, dates, last_batch_id + 1)
                self._apply(rejected, changes, last_batch_id + 1)
        results = (
            self.top_locations.read(),
            self.flags.table.read(),
            self.counts.table.read(),
        )
        validate_tasks(dict(zip(RESULT_TASKS, results, strict=True)), self.suites)

    def _start_history_and_flags(self, events: DataFrame) -> None:
        if self.history.exists() and self.flags.table.exists():
            return
        daily_counts, company_usage = _aggregate_dates_and_usage(
            events.select("*", event_date()), "event_date"
        )
        flags = questions.first_week_flags(company_usage, used=F.col("used"))
        run_concurrently(
            self.spark,
            lambda: self.history.exists()
            or overwrite_events(self.history, events, daily_counts),
            lambda: self.flags.table.exists() or self.flags.merge(flags),
        )

    def _finish_stopped_load(self, feed: DataFrame, batch_id: int) -> None:
        new_events = self._prepared_events.read()
        arrivals = _filter_by_arrival_dates(
            feed, _collect_dates(self._prepared_log.read())
        )
        changes = _Changes(
            questions.first_week_flags(new_events),
            questions.location_device_counts(new_events),
        )
        self._apply(bad_rows(arrivals).hint("rebalance"), changes, batch_id)

    def _prepare(
        self,
        arrivals: DataFrame,
        row_counts: DataFrame,
        dates: list[date],
        batch_id: int,
    ) -> _Changes:
        """Stage the batch's new events and log entries, and return its changes, reusing the same aggregates."""
        incoming = filter_valid_rows(arrivals).select(
            *EVENT_COLUMNS, event_date(), "arrival_date"
        )
        on_stored_dates = incoming.filter(
            F.col("event_date").cast("string").isin(*self.history.dates())
        )
        existing_events = possible_copies(
            self.history, on_stored_dates.drop("arrival_date")
        )
        self._prepared_events.replace(
            _deduplicate_arrivals(incoming, existing_events).filter(
                "arrival_date IS NOT NULL"
            )
        )
        new_events = self._prepared_events.read()
        counts = self.counts.table.read()
        flagged_companies = (
            self.flags.table.read().filter(FIRST_WEEK_FLAG).select("company_id")
        )
        first_date = F.min("arrival_date").alias("arrival_date")
        (added_counts, company_usage), pair_counts = run_concurrently(
            self.spark,
            lambda: _aggregate_dates_and_usage(new_events, "arrival_date"),
            lambda: materialize(
                questions.location_device_counts(new_events, also=[first_date])
            ),
        )
        keys_by_metric = {
            "new_flags": _deduplicate_arrivals(
                company_usage.filter("used"), flagged_companies
            ),
            "new_pairs": _deduplicate_arrivals(
                pair_counts, counts.select(*LOCATION_DEVICE_KEYS)
            ),
        }
        # Attribute existing flags and pairs to the batch's first date so that the running totals include them.
        effective_date = F.coalesce(
            "arrival_date", F.lit(min(dates, default=None))
        ).alias("arrival_date")
        increments = [
            group_counts(df, [effective_date], name)
            for name, df in keys_by_metric.items()
        ]
        metrics = union_by_name(
            [
                row_counts,
                added_counts,
                *increments,
                self._top_lists(new_events, counts, dates),
            ]
        )
        daily_metrics = metrics.groupBy("arrival_date").agg(
            *[F.max(name).alias(name) for name in metrics.columns[1:]]
        )

        cumulative_window = Window.orderBy("arrival_date")
        entries = (
            daily_metrics.filter(F.col("arrival_date").isin(dates))
            .fillna(0)
            .fillna("")
            .select(
                *row_counts.columns,
                "added_rows",
                "top_locations",
                F.sum("new_flags").over(cumulative_window).alias("flagged_companies"),
                F.sum("new_pairs")
                .over(cumulative_window)
                .alias("location_device_pairs"),
            )
        )
        self._prepared_log.replace(entries, batch_id)
        return _Changes(
            questions.first_week_flags(company_usage, used=F.col("used")), pair_counts
        )

    def _top_lists(
        self, new_events: DataFrame, counts: DataFrame, dates: list[date]
    ) -> DataFrame:
        """Return the top locations as of each date. Counts only grow, so prune those ending below the current cutoff."""
        current_top = questions.get_top_locations_from_counts(counts, self.n)
        cutoff = current_top.agg(
            F.when(F.count("*") == self.n, F.min("total_count")).otherwise(0)
        ).first()[0]
        all_counts = union_by_name(
            [
                counts,
                group_counts(
                    new_events, ["location_id", "arrival_date"], "total_events"
                ),
            ]
        )
        by_day = all_counts.filter("location_id IS NOT NULL").groupBy(
            "location_id", F.col("arrival_date").alias("since")
        )
        final_total = F.sum("events").over(Window.partitionBy("location_id"))
        increments = by_day.agg(F.sum("total_events").alias("events"))
        candidates = increments.withColumn("final", final_total).filter(
            F.col("final") >= cutoff
        )

        since = F.col("since")
        as_of_dates = F.filter(
            F.lit(dates).cast("array<date>"),
            lambda day: since.isNull() | (day >= since),
        )
        grouped = candidates.withColumn("arrival_date", F.explode(as_of_dates)).groupBy(
            "arrival_date", "location_id"
        )
        order_by = [F.desc("events"), F.asc("location_id")]
        ranked = top_ranked_per_group(
            grouped.agg(F.sum("events").alias("events")),
            ["arrival_date"],
            order_by,
            self.n,
        )
        ranked_ids = F.sort_array(
            F.collect_list(F.struct("place", "location_id"))
        ).location_id.cast("array<string>")
        return ranked.groupBy("arrival_date").agg(
            F.array_join(ranked_ids, ",").alias("top_locations")
        )

    def _apply(
        self, rejected: DataFrame | StagedFiles, changes: _Changes, batch_id: int
    ) -> None:
        new_events = self._prepared_events.read().drop("arrival_date")
        entries = self._prepared_log.read()
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(rejected, batch_id),
            lambda: append_events(self.history, new_events, batch_id),
            lambda: self.flags.merge(changes.flags, batch_id),
            lambda: self.counts.merge(changes.counts, batch_id),
        )
        self.top_locations.replace(
            questions.get_top_locations_from_counts(self.counts.table.read(), self.n),
            batch_id,
        )
        self.log.append(entries, batch_id)


def nightly_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    last_date: date = date.max,
) -> DataFrame:
    """Load the feed's new arrival dates, refresh and validate the report's results, and return the log.

    Each date is loaded only once, so ``last_date`` should be the latest arrival date with complete data.
    """
    load = NightlyLoad(spark, resolve_job_dir(spark, output_dir, "nightly"))
    feed = read_table(spark, data_dir, "usage_feed").filter(arrival_date() <= last_date)
    load.run(read_table(spark, data_dir, "usage_events"), feed)
    return load.log.read()


def _collect_dates(days: DataFrame) -> list[date]:
    """Collect the sorted arrival dates from a DataFrame with one row per date."""
    return sorted(row.arrival_date for row in days.select("arrival_date").collect())


def _aggregate_dates_and_usage(
    events: DataFrame, date_column: str
) -> tuple[DataFrame, DataFrame]:
    """Compute two small aggregates in a single scan of the new events, taking dates from ``date_column``.

    The first has the ``added_rows`` count per date. The second has the earliest date per company and ``used``
    flag, where ``used`` marks Timesheets events in the first week of a month.
    """
    with_flag = events.withColumn(
        "used", F.coalesce(is_local_first_week_timesheets(), F.lit(False))
    )
    grouped = with_flag.groupingSets(
        [[date_column], ["company_id", "used"]], date_column, "company_id", "used"
    )
    aggregates = materialize(
        grouped.agg(F.count("*").alias("added_rows"), F.min(date_column).alias("first"))
    )
    return (
        aggregates.filter("used IS NULL").select(date_column, "added_rows"),
        aggregates.filter("used IS NOT NULL").select(
            "company_id", "used", F.col("first").alias(date_column)
        ),
    )


def _filter_by_arrival_dates(feed: DataFrame, dates: list[date]) -> DataFrame:
    """Filter the feed to the sorted ``dates`` and add ``arrival_date``. The scan skips files outside their range."""
    in_period = (
        in_utc_date_range(F.col("received_at"), dates[0], dates[-1])
        if dates
        else F.lit(False)
    )
    return (
        feed.filter(in_period)
        .select("*", arrival_date())
        .filter(F.col("arrival_date").isin(dates))
    )


def _deduplicate_arrivals(arrivals: DataFrame, existing: DataFrame) -> DataFrame:
    """Union and deduplicate on ``existing``'s columns, keeping the earliest arrival date (null for existing rows)."""
    combined = union_by_name(
        [arrivals.select(*existing.columns, "arrival_date"), existing]
    )
    grouped = combined.groupBy(*order_timestamps_first(existing, existing.columns)).agg(
        F.min("arrival_date").alias("first"),
        F.bool_and(F.col("arrival_date").isNotNull()).alias("is_new"),
    )
    return grouped.select(
        *existing.columns, F.when(F.col("is_new"), F.col("first")).alias("arrival_date")
    )
