from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyline.plans.intake.cleaning import quarantine_bad_events
from tallyline.plans.report import nightly, questions
from tallyline.plans.report.nightly import NightlyLoad, nightly_report_job
from tallyline.plans.storage.history import possible_copies
from tallyline.portable_sql import read_job_sql
from tallyline.quality.verdicts import ValidationError
from tallyline.sources.tables import read_table
from tallyline.streaming.ingest import stream_validated_ingest
from tests.awkward import write_tables
from tests.support import Stopped, bag, collect_rows, run_sql, stopping_at_commit, utc

RESULTS = ("top_locations", "first_week_flags", "location_device_counts")


def with_read_counter(df, accumulator):
    """Wrap ``df`` so that every scan adds the number of rows read to ``accumulator``."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.mark.parametrize(("commit", "after"), [(5, False), (7, True), (11, True)])
def test_interrupted_load_resumed_with_new_data_matches_full_run(
    spark, awkward_dir, out, monkeypatch, commit, after
):
    with stopping_at_commit(monkeypatch, commit, after), pytest.raises(Stopped):
        nightly_report_job(spark, awkward_dir, out, last_date=date(2024, 7, 7))
    assert bag(nightly_report_job(spark, awkward_dir, out)) == bag(
        run_sql(awkward_dir, read_job_sql(nightly_report_job))
    )

    history = spark.read.parquet(f"{out}/history")
    existing_sql = "SELECT *, created_at::DATE FROM usage_events"
    added_sql = f"({read_job_sql(stream_validated_ingest)}) EXCEPT {existing_sql}"
    assert bag(history) == bag(
        run_sql(awkward_dir, f"{existing_sql} UNION ALL ({added_sql})")
    )
    quarantined = spark.read.parquet(f"{out}/quarantine").drop(
        "received_at", "arrival_date"
    )
    assert bag(quarantined) == bag(
        run_sql(awkward_dir, read_job_sql(quarantine_bad_events))
    )
    for name, expected in zip(RESULTS, questions.compute_results(history), strict=True):
        assert bag(spark.read.parquet(f"{out}/{name}")) == bag(expected)


def test_feed_schema_drift_fails_before_any_write(spark, awkward_dir, out):
    feed = read_table(spark, awkward_dir, "usage_feed").withColumn(
        "user_id", F.col("user_id").cast("bigint")
    )
    with pytest.raises(ValidationError, match="expected IntegerType, found LongType"):
        NightlyLoad(spark, out).run(
            read_table(spark, awkward_dir, "usage_events"), feed
        )
    assert not Path(out).exists()


def test_load_steps_share_scans(spark, tiny_dir, out, monkeypatch):
    events, feed = (
        read_table(spark, tiny_dir, name) for name in ("usage_events", "usage_feed")
    )
    event_rows_read, feed_rows_read, prepared_rows_read = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )
    load = NightlyLoad(spark, out)
    read_prepared = load._prepared_events.read
    monkeypatch.setattr(
        load._prepared_events,
        "read",
        lambda: with_read_counter(read_prepared(), prepared_rows_read),
    )
    load.run(
        with_read_counter(events, event_rows_read),
        with_read_counter(feed, feed_rows_read),
    )
    assert 0 < event_rows_read.value <= 3 * events.count()
    assert 0 < feed_rows_read.value <= 5 * feed.count()
    assert 0 < prepared_rows_read.value <= 4 * read_prepared().count()


@pytest.mark.parametrize("last_days", [[4], [1, 3, 3, 4]])
def test_load_log_handles_null_keys_duplicates_and_dates_without_new_events(
    spark, tmp_path, out, last_days
):
    def make_row(company, location, day, area, device):
        return company, location, None, day and utc(f"2024-{day}"), area, None, device

    existing = make_row(1, 10, "06-20", "Schedule", "iOS")
    new = make_row(1, None, "07-01", "Timesheets", "iOS")
    events = [
        existing,
        existing,
        make_row(None, None, "06-03", "timesheets", None),
        make_row(2, 20, None, "Timesheets", None),
    ]
    arrivals = [
        (2, make_row(None, 30, "07-02", "Timesheets", "iOS")),
        (3, existing),
        (3, new),
        (3, new),
        (3, make_row(2, None, "07-03", None, None)),
        (4, new),
        (4, make_row(1, 20, "07-04", "Timesheets", None)),
        (4, make_row(2, 20, "07-04", "Timesheets", "Android")),
        (4, make_row(3, 20, None, "Timesheets", "macOS")),
    ]
    feed = [
        (i, 1, utc(f"2024-07-0{day}"), *row) for i, (day, row) in enumerate(arrivals)
    ]
    data_dir = write_tables(tmp_path, usage_events=events, usage_feed=feed)
    for day in last_days:
        log = nightly_report_job(spark, data_dir, out, last_date=date(2024, 7, day))
    assert sorted(collect_rows(log)) == [
        (date(2024, 7, 2), 1, 1, 0, "10,20", 1, 3),
        (date(2024, 7, 3), 4, 0, 2, "10,20", 2, 4),
        (date(2024, 7, 4), 4, 1, 2, "20,10", 3, 5),
    ]


def test_duplicate_lookup_only_includes_events_on_dates_covered_by_history(
    spark, tmp_path, out, monkeypatch
):
    def make_row(timestamp):
        return 1, None, None, timestamp and utc(timestamp), None, None, None

    def spy_possible_copies(history, incoming):
        lookup_rows.extend(collect_rows(incoming.drop("event_date")))
        return possible_copies(history, incoming)

    lookup_rows = []
    resent = [make_row("0001-01-03"), make_row("2024-06-30 23:59:59.999999")]
    late = make_row("2024-06-30")
    new = make_row("2024-07-01")
    feed = [
        (i, 1, utc("2024-07-01"), *row)
        for i, row in enumerate([*resent, late, new, make_row(None)])
    ]
    data_dir = write_tables(
        tmp_path, usage_events=[*resent, make_row(None)], usage_feed=feed
    )
    monkeypatch.setattr(nightly, "possible_copies", spy_possible_copies)
    assert collect_rows(nightly_report_job(spark, data_dir, out)) == [
        (date(2024, 7, 1), 5, 1, 2, "", 0, 1)
    ]
    assert sorted(lookup_rows) == sorted([*resent, late])
