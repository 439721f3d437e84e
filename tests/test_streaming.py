"""Check that streams reading one file per micro-batch match the batch result after a failure and restart."""

import os
import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tallyline.plans.intake.cleaning import quarantine_bad_events
from tallyline.plans.report.job import run_report
from tallyline.portable_sql import read_job_sql
from tallyline.streaming import aggregates, daily_top, ingest
from tallyline.streaming.feed import STATE_SETTINGS, read_feed_stream
from tests.support import (
    bag,
    max_files_per_partition,
    collect_rows,
    run_sql,
    stopping_at_commit,
)


@pytest.fixture
def run_with_a_stop(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that lands two files, fails the stream at a commit, then lands the third and restarts it."""

    def run(start_query, commit, after):
        *initial_files, last_file = sorted(
            Path(awkward_dir, "usage_feed.parquet").iterdir()
        )
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for file in initial_files:
            shutil.copy(file, landing_dir)
        with stopping_at_commit(monkeypatch, commit, after), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            start_query(
                read_feed_stream(spark, str(landing_dir), max_files_per_batch=1)
            ).awaitTermination()
        shutil.copy(last_file, landing_dir)
        start_query(
            read_feed_stream(spark, str(landing_dir), max_files_per_batch=1)
        ).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("stream", "job", "after"),
    [
        (
            aggregates.LOCATION_DEVICE_COUNTS,
            aggregates.stream_location_device_counts,
            False,
        ),
        (
            aggregates.LOCATION_DEVICE_COUNTS,
            aggregates.stream_location_device_counts,
            True,
        ),
        (aggregates.FIRST_WEEK_FLAGS, aggregates.stream_first_week_flags, False),
        (aggregates.HOURLY_CHECKS, aggregates.stream_hourly_checks, True),
    ],
)
def test_running_aggregates_recover_from_failure(
    spark, awkward_dir, out, run_with_a_stop, stream, job, after
):
    run_with_a_stop(lambda feed_df: stream.start(feed_df, out), 2, after)
    assert bag(spark.read.parquet(f"{out}/current")) == bag(
        run_sql(awkward_dir, read_job_sql(job))
    )


@pytest.mark.parametrize("commit", [4, 5, 6])
def test_daily_top_locations_recover_from_failure_between_commits(
    spark, awkward_dir, out, run_with_a_stop, commit
):
    stream = daily_top.DailyTopLocations(spark, out)
    run_with_a_stop(stream.start, commit, after=True)
    is_late = "received_at > created_at + INTERVAL 24 HOURS"
    expected_late_rows = run_sql(
        awkward_dir, f"SELECT *, received_at::DATE FROM usage_feed WHERE {is_late}"
    )
    assert bag(stream.lists.read()) == bag(
        run_sql(awkward_dir, read_job_sql(daily_top.stream_daily_top_locations))
    )
    assert bag(stream.late_rows.read()) == bag(expected_late_rows)


@pytest.mark.parametrize("commit", [3, 4, 5])
def test_ingest_recovers_from_failure_between_commits(
    spark, awkward_dir, out, run_with_a_stop, commit
):
    stream = ingest.ValidatedIngest(spark, out, compact_after=2)
    run_with_a_stop(stream.start, commit, after=True)
    assert bag(stream.clean.read()) == bag(
        run_sql(awkward_dir, read_job_sql(ingest.stream_validated_ingest))
    )
    quarantined_df = stream.quarantine.read().drop("received_at", "arrival_date")
    assert bag(quarantined_df) == bag(
        run_sql(awkward_dir, read_job_sql(quarantine_bad_events))
    )
    assert (
        max_files_per_partition(stream.clean.path)
        == max_files_per_partition(stream.quarantine.path)
        == 1
    )


def test_report_runs_on_streaming_ingest_output(spark, tiny_dir, out):
    event_count = ingest.stream_validated_ingest(spark, tiny_dir, out).count()
    report = run_report(spark, f"{out}/clean", validate=True)
    assert set(collect_rows(report.outcomes.select("success"))) == {(True,)}
    assert collect_rows(
        report.answers.location_device_counts.groupBy().sum("total_events")
    ) == [(event_count,)]


def test_aggregates_are_readable_while_stream_runs(spark, awkward_dir, tmp_path, out):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = aggregates.HOURLY_CHECKS.start(
        read_feed_stream(spark, str(landing_dir)), out, interval="100 milliseconds"
    )
    try:
        for file in Path(awkward_dir, "usage_feed.parquet").iterdir():
            Path(shutil.copy(file, tmp_path)).rename(landing_dir / file.name)
            query.processAllAvailable()
            total_rows = (
                aggregates.HOURLY_CHECKS.read(spark, out)
                .groupBy()
                .sum("total_rows")
                .first()[0]
            )
            assert total_rows == spark.read.parquet(str(landing_dir)).count()
        assert any(
            name.startswith("rocksdb")
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == [None, None]


def test_file_with_old_modification_time_is_not_skipped(
    spark, awkward_dir, tmp_path, out
):
    landing_dir = tmp_path / "usage_feed.parquet"
    landing_dir.mkdir()
    *initial_files, last_file = Path(awkward_dir, "usage_feed.parquet").iterdir()
    for file in initial_files:
        shutil.copy(file, landing_dir)
    job = aggregates.stream_location_device_counts
    job(spark, str(tmp_path), out)
    os.utime(shutil.copy(last_file, landing_dir), (1e9, 1e9))
    assert bag(job(spark, str(tmp_path), out)) == bag(
        run_sql(awkward_dir, read_job_sql(job))
    )


def test_stream_rejects_existing_output_without_checkpoint(spark, awkward_dir, out):
    Path(out, "current").mkdir(parents=True)
    with pytest.raises(ValueError, match="no checkpoint"):
        aggregates.stream_hourly_checks(spark, awkward_dir, out)


@pytest.mark.parametrize(
    "job",
    [
        aggregates.stream_first_week_flags,
        daily_top.stream_daily_top_locations,
        ingest.stream_validated_ingest,
    ],
)
def test_stream_handles_empty_landing_dir_and_new_subdirectories(
    spark, awkward_dir, tmp_path, out, job
):
    landing_dir = tmp_path / "usage_feed.parquet"
    landing_dir.mkdir()
    expected = run_sql(awkward_dir, read_job_sql(job))
    initial_df = job(spark, str(tmp_path), out)
    assert (initial_df.columns, initial_df.count()) == (expected.column_names, 0)
    shutil.copytree(
        Path(awkward_dir, "usage_feed.parquet"), landing_dir / "arrival_date=2024-07-06"
    )
    assert bag(job(spark, str(tmp_path), out)) == bag(expected)
