"""Check that sessionization is independent of file layout and that task size stays bounded as the table grows."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyline.plans.insights import sessions
from tallyline.sources.tables import table_path
from tests.awkward import write_tables
from tests.support import sum_plan_metric, collect_rows, find_shuffles, utc


def write_events(spark, data_dir, count, user, second):
    columns = [
        f"int({user}) AS user_id",
        f"timestamp_seconds({second}) AS created_at",
        "'Schedule' AS product_area",
    ]
    spark.range(count, numPartitions=4).selectExpr(*columns).write.parquet(
        table_path(data_dir, "usage_events")
    )


def compute_expected_sessions(events, gap):
    sessions_by_user = {}
    for user, time, area in sorted(events, key=lambda event: event[1]):
        user_sessions = sessions_by_user.setdefault(user, [])
        if not user_sessions or time - user_sessions[-1][-1][0] > gap:
            user_sessions.append([])
        user_sessions[-1].append((time, area))
    return Counter(
        (
            user,
            number,
            session[0][0],
            session[-1][0],
            len(session),
            sum(area == "Timesheets" for _, area in session),
        )
        for user, user_sessions in sessions_by_user.items()
        for number, session in enumerate(user_sessions, 1)
    )


@pytest.mark.parametrize("count", [5_000, 40_000])
def test_partition_size_stays_bounded_as_table_grows(spark, out, monkeypatch, count):
    monkeypatch.setattr(sessions, "EVENTS_PER_TASK", 1000, raising=False)
    write_events(spark, out, count, user="id div 2 + 1", second="id * 3600")
    partition_counts_df = (
        sessions.user_sessions(spark, out).groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for _, size in collect_rows(partition_counts_df)]
    assert sum(sizes) == count
    assert max(sizes) <= 1250


def test_single_skewed_user_is_preaggregated_before_final_shuffle(spark, out):
    write_events(spark, out, 20_000, user="1", second="0")
    sessions_df = sessions.user_sessions(spark, out)
    epoch = utc("1970-01-01")
    assert (
        sum_plan_metric(sessions_df, "Exchange", "shuffleRecordsWritten") <= 20_000 + 4
    )
    assert collect_rows(sessions_df) == [(1, 1, epoch, epoch, 20_000, 0)]


@pytest.mark.parametrize("gap_minutes", [0, 2.5, 30, 10_000])
def test_sessionizes_events_interleaved_across_files(spark, tmp_path, gap_minutes):
    rng = random.Random(5)
    areas = ["Timesheets", "Schedule", None]
    events = [
        (
            user,
            utc("1970-01-01") + timedelta(minutes=rng.randrange(-600, 600)),
            rng.choice(areas),
        )
        for user, count in enumerate([1, 10, 60, 120, 600], 1)
        for _ in range(count)
    ]
    data_dir = write_tables(
        tmp_path, usage_events=[(1, 1, *event, None, None) for event in events]
    )
    expected = compute_expected_sessions(events, timedelta(minutes=gap_minutes))
    assert (
        Counter(collect_rows(sessions.user_sessions(spark, data_dir, gap_minutes)))
        == expected
    )


def test_events_are_shuffled_once_without_skew(spark, out):
    write_events(spark, out, 5_000, user="id % 100 + 1", second="id * 3600")
    sessions_df = sessions.user_sessions(spark, out)
    assert len(find_shuffles(sessions_df)) == 1
    assert sum_plan_metric(sessions_df, "Exchange", "shuffleRecordsWritten") == 5_000


def test_only_skewed_users_are_preaggregated(spark, out, monkeypatch):
    monkeypatch.setattr(sessions, "EVENTS_PER_TASK", 1000)
    write_events(spark, out, 20_000, user="if(id % 5 = 0, 1, id + 1)", second="0")
    sessions_df = sessions.user_sessions(spark, out)
    epoch = utc("1970-01-01")
    assert (
        20_000
        < sum_plan_metric(sessions_df, "Exchange", "shuffleRecordsWritten")
        <= 20_000 + 4
    )
    assert collect_rows(sessions_df.filter("user_id = 1")) == [
        (1, 1, epoch, epoch, 4_000, 0)
    ]


@pytest.mark.parametrize(
    "events_per_task", [10_000, 200], ids=["nobody busy", "some busy"]
)
@pytest.mark.parametrize("gap_minutes", [0, 30])
def test_nulls_sentinels_and_duplicates_regardless_of_skew(
    spark, tmp_path, monkeypatch, events_per_task, gap_minutes
):
    monkeypatch.setattr(sessions, "EVENTS_PER_TASK", events_per_task)
    rng = random.Random(7)
    areas = ["Timesheets", "Schedule", None]
    times = [None] * 20 + [
        utc("1970-01-01") + timedelta(minutes=10 * step) for step in range(-150, 150)
    ]
    events = 2 * [
        (user, rng.choice(times), rng.choice(areas))
        for user, count in [
            (None, 100),
            (0, 100),
            (-1, 5),
            (1, 1),
            (2, 30),
            (3, 150),
            (2**31 - 1, 100),
        ]
        for _ in range(count)
    ]
    data_dir = write_tables(
        tmp_path, usage_events=[(1, 1, *event, None, None) for event in events]
    )
    valid_events = [
        (user, time, area) for user, time, area in events if user and user > 0 and time
    ]
    expected = compute_expected_sessions(valid_events, timedelta(minutes=gap_minutes))
    assert (
        Counter(collect_rows(sessions.user_sessions(spark, data_dir, gap_minutes)))
        == expected
    )
