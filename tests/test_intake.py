import pytest
from pyspark.sql import functions as F

from tallyline.plans.intake import cleaning, deliveries, export, upserts
from tallyline.portable_sql import read_job_sql
from tallyline.quality.verdicts import ValidationError
from tallyline.sources.outputs import OutputTable
from tallyline.sources.tables import read_table, table_path
from tests.awkward import write_tables
from tests.support import (
    Stopped,
    bag,
    get_executed_plan,
    collect_rows,
    run_sql,
    settings,
    stopping_at_commit,
    utc,
)

TABLES = ("published", "held")


@pytest.fixture(scope="module")
def feed(spark, awkward_dir):
    return read_table(spark, awkward_dir, "usage_feed")


def test_every_record_is_either_accepted_or_quarantined(spark, awkward_dir, feed, out):
    result = cleaning.quarantine_bad_events(spark, awkward_dir, out)
    accepted, quarantined = (
        spark.read.parquet(f"{out}/{name}") for name in ("accepted", "quarantine")
    )
    assert bag(accepted) + bag(quarantined.drop("reasons")) == bag(feed)
    assert bag(quarantined.select(*result.columns)) == bag(result)


def test_row_validation_predicates_are_pushed_down(feed):
    assert "PushedFilters: [Or(" in get_executed_plan(cleaning.bad_rows(feed))


def test_delivery_publishing_is_all_or_nothing_and_idempotent(
    spark, awkward_dir, feed, out
):
    deliveries.publish_valid_deliveries(spark, awkward_dir, out)
    outcomes = deliveries.publish_valid_deliveries(spark, awkward_dir, out)
    feed_with_outcome = feed.join(outcomes, "delivery_id").select(
        *feed.columns, "outcome"
    )
    assert len(bag(feed_with_outcome.select("outcome"))) == 4
    published, held = (spark.read.parquet(f"{out}/{name}") for name in TABLES)
    assert bag(published) == bag(
        feed_with_outcome.filter("outcome = 'published'").drop("outcome")
    )
    assert bag(held) == bag(feed_with_outcome.filter("outcome <> 'published'"))


def test_delivery_stays_held_until_resent_and_valid(spark, tmp_path, out):
    now = utc("2024-07-01")
    data_dir = write_tables(
        tmp_path,
        usage_feed=[
            (delivery_id, delivery_id, now, 1, 1, 1, now, None, None, None)
            for delivery_id in (1, 2, 3)
        ],
        deliveries=[(delivery_id, None, None, 1) for delivery_id in (1, 2)],
    )
    feed_df = read_table(spark, data_dir, "usage_feed")
    manifests_df = read_table(spark, data_dir, "deliveries")
    published = OutputTable(spark, f"{out}/published")
    held = OutputTable(spark, f"{out}/held")
    deliveries.publish_deliveries(
        feed_df, manifests_df.filter("delivery_id = 1"), published, held
    )
    deliveries.publish_deliveries(
        feed_df.filter("delivery_id = 2"), manifests_df, published, held
    )
    assert sorted(collect_rows(published.read().select("delivery_id"))) == [(1,), (2,)]
    assert collect_rows(held.read().select("delivery_id", "outcome")) == [
        (3, "undeclared")
    ]


def test_each_record_is_in_one_table_after_late_row_or_manifest_correction(
    spark, tmp_path, out
):
    def publish_and_read_ids(run_name, record_ids, declared_counts):
        now = utc("2024-07-01")
        feed = [
            (record_id, record_id // 10, now, 1, 1, 1, now, None, None, None)
            for record_id in record_ids
        ]
        manifests = [
            (delivery_id, None, None, row_count)
            for delivery_id, row_count in enumerate(declared_counts, 1)
        ]
        with settings(
            spark,
            {
                "spark.sql.files.openCostInBytes": "0",
                "spark.sql.files.maxPartitionNum": "1",
            },
        ):
            data_dir = write_tables(
                tmp_path / run_name, usage_feed=feed, deliveries=manifests
            )
            deliveries.publish_valid_deliveries(spark, data_dir, out)
        return [
            sorted(
                row.record_id for row in spark.read.parquet(f"{out}/{name}").collect()
            )
            for name in TABLES
        ]

    assert publish_and_read_ids("first", [10, 20], [1, 1]) == [[10, 20], []]
    assert publish_and_read_ids("late row", [10, 11, 20], [1, 1]) == [[20], [10, 11]]
    assert publish_and_read_ids("corrected note", [10, 11, 20], [2, 1]) == [
        [10, 11, 20],
        [],
    ]
    assert publish_and_read_ids("both at once", [10, 11, 20, 21], [2, 2]) == [
        [10, 11, 20, 21],
        [],
    ]


def test_export_lines_not_accepted_are_stored_raw_as_rejected(spark, awkward_dir, out):
    lines = read_table(spark, awkward_dir, "usage_export").distinct()
    accepted = export.conform_export(spark, awkward_dir, out)
    rejected = OutputTable(spark, f"{out}/rejected").read()
    assert bag(rejected.drop("offending_columns")) == bag(
        lines.join(accepted, "line_no", "left_anti")
    )


def test_rejected_line_lists_all_invalid_columns(spark, tmp_path):
    raw_values = [
        (2**31, "7", None),
        (1, "12.0", "2023-02-29 00:00:00"),
        (None, " ", "2023-12-01"),
    ]
    lines = [
        (i, company, location, 1, ts, *[None] * 4)
        for i, (company, location, ts) in enumerate(raw_values)
    ]
    rejected = export.rejected_lines(
        read_table(spark, write_tables(tmp_path, usage_export=lines), "usage_export")
    )
    assert dict(collect_rows(rejected.select("line_no", "offending_columns"))) == {
        0: "company_id",
        1: "location_id,created_at",
        2: "created_at",
    }


def test_export_with_unexpected_schema_drift_is_not_published(
    spark, awkward_dir, tmp_path, out
):
    lines = read_table(spark, awkward_dir, "usage_export").withColumn(
        "user_id", F.col("user_id").cast("string")
    )
    lines.write.parquet(table_path(str(tmp_path), "usage_export"))
    with pytest.raises(ValidationError, match="user_id"):
        export.conform_export(spark, str(tmp_path), out)
    assert not OutputTable(spark, f"{out}/accepted").exists()


@pytest.mark.parametrize(("commit", "after"), [(4, True), (5, False), (5, True)])
@pytest.mark.parametrize(
    "job", [upserts.upsert_location_device_counts, upserts.upsert_first_week_flags]
)
def test_interrupted_upsert_resumes_remaining_batches(
    spark, awkward_dir, out, monkeypatch, job, commit, after
):
    with stopping_at_commit(monkeypatch, commit, after), pytest.raises(Stopped):
        job(spark, awkward_dir, out, batches=3)
    assert bag(job(spark, awkward_dir, out, batches=1)) == bag(
        run_sql(awkward_dir, read_job_sql(job))
    )


def test_overlapping_out_of_order_batches_count_each_delivery_once(
    spark, awkward_dir, feed, out
):
    counts = upserts.open_counts_table(spark, out)
    counts.start(read_table(spark, awkward_dir, "usage_events"))
    for batch_filter in (
        "delivery_id > 40",
        "delivery_id BETWEEN 10 AND 50",
        "delivery_id < 20",
    ):
        counts.merge(feed.filter(batch_filter))
    files_before = counts.current.file_sizes()
    job = upserts.upsert_location_device_counts
    assert bag(job(spark, awkward_dir, out)) == bag(
        run_sql(awkward_dir, read_job_sql(job))
    )
    assert counts.current.file_sizes() == files_before
    assert bag(spark.read.parquet(f"{out}/current")) == bag(
        run_sql(awkward_dir, read_job_sql(job))
    )


@pytest.mark.parametrize(
    "ids", [[2**60 + 1, 2**60 + 2, 2**60 + 3], [-(2**63), 2**53 + 1, 2**63 - 1]]
)
def test_upsert_includes_deliveries_with_extreme_bigint_ids(spark, tmp_path, ids):
    feed = [
        (i, delivery_id, utc("2024-07-01"), *[None] * 7)
        for i, delivery_id in enumerate(ids)
    ]
    data_dir = write_tables(tmp_path, usage_events=[], usage_feed=feed)
    assert collect_rows(upserts.upsert_location_device_counts(spark, data_dir)) == [
        (None, None, 0, 3)
    ]
