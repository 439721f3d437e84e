from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyline.functions.usage import arrival_date, event_date
from tallyline.operators.compaction import (
    ContentMismatchError,
    compact,
    count_files_per_date,
)
from tallyline.operators.time_ranges import compute_time_coverage
from tallyline.plans.storage import erasure, history, layout
from tallyline.sources.files import Folder
from tallyline.sources.outputs import OutputTable
from tallyline.sources.tables import read_table, table_path
from tests.support import (
    MANY_PARTITIONS,
    Stopped,
    bag,
    create_df,
    sum_plan_metric,
    parquet_files,
    get_executed_plan,
    collect_rows,
    run_sql,
    settings,
    stopping_at_commit,
)

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def create_dated_df(spark, *rows):
    return create_df(spark, rows, "day date, value int")


def read_parquet_values(spark, path):
    return sorted(collect_rows(spark.read.parquet(path).select("value")))


@pytest.fixture
def arrivals(spark, awkward_dir, out):
    table = OutputTable(spark, out, "arrival_date")
    table.replace(
        read_table(spark, awkward_dir, "usage_feed")
        .select("*", arrival_date())
        .repartition(6)
    )
    return table


def test_append_swap_and_replace_write_plain_parquet(spark, out):
    table = OutputTable(spark, out, "day")
    table.append(create_dated_df(spark, (MONDAY, 1), (None, 2)))
    table.append(create_dated_df(spark, (TUESDAY, 3)))
    table.swap(create_dated_df(spark, (None, 4)), table.file_sizes({None}))
    assert set(collect_rows(spark.read.parquet(out))) == {
        (1, MONDAY),
        (3, TUESDAY),
        (4, None),
    }
    assert set(
        collect_rows(table.read_files(table.file_sizes({"2024-01-02", None})))
    ) == {(3, TUESDAY), (4, None)}

    table.replace(create_dated_df(spark))
    assert (table.read().dtypes, read_parquet_values(spark, out)) == (
        [("value", "int"), ("day", "date")],
        [],
    )
    table.append(create_dated_df(spark, (MONDAY, 5)))
    assert len(parquet_files(Path(out).parent)) == 1


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_replace_archives_files_from_previous_run(spark, out, partition_by, capsys):
    OutputTable(spark, out, partition_by).replace(create_dated_df(spark, (MONDAY, 1)))
    previous_files = {path.name for path in parquet_files(out)}
    OutputTable(spark, out, partition_by).replace(create_dated_df(spark, (MONDAY, 2)))
    assert read_parquet_values(spark, out) == [(2,)]
    assert {path.name for path in parquet_files(f"{out}.superseded")} == previous_files
    assert f"{out}.superseded" in capsys.readouterr().out


@pytest.mark.parametrize("moves", range(1, 6))
def test_next_run_completes_swap_interrupted_at_any_move(
    spark, out, monkeypatch, moves
):
    OutputTable(spark, out, "day").replace(
        create_dated_df(spark, (MONDAY, 1), (TUESDAY, 2))
    )
    original_move, completed_moves = Folder.move, []

    def move_or_fail(*args):
        if len(completed_moves) == moves:
            raise Stopped
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "move", move_or_fail)
        OutputTable(spark, out, "day").replace(
            create_dated_df(spark, (MONDAY, 3), (TUESDAY, 4), (None, 5)), batch=7
        )
    assert OutputTable(spark, out, "day").last_batch() == 7
    assert read_parquet_values(spark, out) == [(3,), (4,), (5,)]


def test_interrupted_write_leaves_table_unchanged(spark, out, monkeypatch):
    table = OutputTable(spark, out)
    table.replace(create_dated_df(spark, (MONDAY, 1)))
    with stopping_at_commit(monkeypatch, 1), pytest.raises(Stopped):
        table.replace(create_dated_df(spark, (MONDAY, 2)))
    assert collect_rows(table.read()) == [(MONDAY, 1)]


def test_append_rejects_schema_or_partitioning_mismatch(spark, out):
    OutputTable(spark, out).append(create_dated_df(spark, (MONDAY, 1)))
    with pytest.raises(ValueError, match="columns"):
        OutputTable(spark, out).append(spark.range(1))
    with pytest.raises(ValueError, match="partitioning"):
        OutputTable(spark, out, "day").append(create_dated_df(spark, (MONDAY, 1)))


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="notes.txt"):
        OutputTable(spark, str(tmp_path)).replace(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_open_table_sees_appends_from_another_writer(spark, out):
    writer = OutputTable(spark, out, "day")
    writer.append(create_dated_df(spark, (MONDAY, 1)))
    reader = OutputTable.open(spark, out)
    assert (reader.partition_by, reader.read().count()) == ("day", 1)
    writer.append(create_dated_df(spark, (MONDAY, 2)))
    writer.append(create_dated_df(spark, (TUESDAY, 3), (None, 4)))
    assert reader.read().count() == 4


def test_reading_missing_table_raises(spark, out):
    with pytest.raises(FileNotFoundError):
        OutputTable(spark, out).read()


def test_write_events_by_date_is_idempotent(spark, awkward_dir, out):
    history.write_events_by_date(spark, awkward_dir, out)
    summary_df = history.write_events_by_date(spark, awkward_dir, out)
    stored_df = spark.read.parquet(out)
    events_df = read_table(spark, awkward_dir, "usage_events")
    assert stored_df.dtypes == [*events_df.dtypes, ("event_date", "date")]
    assert bag(stored_df.drop("event_date")) == bag(events_df)
    assert (
        len(list(Path(out).glob("event_date=*")))
        == len(stored_df.inputFiles())
        == summary_df.count()
    )


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, out):
    events_df = spark.range(200_000, numPartitions=16).select(
        F.timestamp_micros("id").alias("created_at")
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        history.overwrite_events(history.get_history_table(spark, out), events_df)
    assert len(parquet_files(out)) > 4


def test_heavily_duplicated_event_is_written_by_multiple_tasks(spark, out, monkeypatch):
    monkeypatch.setattr(history, "MIN_FILE_ROWS", 1000)
    events_df = spark.range(16_000, numPartitions=16).select(
        F.timestamp_micros(F.lit(0)).alias("created_at")
    )
    table = history.get_history_table(spark, out)
    with settings(spark, MANY_PARTITIONS):
        history.overwrite_events(table, events_df)
    assert (table.read().columns, table.read().count()) == (
        ["created_at", "event_date"],
        16_000,
    )
    assert len(parquet_files(out)) > 4


def test_period_report_prunes_partitions_outside_date_range(spark, awkward_dir, out):
    table = history.get_or_create_history(spark, awkward_dir, out)
    expected = bag(history.read_period(table, date(2024, 3, 1), date(2024, 3, 31)))
    for path in parquet_files(out):
        if "event_date=2024-03-" not in str(path):
            path.write_text("spoiled for the test")
    report_df = history.month_report_from_partitions(spark, awkward_dir, out)
    assert collect_rows(report_df.groupBy().sum("total_events")) == [
        (expected.total(),)
    ]
    assert "PartitionFilters: [isnotnull(event_date" in get_executed_plan(report_df)


def test_duplicate_lookup_for_late_events_pushes_down_time_filters(spark, out):
    events_df = spark.range(50_000).select(
        F.timestamp_seconds(F.col("id") * 7919 % 50_000).alias("created_at")
    )
    table = history.get_history_table(spark, out)
    history.overwrite_events(table, events_df)
    late_df = events_df.filter("unix_seconds(created_at) IN (17, 40000)").select(
        "*", event_date()
    )
    candidates_df = history.possible_copies(table, late_df)
    assert "PushedFilters: [Or(And(GreaterThanOrEqual(created_at" in get_executed_plan(
        candidates_df
    )
    assert (
        candidates_df.count(),
        sum_plan_metric(candidates_df, "Scan parquet", "numOutputRows"),
    ) == (2, 2000)


@pytest.mark.parametrize(
    ("max_ranges", "covered"), [(1, 100_001), (2, 1002), (3, 13), (9, 4)]
)
def test_time_ranges_exclude_largest_gaps(spark, max_ranges, covered):
    times_df = spark.range(-5, 200_000).select(F.timestamp_seconds("id").alias("at"))
    coverage = compute_time_coverage(
        times_df.filter("unix_seconds(at) IN (0, 10, 1000, 100000)"), "at", max_ranges
    )
    assert coverage.rows_per_date == {"1970-01-01": 3, "1970-01-02": 1}
    assert times_df.filter(coverage.condition).count() == covered


@pytest.mark.parametrize("sifted_events", [0, 60, 1_000_000])
def test_merge_is_idempotent_after_interruption(
    spark, awkward_dir, out, monkeypatch, sifted_events
):
    monkeypatch.setattr(history, "FILTER_CAPACITY", sifted_events)
    with stopping_at_commit(monkeypatch, 2), pytest.raises(Stopped):
        history.merge_feed_into_history(spark, awkward_dir, out)
    table = history.get_history_table(spark, out)
    files_before = table.file_sizes()
    history.merge_feed_into_history(spark, awkward_dir, out)
    rerun_df = history.merge_feed_into_history(spark, awkward_dir, out)

    new_events_sql = "SELECT * EXCLUDE (record_id, delivery_id, received_at) FROM usage_feed EXCEPT FROM usage_events"
    expected = run_sql(awkward_dir, f"FROM usage_events UNION ALL ({new_events_sql})")
    assert bag(table.read().drop("event_date")) == bag(expected)
    assert set(collect_rows(rerun_df.select("rows_added"))) == {(0,)}
    assert files_before.items() < table.file_sizes().items()


def test_merge_handles_extreme_dates(spark, awkward_dir, out):
    times = F.explode(
        F.array(
            *[F.timestamp_seconds(F.lit(seconds)) for seconds in (-(10**11), 10**12)]
        )
    )
    events_df = (
        read_table(spark, awkward_dir, "usage_events")
        .filter("user_id = 3")
        .withColumn("created_at", times)
    )
    table = history.get_history_table(spark, out)
    history.add_new_events(table, events_df)
    history.add_new_events(table, events_df)
    assert (
        table.read().filter(F.col("event_date").isNotNull()).count()
        == events_df.distinct().count()
    )


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(
    spark, awkward_dir, arrivals
):
    rows_before = bag(arrivals.read())
    report_df = layout.compact_arrivals(arrivals)
    metrics_sql = (
        "received_at::DATE, count(*), count(*), count(DISTINCT delivery_id), 6, 1"
    )
    assert bag(report_df) == bag(
        run_sql(awkward_dir, f"SELECT {metrics_sql} FROM usage_feed GROUP BY ALL")
    )
    assert bag(arrivals.read()) == rows_before
    compacted_files = arrivals.file_sizes()
    compact(arrivals)
    assert arrivals.file_sizes() == compacted_files


def test_compaction_splits_large_partition_and_skips_compacted_partition(spark, out):
    table = OutputTable(spark, out, "day")
    large_df = spark.range(300_000, numPartitions=20).select(
        F.lit(None).cast("date"), F.hash("id")
    )
    table.append(large_df.toDF("day", "value"))
    table.append(create_dated_df(spark, (MONDAY, 1)))
    monday_files = table.file_sizes({"2024-01-01"})
    compact(table, target_file_bytes=400_000)
    assert dict(collect_rows(count_files_per_date(table).select("date", "files"))) == {
        None: 4,
        "2024-01-01": 1,
    }
    assert all(150_000 < size < 450_000 for size in table.file_sizes({None}).values())
    assert table.file_sizes({"2024-01-01"}) == monday_files


def test_compaction_merges_small_files_without_rewriting_large_file(spark, out):
    table = OutputTable(spark, out, "day")
    for rows, files in ((300_000, 1), (23, 23)):
        table.append(
            spark.range(rows, numPartitions=files)
            .select(F.lit(MONDAY), F.hash("id"))
            .toDF("day", "value")
        )
    largest_file = max(table.file_sizes(), key=table.file_sizes().get)
    compact(table, target_file_bytes=100_000)
    assert (len(table.file_sizes()), table.read().count()) == (2, 300_023)
    assert largest_file in table.file_sizes()


def test_interrupted_compaction_preserves_rows_and_can_be_retried(
    arrivals, monkeypatch
):
    rows_before = bag(arrivals.read())
    with stopping_at_commit(monkeypatch, 1), pytest.raises(Stopped):
        compact(arrivals)
    assert bag(arrivals.read()) == rows_before
    compact(arrivals)
    assert bag(arrivals.read()) == rows_before
    assert set(collect_rows(count_files_per_date(arrivals).select("files"))) == {(1,)}


def test_compaction_keeps_original_files_on_content_mismatch(arrivals, monkeypatch):
    files_before = arrivals.file_sizes()
    original_stage = arrivals.stage
    shifted_time = F.col("received_at") + timedelta(microseconds=1)
    monkeypatch.setattr(
        arrivals,
        "stage",
        lambda df: original_stage(df.withColumn("received_at", shifted_time)),
    )
    with pytest.raises(ContentMismatchError):
        compact(arrivals)
    assert arrivals.file_sizes() == files_before


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
def test_recompression_changes_only_the_codec(spark, request, tables, out):
    data_dir = request.getfixturevalue(tables)
    source_files = {
        path: stamp
        for path, stamp in parquet_files(data_dir).items()
        if "usage_events" in str(path)
    }
    report = collect_rows(
        layout.recompress_events(spark, data_dir, out).orderBy("stage")
    )

    events = bag(read_table(spark, data_dir, "usage_events"))
    text_bytes = sum(
        len("".join(text or "" for text in event[4:]).encode())
        for event in events.elements()
    )
    assert report == [
        (
            stage,
            events.total(),
            len(events),
            text_bytes,
            sum(path.stat().st_size for path in paths),
        )
        for stage, paths in (("source", source_files), ("zstd", parquet_files(out)))
    ]
    assert bag(spark.read.parquet(out)) == events
    assert source_files.items() <= parquet_files(data_dir).items()
    for metadata in map(pq.read_metadata, Path(out).rglob("*.parquet")):
        assert (
            metadata.num_rows == 0
            or metadata.row_group(0).column(0).compression == "ZSTD"
        )
        assert metadata.schema.to_arrow_schema().field(
            "created_at"
        ).type == pa.timestamp("us", "UTC")


def test_source_size_counts_only_current_files_of_output_table(
    spark, awkward_dir, tmp_path, out
):
    source = OutputTable(spark, table_path(str(tmp_path), "usage_events"))
    for _ in range(2):
        source.replace(read_table(spark, awkward_dir, "usage_events"))
    sizes = dict(
        collect_rows(
            layout.recompress_events(spark, str(tmp_path), out).select(
                "stage", "file_bytes"
            )
        )
    )
    assert sizes["source"] == sum(
        path.stat().st_size for path in parquet_files(source.path)
    )


def test_compare_contents_detects_dropped_duplicates(spark, awkward_dir):
    events_df = read_table(spark, awkward_dir, "usage_events")
    with pytest.raises(ContentMismatchError):
        layout.compare_contents(events_df, events_df.distinct(), "copy")


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_purge_recovers_and_rewrites_only_affected_partitions(
    spark, awkward_dir, out, monkeypatch, after
):
    history.get_or_create_history(spark, awkward_dir, out)
    retained_ids = {None, -(2**31), *range(-1, 130)}
    company_ids_by_file = {
        path: pq.ParquetFile(path).read()["company_id"].to_pylist()
        for path in parquet_files(out)
    }
    unaffected_files = {
        path
        for path in company_ids_by_file
        if retained_ids.issuperset(company_ids_by_file[path])
    }
    with stopping_at_commit(monkeypatch, 1, after), pytest.raises(Stopped):
        erasure.purge_erased_companies(spark, awkward_dir, out)
    erasure.purge_erased_companies(spark, awkward_dir, out)
    rerun_df = erasure.purge_erased_companies(spark, awkward_dir, out)

    retain_condition = "coalesce(company_id, 0) <= 0 OR company_id IN (SELECT company_id FROM companies)"
    all_files_df = spark.read.parquet(*map(str, parquet_files(out)))
    assert bag(all_files_df) == bag(
        run_sql(awkward_dir, f"FROM usage_events WHERE {retain_condition}")
    )
    assert set(collect_rows(rerun_df.select("rows_deleted"))) == {(0,)}
    assert unaffected_files and unaffected_files < set(parquet_files(out))
