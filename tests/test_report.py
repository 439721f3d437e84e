from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyline.plans.report import gated, job, questions, requests, summary, validation
from tallyline.plans.report.suites import (
    INPUT_TASK,
    RESULT_TASKS,
    TASKS,
    TOP_LOCATIONS_TASK,
    build_report_suites,
    apply_column_case,
)
from tallyline.portable_sql import read_job_sql
from tallyline.quality import checks
from tallyline.quality.checks import Suite
from tallyline.quality.documents import save_suite
from tallyline.sources.tables import run_query, read_table, table_path
from tests.awkward import write_tables
from tests.support import (
    bag,
    parquet_files,
    get_executed_plan,
    records,
    collect_rows,
    run_sql,
    settings,
    find_shuffles,
    utc,
)

EDGE_EVENTS = [
    (1, 10, 100, utc("2024-01-03 09:00:00"), "Timesheets", "create", "ios"),
    (1, 10, 101, utc("2024-01-20 09:00:00"), "Schedule", "view", "ios"),
    (2, 10, 102, utc("2024-02-07 23:59:59.999999"), "timesheets", "edit", "android"),
    (3, 30, 103, utc("2024-02-08 00:00:00"), "Timesheets", "edit", "web"),
    (4, 30, 104, utc("2024-01-02 00:00:00"), "TIMESHEETS", "view", None),
    (5, None, 105, None, "Timesheets", "view", "ios"),
    (6, 20, 106, utc("2024-03-01 00:00:00"), None, "view", "web"),
    (None, None, 107, utc("2024-03-05 12:00:00"), "timesheets", "view", "ios"),
    (None, 20, 108, utc("2024-03-15 12:00:00"), "Schedule", "view", None),
]


@pytest.fixture(scope="module")
def edge_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edge"), usage_events=EDGE_EVENTS)


def failed_checks(check_results):
    return sorted(
        collect_rows(check_results.filter(~F.col("success")).select("task", "seq"))
    )


@pytest.mark.parametrize("n", [0, 2, 20])
def test_top_locations_sorts_by_count_desc_then_id_asc(spark, edge_dir, n):
    assert (
        collect_rows(questions.top_locations(spark, edge_dir, n))
        == [(10, 3), (20, 2), (30, 2)][:n]
    )


@pytest.mark.parametrize("n", [-1, 1.5, "3", True, None])
def test_top_locations_rejects_invalid_n(spark, edge_dir, n):
    with pytest.raises(ValueError, match="whole number"):
        questions.top_locations(spark, edge_dir, n)


@pytest.mark.parametrize(
    ("zone", "active"),
    [("UTC", {None, 1, 2}), ("America/Los_Angeles", {None, 1, 2, 3})],
)
def test_first_week_flags_cover_every_company_and_use_session_time_zone(
    spark, edge_dir, zone, active
):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        flags = dict(
            collect_rows(questions.timesheets_active_first_week(spark, edge_dir))
        )
    assert flags == {company: company in active for company in (None, 1, 2, 3, 4, 5, 6)}


@pytest.mark.parametrize(
    ("question", "columns_read"),
    [
        (questions.top_locations, "location_id:int"),
        (
            questions.timesheets_active_first_week,
            "company_id:int,created_at:timestamp,product_area:string",
        ),
        (questions.events_by_location_device, "location_id:int,device_os:string"),
    ],
)
def test_report_query_prunes_columns_and_shuffles_once(
    spark, edge_dir, question, columns_read
):
    result = question(spark, edge_dir)
    assert f"ReadSchema: struct<{columns_read}>" in get_executed_plan(result)
    assert find_shuffles(result) == ["hashpartitioning"]


def test_top_locations_avoids_global_sort_and_pushes_down_null_filter(spark, edge_dir):
    plan = get_executed_plan(questions.top_locations(spark, edge_dir))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [IsNotNull(location_id)]" in plan


def test_sql_parameters_are_bound_as_literals(spark, edge_dir):
    # Synthetic SQL injection payload for this test.
    assert (
        questions.sql_over_events_view(
            spark, edge_dir, parameters={"area": "x' OR '1' = '1"}
        ).count()
        == 0
    )
    assert collect_rows(
        run_query(
            spark, "SELECT count(*) FROM T WHERE user_id > :least", {"least": 105}
        )
    ) == [(3,)]


def test_report_truncates_printed_output_but_returns_all_rows(spark, tiny_dir, capsys):
    report = job.run_report(spark, table_path(tiny_dir, "usage_events"))
    printed_tables = capsys.readouterr().out.split("+\n|")[2::2]
    row_counts = [result.count() for result in report.answers]
    assert [table.count("|\n") for table in printed_tables] == [
        20,
        min(50, row_counts[1]),
        50,
    ]
    assert row_counts[2] > 50
    assert report.outcomes is None


def test_launch_report_reuses_session_and_applies_settings(spark, edge_dir):
    report = job.launch_report(
        table_path(edge_dir, "usage_events"),
        settings={"tallyline.test.launched": "yes"},
    )
    assert report.answers.top_locations.sparkSession.sparkContext is spark.sparkContext
    assert spark.conf.get("tallyline.test.launched") == "yes"
    assert spark.table("T").count() == len(EDGE_EVENTS)


def test_report_completes_and_saves_suites_despite_failed_checks(
    spark, edge_dir, tmp_path, out, capsys
):
    drifted_columns = {
        "company_id": F.col("company_id").cast("bigint"),
        "created_at": F.col("created_at").cast("timestamp_ntz"),
    }
    read_table(spark, edge_dir, "usage_events").withColumns(
        drifted_columns
    ).write.parquet(out)
    report = job.run_report(
        spark, out, validate=True, save_suites=True, suite_dir=str(tmp_path)
    )
    assert report.outcomes.count() == 24
    assert failed_checks(report.outcomes) == [
        (INPUT_TASK, 0),
        (INPUT_TASK, 3),
        (TOP_LOCATIONS_TASK, 3),
    ]
    assert f"{TASKS[-1]}: passed" in capsys.readouterr().out
    assert sorted(path.name for path in tmp_path.glob("*.json")) == [
        f"expectation_{task}.json" for task in TASKS
    ]


def test_upper_case_input_columns_produce_valid_upper_case_results(
    spark, edge_dir, out
):
    events = read_table(spark, edge_dir, "usage_events")
    events.toDF(*map(str.upper, events.columns)).write.parquet(out)
    report = job.run_report(spark, out, n=3, validate=True, upper_case=True)
    assert report.answers.top_locations.columns == ["LOCATION_ID", "TOTAL_COUNT"]
    assert failed_checks(report.outcomes) == []


def test_validation_jobs_accept_upper_case_columns(spark, tiny_dir, tmp_path):
    data_dir = str(tmp_path)
    for name in ("usage_events", "usage_feed"):
        apply_column_case(
            read_table(spark, tiny_dir, name), upper_case=True
        ).write.parquet(table_path(data_dir, name))
    assert (
        failed_checks(
            validation.validate_input_schema(spark, data_dir, upper_case=True)
        )
        == []
    )
    log = gated.gated_report_job(
        spark, data_dir, inputs=["usage_events"], upper_case=True
    )
    assert set(collect_rows(log.select("outcome"))) == {("passed",)}
    validation_results = validation.revalidate_new_data(
        spark, data_dir, upper_case=True
    )
    assert bag(validation_results) == bag(
        run_sql(tiny_dir, read_job_sql(validation.revalidate_new_data))
    )


def test_unaffected_tasks_run_and_are_validated_when_column_is_missing(
    spark, edge_dir, out, capsys
):
    read_table(spark, edge_dir, "usage_events").drop("device_os").write.parquet(out)
    report = job.run_report(spark, out, n=3, validate=True)
    assert [result and result.count() for result in report.answers] == [3, 7, None]
    assert failed_checks(report.outcomes) == [
        (INPUT_TASK, 6),
        *[(TASKS[3], seq) for seq in range(6)],
    ]
    stdout = capsys.readouterr().out
    expected_order = [
        TASKS[0],
        "b. ",
        f"{TASKS[1]}: passed",
        "c. ",
        f"{TASKS[2]}: passed",
        "without device_os",
        TASKS[3],
    ]
    assert sorted(expected_order, key=stdout.index) == expected_order


def test_report_validates_against_edited_suites(spark, edge_dir, out):
    for suite in [
        *build_report_suites(3).values(),
        Suite(INPUT_TASK, [checks.not_null("company_id")]),
    ]:
        save_suite(spark, suite, out)
    report = job.run_report(
        spark, table_path(edge_dir, "usage_events"), validate=True, suite_dir=out
    )
    assert failed_checks(report.outcomes) == [(INPUT_TASK, 0)]


def test_revalidation_uses_saved_suites_without_modifying_them(spark, tiny_dir, out):
    suite_path = Path(
        save_suite(spark, Suite(INPUT_TASK, [checks.column_exists("app_version")]), out)
    )
    original_bytes = suite_path.read_bytes()
    validation_results = validation.revalidate_new_data(spark, tiny_dir, out).filter(
        F.col("task") == INPUT_TASK
    )
    assert set(
        collect_rows(validation_results.select("checks", "failed_checks", "passed"))
    ) == {(1, 1, False)}
    assert suite_path.read_bytes() == original_bytes


def test_day_with_only_null_locations_fails_top_locations_validation(spark, tmp_path):
    days = [utc("2024-07-01"), utc("2024-07-02")]
    feed = [
        (i, i, days[i], 1, location, 1, None, None, None, None)
        for i, location in enumerate([None, 5])
    ]
    data_dir = write_tables(tmp_path, usage_feed=feed)
    validation_results = validation.revalidate_new_data(spark, data_dir)
    assert (days[0].date(), TOP_LOCATIONS_TASK, 0, 7, 1, False) in collect_rows(
        validation_results
    )
    assert bag(validation_results) == bag(
        run_sql(data_dir, read_job_sql(validation.revalidate_new_data))
    )


def test_gated_report_writes_results_that_pass_validation(spark, edge_dir, out):
    events = read_table(spark, edge_dir, "usage_events")
    runs = gated.run_gated_report(events, out, n=3)
    assert [(run.outcome, run.row_count) for run in runs] == [
        ("passed", row_count) for row_count in (9, 3, 7, 7)
    ]
    for task, expected in zip(
        RESULT_TASKS, questions.compute_results(events), strict=True
    ):
        assert bag(spark.read.parquet(f"{out}/{task}")) == bag(expected)


def test_gated_report_stops_at_first_failure_and_reports_failed_checks(
    spark, edge_dir, out
):
    runs = gated.run_gated_report(read_table(spark, edge_dir, "usage_events"), out)
    assert [run.outcome for run in runs] == ["passed", "failed", "skipped", "skipped"]
    assert [failure.expectation_type for failure in runs[1].failures] == [
        checks.ROW_COUNT
    ]
    assert not parquet_files(out)


def test_report_from_daily_summary_matches_report_from_raw_events(
    spark, awkward_dir, out
):
    summary.daily_usage_summary(spark, awkward_dir, out)
    expected = bag(job.usage_report_job(spark, awkward_dir))
    assert bag(spark.read.parquet(f"{out}/answers")) == expected


def test_daily_summary_updates_incrementally_without_events_table(
    spark, awkward_dir, tmp_path, out
):
    summary.daily_usage_summary(spark, awkward_dir, out)
    feed = read_table(spark, awkward_dir, "usage_feed")
    for name, feed_snapshot in (
        ("midday", feed.filter("received_at < '2024-07-07 12:00:00'")),
        ("later", feed),
    ):
        feed_snapshot.write.parquet(table_path(str(tmp_path / name), "usage_feed"))
        report = summary.report_from_daily_summary(spark, str(tmp_path / name), out)
    assert bag(report) == bag(
        run_sql(awkward_dir, read_job_sql(summary.report_from_daily_summary))
    )


def test_each_rejected_request_is_listed_once_with_reasons(
    spark, awkward_dir, out, capsys
):
    requests.answer_top_location_requests(spark, awkward_dir, out)
    expected = set()
    for request_id, _, company, start, end, top_n in (
        row.values() for row in records(awkward_dir, "report_requests")
    ):
        reasons = ["no_company"] * (company is None) + ["negative_top_n"] * (
            (top_n or 0) < 0
        )
        reasons += ["period_reversed"] * bool(start and end and start > end)
        if reasons:
            expected.add((request_id, ",".join(reasons)))
    assert bag(
        spark.read.parquet(f"{out}/refused").select("request_id", "reason")
    ) == Counter(expected)
    assert (
        f"{len(expected)} refused requests are listed in {out}/refused"
        in capsys.readouterr().out
    )
