from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyline import cli
from tallyline.catalog import JOBS
from tallyline.plans.report.suites import (
    INPUT_TASK,
    TOP_LOCATIONS_TASK,
    build_report_suites,
)
from tallyline.quality.documents import save_suite
from tallyline.session import (
    ANONYMOUS_S3_SETTINGS,
    default_settings,
    open_session,
    read_settings,
)
from tallyline.sources.tables import table_path
from tallyline.sources.workspace import (
    resolve_job_dir,
    materialize,
    release_scratch,
    get_shared_dir,
    run_concurrently,
)
from tests.support import bag, max_files_per_partition, records


def session_without_shared_dir(master):
    context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, **{"conf.get.return_value": None})


def test_open_session_passes_master_app_name_and_settings_to_builder():
    builder = Mock()
    builder.master.return_value = builder.appName.return_value = (
        builder.config.return_value
    ) = builder
    session = open_session("yarn", "nightly", {"a": "1", "b": "2"}, builder)
    builder.master.assert_called_once_with("yarn")
    builder.appName.assert_called_once_with("nightly")
    builder.config.assert_called_once_with(map={"a": "1", "b": "2"})
    assert session is builder.getOrCreate.return_value


def test_hadoop_settings_apply_to_running_session(spark):
    reused_session = open_session(
        settings={"spark.hadoop.tallyline.test.provider": "anonymous"}
    )
    assert (
        reused_session._jsparkSession.sessionState()
        .newHadoopConf()
        .get("tallyline.test.provider")
        == "anonymous"
    )


@pytest.mark.parametrize(
    ("name", "text"),
    [("s.json", '{"a.b": "x", "c": true}'), ("s.yml", "a.b: x\nc: true\n")],
)
def test_read_settings_parses_flat_map(tmp_path, name, text):
    if name.endswith(".yml"):
        pytest.importorskip("yaml")
    (tmp_path / name).write_text(text)
    assert read_settings(str(tmp_path / name)) == {"a.b": "x", "c": True}


def test_read_settings_rejects_nested_map(tmp_path):
    (tmp_path / "s.json").write_text('{"spark": {"a": 1}}')
    with pytest.raises(ValueError, match="flat map"):
        read_settings(str(tmp_path / "s.json"))


def test_default_settings_preserve_session_values_and_reset_on_outermost_exit(spark):
    defaults = {"tallyline.test.open": "default", "spark.sql.shuffle.partitions": "1"}
    with default_settings(spark, defaults):
        with default_settings(spark, defaults):
            pass
        assert [spark.conf.get(name) for name in defaults] == ["default", "8"]
    assert [spark.conf.get(name, None) for name in defaults] == [None, "8"]


def test_job_and_scratch_dirs_use_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert resolve_job_dir(spark, None, "job").startswith(shared_dir)
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_release_scratch_removes_only_scratch_dir(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    release_scratch(spark)
    assert [path.name[:8] for path in paths_before - set(shared_dir.iterdir())] == [
        "scratch-"
    ]
    assert materialize(spark.range(3)).count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_master_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_dir(master))


def test_local_master_creates_checkpoint_dir():
    session = session_without_shared_dir("local[4]")
    get_shared_dir(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)


def test_saved_report_suites_validate_other_tables(spark, tiny_dir, out, capsys):
    events_path = table_path(tiny_dir, "usage_events")
    export_path = table_path(tiny_dir, "usage_export")
    assert (
        cli.main(
            [
                "report",
                events_path,
                "--validate",
                "--save-suites",
                "--suite-dir",
                out,
                "--top-n",
                "5",
            ]
        )
        == 0
    )
    assert capsys.readouterr().out.count(": passed") == 4
    assert (
        cli.main(["validate", events_path, "--suite-dir", out, "--task", INPUT_TASK])
        == 0
    )
    assert (
        cli.main(["validate", export_path, "--suite-dir", out, "--task", INPUT_TASK])
        == 1
    )
    assert (
        "(company_id): expected IntegerType, found LongType" in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    ("files", "status"),
    [({"a": [9], "b": [9, 5, 2]}, 0), ({"a": [2], "b": [9, 9, 5]}, 1)],
)
def test_stored_top_locations_are_validated_in_file_name_and_row_order(
    spark, tmp_path, files, status
):
    (tmp_path / "list").mkdir()
    for name, counts in files.items():
        table = pa.table(
            {
                "location_id": [f"{name}{i}" for i in range(len(counts))],
                "total_count": counts,
            }
        )
        pq.write_table(table, tmp_path / "list" / f"{name}.parquet")
    suite_path = save_suite(
        spark, build_report_suites(4)[TOP_LOCATIONS_TASK], str(tmp_path)
    )
    assert (
        cli.main(["validate", str(tmp_path / "list"), "--suite", suite_path]) == status
    )


def test_settings_sources_are_merged_in_precedence_order(tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "launch_report", Mock())
    (tmp_path / "s.json").write_text('{"a": "file", "b": "file"}')
    cli.main(
        [
            "report",
            "events",
            "--anonymous-s3",
            "--settings",
            str(tmp_path / "s.json"),
            "--conf",
            "b=x=1",
        ]
    )
    assert cli.launch_report.call_args.kwargs["settings"] == {
        **ANONYMOUS_S3_SETTINGS,
        "a": "file",
        "b": "x=1",
    }


def test_run_command_runs_job_by_name_with_typed_parameters(
    spark, awkward_dir, tmp_path, out
):
    args = [
        "--set",
        "first_date=2024-03-02",
        "--set",
        "last_date=2024-03-02",
        "--set",
        f"output_dir={tmp_path}/h",
    ]
    cli.main(
        ["run", "month_report_from_partitions", awkward_dir, *args, "--result", out]
    )
    events = [
        event
        for event in records(awkward_dir, "usage_events")
        if "2024-03-02" in str(event["created_at"])
    ]
    pair_counts = Counter(
        (event["location_id"], event["device_os"]) for event in events
    )
    assert bag(spark.read.parquet(out)) == Counter(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_compact_command_compacts_merged_history(spark, awkward_dir, out):
    cli.main(
        ["run", "merge_feed_into_history", awkward_dir, "--set", f"output_dir={out}"]
    )
    assert max_files_per_partition(out) == 2
    cli.main(["compact", out])
    assert max_files_per_partition(out) == 1


@pytest.mark.parametrize("assignment", ["size=3", "n=many"])
def test_run_command_rejects_invalid_parameter(assignment):
    with pytest.raises(SystemExit, match=assignment.partition("=")[0]):
        cli.main(["run", "top_locations", "tables", "--set", assignment])


def test_list_command_prints_every_job_with_description(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(JOBS)
