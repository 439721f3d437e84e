import json
from collections import Counter
from pathlib import Path

import pytest

from tallyline.plans.audits import drift, profiles, stored_suites
from tallyline.plans.report.suites import build_report_suites
from tallyline.quality import checks
from tallyline.quality.checks import SortKey, Suite
from tallyline.quality.documents import load_suites, save_suite, serialize_suite
from tallyline.quality.runner import validate
from tallyline.quality.verdicts import ValidationError
from tallyline.sources.tables import read_table
from tests import brute_force
from tests.support import bag, records, utc

parametrize_datasets = pytest.mark.parametrize(
    "tables", ["small_dir", "awkward_dir", "empty_dir"]
)


def rows_and_types(spark, data_dir, table):
    return records(data_dir, table), checks.get_type_names(
        read_table(spark, data_dir, table).schema
    )


def expected_outcomes(spark, data_dir):
    targets = {
        table: rows_and_types(spark, data_dir, table)
        for table in ("usage_events", "usage_feed", "usage_export", "deliveries")
    }
    return [
        (
            suite["task"],
            seq,
            *brute_force.outcome(
                expectation, *targets.get(suite["target_table"], ([], None))
            ),
        )
        for suite in records(data_dir, "check_suites")
        for seq, expectation in enumerate(
            brute_force.parse_expectations(suite["suite_json"]) or ()
        )
    ]


@parametrize_datasets
def test_outcomes_match_brute_force_and_are_stored(spark, request, tables, out):
    data_dir = request.getfixturevalue(tables)
    expected = Counter(expected_outcomes(spark, data_dir))
    assert bag(stored_suites.run_stored_suites(spark, data_dir, out)) == expected
    assert bag(spark.read.parquet(f"{out}/outcomes")) == expected


@parametrize_datasets
def test_suite_statuses_match_brute_force_and_are_printed(
    spark, request, tables, capsys
):
    data_dir = request.getfixturevalue(tables)
    outcomes = expected_outcomes(spark, data_dir)
    expected = Counter()
    expected_lines = set()
    for task, table, suite_json in (
        suite.values() for suite in records(data_dir, "check_suites")
    ):
        expectations = brute_force.parse_expectations(suite_json)
        failed = [
            str(outcome[1])
            for outcome in outcomes
            if outcome[0] == task and not outcome[-1]
        ]
        status = (
            "unreadable" if expectations is None else "failed" if failed else "passed"
        )
        expected[
            task, table, status, len(expectations or ()), len(failed), ",".join(failed)
        ] += 1
        expected_lines.add(
            f"{task}: {len(failed)} failed" if failed else f"{task}: {status}"
        )
    assert bag(stored_suites.report_suite_failures(spark, data_dir)) == expected
    assert expected_lines <= set(capsys.readouterr().out.splitlines())


@parametrize_datasets
def test_failure_explanations_match_brute_force(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = Counter()
    for task, table, suite_json in (
        suite.values() for suite in records(data_dir, "check_suites")
    ):
        runnable = (
            table in stored_suites.KNOWN_TARGETS
            and brute_force.parse_expectations(suite_json)
        )
        target = rows_and_types(spark, data_dir, table) if runnable else ([], None)
        for seq, expectation in enumerate(
            brute_force.parse_expectations(suite_json) or ()
        ):
            *outcome, success = brute_force.outcome(expectation, *target)
            if not success:
                expected[
                    task,
                    seq,
                    *outcome,
                    *brute_force.explain_check(expectation, *target),
                ] += 1
    assert (
        bag(stored_suites.explain_failed_checks(spark, data_dir), digits=17) == expected
    )


def test_duplicate_json_key_uses_last_value(spark, tmp_path):
    expectation = '{"expectation_type": "expect_column_to_exist", "kwargs": {"column": "first", "column": "last"}}'
    (tmp_path / "expectation_t.json").write_text(f'{{"expectations": [{expectation}]}}')
    assert load_suites(spark, str(tmp_path), ["t"]) == {
        "t": Suite("t", [checks.column_exists("last")])
    }


def test_raise_on_failure_raises_validation_error(spark, tiny_dir):
    with pytest.raises(ValidationError):
        stored_suites.report_suite_failures(spark, tiny_dir, raise_on_failure=True)


def test_suites_round_trip_through_save_and_load(spark, out):
    edge_case_checks = [
        checks.between("id", 2**62 + 1, 0.1, strict_max=True),
        checks.decreasing("né", "at"),
    ]
    suites = {
        **build_report_suites(0),
        "exact": Suite("exact", edge_case_checks),
        "none": Suite("none", []),
    }
    for suite in suites.values():
        save_suite(spark, suite, out)
    assert load_suites(spark, out, list(suites)) == suites


def test_save_suite_overwrites_existing_file(spark, out):
    save_suite(spark, Suite("t", [checks.not_null("a")] * 9), out)
    save_suite(spark, Suite("t", [checks.between("a", 0, strict_min=True)]), out)
    document = json.loads(Path(out, "expectation_t.json").read_text())
    assert list(document) == [
        "expectation_suite_name",
        "meta",
        "ge_cloud_id",
        "data_asset_type",
        "expectations",
    ]
    assert document["expectations"] == [
        {
            "expectation_type": "expect_column_values_to_be_between",
            "meta": {},
            "kwargs": {
                "column": "a",
                "min_value": 0,
                "max_value": None,
                "strict_min": True,
            },
        }
    ]


def test_saved_suite_can_be_edited_manually(spark, out):
    path = Path(save_suite(spark, Suite("t", [checks.row_count_equals(20)]), out))
    path.write_text(path.read_text().replace("20", "25"))
    assert load_suites(spark, out, ["t"])["t"].checks == (checks.row_count_equals(25),)


def test_load_suites_rejects_malformed_json(spark, tmp_path):
    # The JSON is intentionally truncated.
    (tmp_path / "expectation_t.json").write_text('{"expectations": [')
    with pytest.raises(ValueError, match="expectation_t.json"):
        load_suites(spark, str(tmp_path), ["t"])


@pytest.mark.parametrize(
    "check",
    [
        checks.between("at", utc("2024-01-01")),
        checks.decreasing("a", "b", "c"),
        checks.decreasing("a", SortKey("b", descending=True)),
    ],
)
def test_serialize_suite_rejects_unsupported_checks(check):
    with pytest.raises(ValueError, match="stored suite"):
        serialize_suite(Suite("t", [check]))


def test_suggested_suite_passes_on_profiled_data(spark, awkward_dir, out):
    suggestions_df = profiles.suggest_check_suite(spark, awkward_dir, out)
    suite = load_suites(spark, out, ["usage_feed"])["usage_feed"]
    outcomes_df = validate(read_table(spark, awkward_dir, "usage_feed"), suite)
    assert bag(outcomes_df.select("success")) == {(True,): suggestions_df.count()}


@pytest.mark.parametrize("tables", ["tiny_dir", "awkward_dir"])
def test_feed_is_validated_against_history_suite_per_arrival_date(
    spark, request, tables, out
):
    data_dir = request.getfixturevalue(tables)
    profiles.suggest_check_suite(spark, data_dir, out, table="usage_events")
    expectations = brute_force.parse_expectations(
        Path(out, "expectation_usage_events.json").read_text()
    )
    feed = records(data_dir, "usage_feed")
    types = checks.get_type_names(read_table(spark, data_dir, "usage_feed").schema)
    rows_by_day = {}
    for row in feed:
        rows_by_day.setdefault(row["received_at"].date(), []).append(row)
    assert bag(drift.check_feed_against_history(spark, data_dir)) == Counter(
        (day, "usage_events", seq, *brute_force.outcome(expectation, rows, types))
        for day, rows in rows_by_day.items()
        for seq, expectation in enumerate(expectations)
    )
