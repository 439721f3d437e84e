import json
import re
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyline.quality import checks
from tallyline.quality.checks import Check, SortKey, Suite
from tallyline.quality.documents import serialize_suite
from tallyline.quality.offenders import get_top_unexpected_values
from tallyline.quality.profile import profile_columns
from tallyline.quality.runner import validate
from tallyline.quality.verdicts import (
    ValidationError,
    report_outcomes,
    validate_and_announce,
)
from tests import brute_force
from tests.support import (
    MANY_PARTITIONS,
    create_df,
    get_executed_plan,
    collect_rows,
    settings,
    find_shuffles,
)


def get_check_counts(df, *suite_checks, **options):
    outcomes = validate(df, Suite("t", suite_checks), **options).collect()
    assert all(
        outcome.success == (outcome.unexpected_count == 0) for outcome in outcomes
    )
    return [(outcome.element_count, outcome.unexpected_count) for outcome in outcomes]


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (1, 9, "a"),
        (2, 7, "a"),
        (3, 7, None),
        (4, None, None),
        (5, 8, ""),
        (6, 7, None),
        (7, None, None),
    ]
    return create_df(spark, rows, "id bigint, level int, name string")


def test_each_check_type_passes_and_fails(table):
    expected = {
        checks.column_exists("id"): (1, 0),
        checks.column_exists("ID"): (1, 1),
        checks.of_type("id", "LongType"): (1, 0),
        checks.of_type("id", "IntegerType"): (1, 1),
        checks.of_type("missing", "LongType"): (1, 1),
        checks.row_count_equals(7): (7, 0),
        checks.row_count_equals(0): (7, 7),
        checks.row_count_equals(10): (7, 3),
        checks.not_null("id"): (7, 0),
        checks.not_null("name"): (7, 4),
        checks.unique("id"): (7, 0),
        checks.unique("level"): (5, 3),
        checks.compound_unique("id", "name"): (7, 0),
        checks.compound_unique("level", "name"): (5, 2),
        checks.between("level", 7, 9): (5, 0),
        checks.between("level", 7, 9, strict_min=True): (5, 3),
        checks.between("level", max_value=9, strict_max=True): (5, 1),
        checks.decreasing("name", "id"): (3, 0),
        checks.decreasing("level", "id"): (5, 1),
        checks.decreasing("level", SortKey("id", descending=True)): (5, 2),
    }
    assert dict(zip(expected, get_check_counts(table, *expected))) == expected


def test_invalid_checks_fail_without_raising(table):
    invalid_checks = [
        Check("expect_magic", "id"),
        Check(checks.ROW_COUNT),
        checks.not_null("missing"),
        checks.compound_unique(),
        checks.between("name", 1),
        checks.between("id", date(2024, 1, 1)),
        checks.decreasing("level"),
        checks.decreasing("level", "missing"),
    ]
    assert get_check_counts(table, *invalid_checks) == [(0, 1)] * len(invalid_checks)


def test_timestamp_ntz_does_not_match_timestamp_type(spark):
    assert get_check_counts(
        create_df(spark, [], "at timestamp_ntz"), checks.of_type("at", "TimestampType")
    ) == [(1, 1)]


def test_handles_special_characters_and_conflicts_in_column_names(spark):
    df = create_df(spark, [(1, 1, 1), (1, 2, None)], "a int, b int, c int").toDF(
        "a.b", "key_rows", "row`count"
    )
    suite = [
        checks.unique("a.b"),
        checks.unique("key_rows"),
        checks.not_null("row`count"),
    ]
    assert get_check_counts(df, *suite, checks.decreasing("key_rows", "row`count")) == [
        (2, 2),
        (2, 0),
        (2, 1),
        (2, 1),
    ]


def test_profiles_and_validates_all_columns_of_wide_table(spark):
    wide_df = spark.range(70, numPartitions=2).selectExpr(
        *[f"id % {modulus} AS of_{modulus}" for modulus in range(1, 72)]
    )
    assert collect_rows(profile_columns(wide_df).select("distinct_count")) == [
        (min(modulus, 70),) for modulus in range(1, 72)
    ]
    duplicate_counts = [min(70, 2 * max(0, 70 - modulus)) for modulus in range(1, 72)]
    assert get_check_counts(wide_df, *map(checks.unique, wide_df.columns)) == [
        (70, count) for count in duplicate_counts
    ]


def test_order_check_detects_increases_across_partition_boundaries(spark):
    ascending_df = spark.range(1000, numPartitions=7)
    with settings(spark, MANY_PARTITIONS):
        assert get_check_counts(
            ascending_df.repartition(5), checks.decreasing("id", "id")
        ) == [(1000, 999)]
        assert get_check_counts(
            ascending_df, checks.decreasing("id"), ordered=True
        ) == [(1000, 999)]
        assert get_check_counts(
            ascending_df.orderBy(F.desc("id")), checks.decreasing("id"), ordered=True
        ) == [(1000, 0)]


def test_order_check_shuffles_once_and_compares_across_batches(spark):
    df = spark.range(1000, numPartitions=7).select(
        "id", (F.col("id") % 10).alias("value")
    )
    with settings(
        spark, {**MANY_PARTITIONS, "spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        outcomes_df = validate(df, Suite("t", [checks.decreasing("value", "id")]))
        assert [
            shuffle
            for shuffle in find_shuffles(outcomes_df)
            if shuffle != "SinglePartition"
        ] == ["rangepartitioning"]
        assert collect_rows(
            outcomes_df.select("element_count", "unexpected_count")
        ) == [(1000, 900)]


@pytest.mark.parametrize(
    ("values", "rises"),
    [
        ("'', 'Z', 'a', 'é', '\uff5e', '\U0001f600', 'a'", 5),
        ("'a' COLLATE UTF8_LCASE, 'B', 'b', 'A'", 1),
        ("1D, double('NaN'), double('NaN'), -0D, 0D", 1),
        ("1.50BD, 1.5BD, 1.51BD, -2BD", 1),
        ("DATE'0001-01-01', DATE'9999-12-31', DATE'2024-01-01'", 1),
        (
            "TIMESTAMP_NTZ'2024-01-01 00:00:00', TIMESTAMP_NTZ'2024-01-01 00:00:00.000001'",
            1,
        ),
    ],
)
def test_order_check_uses_sort_order_of_each_data_type(spark, values, rises):
    df = spark.sql(f"SELECT posexplode(array({values})) AS (position, value)")
    assert get_check_counts(df, checks.decreasing("value", "position")) == [
        (df.count(), rises)
    ]


def test_order_check_allows_duplicate_rows_across_partitions(spark):
    position = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id"))
    df = spark.range(1000, numPartitions=16).select(
        position.alias("position"), (-position).alias("value")
    )
    with settings(spark, MANY_PARTITIONS):
        assert get_check_counts(df, checks.decreasing("value", "position")) == [
            (1000, 0)
        ]


@given(
    st.lists(
        st.tuples(*[st.none() | st.integers(0, max_value) for max_value in (1, 4, 6)]),
        max_size=40,
    )
)
@examples(max_examples=12, deadline=None, derandomize=True)
def test_validates_each_slice_independently(spark, rows):
    df = create_df(spark, rows, "slice int, a int, b int")
    suite = Suite(
        "t",
        [
            checks.column_exists("a"),
            checks.row_count_equals(5),
            checks.not_null("a"),
            checks.unique("a"),
            checks.compound_unique("slice", "b"),
            checks.between("b", 1, 5, strict_max=True),
            checks.decreasing("a", "b"),
        ],
    )
    records = [dict(zip(df.columns, row)) for row in rows]
    slices = {
        row[0]: [record for record in records if record["slice"] == row[0]]
        for row in rows
    }
    expected = [
        (
            slice_key,
            len(slice_records),
            "t",
            seq,
            *brute_force.outcome(
                expectation, slice_records, checks.get_type_names(df.schema)
            ),
        )
        for slice_key, slice_records in slices.items()
        for seq, expectation in enumerate(
            json.loads(serialize_suite(suite))["expectations"]
        )
    ]
    with settings(spark, MANY_PARTITIONS):
        actual = collect_rows(validate(df, suite, by=["slice"], with_row_count=True))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_suites_share_file_scans(spark, tiny_dir):
    events_df = spark.read.parquet(f"{tiny_dir}/usage_events.parquet")
    schema_suite = Suite(
        "schema", [checks.column_exists(column) for column in events_df.columns]
    )
    row_suite = Suite(
        "rows", [*map(checks.not_null, events_df.columns), checks.between("user_id", 1)]
    )
    key_suite = Suite(
        "keys",
        [checks.unique("user_id"), checks.compound_unique("user_id", "created_at")],
    )
    assert get_executed_plan(validate(events_df, schema_suite)).count("FileScan") == 0
    assert find_shuffles(validate(events_df, schema_suite, row_suite)) == [
        "SinglePartition"
    ]
    assert (
        get_executed_plan(
            validate(events_df, schema_suite, row_suite, key_suite, row_suite)
        ).count("FileScan")
        == 2
    )


def test_profiling_reads_each_column_once(spark, tiny_dir):
    events_df = spark.read.parquet(f"{tiny_dir}/usage_events.parquet")
    columns_read = re.findall(
        r"ReadSchema: struct<(.*?)>", get_executed_plan(profile_columns(events_df))
    )
    assert columns_read == [f"{name}:{dtype}" for name, dtype in events_df.dtypes]


def test_small_set_of_row_checks_shares_scan_with_uniqueness_check(spark, tiny_dir):
    counts_df = (
        spark.read.parquet(f"{tiny_dir}/usage_events.parquet")
        .groupBy("location_id")
        .count()
    )
    suite = [
        checks.unique("location_id"),
        checks.between("count", 5),
        checks.row_count_equals(3),
    ]
    assert find_shuffles(validate(counts_df, Suite("t", suite))) == [
        "SinglePartition",
        "hashpartitioning",
    ]
    assert get_check_counts(counts_df, *suite) == [
        get_check_counts(counts_df, check)[0] for check in suite
    ]


def test_row_count_difference_is_clamped_on_overflow(table):
    assert get_check_counts(table, checks.row_count_equals(-(2**63))) == [
        (7, 2**63 - 1)
    ]


def test_check_is_reported_once_when_multiple_slices_fail(table, capsys):
    outcomes_df = validate(
        table, Suite("t", [checks.not_null("id"), checks.not_null("name")]), by=["id"]
    )
    assert [
        (failure.seq, failure.id)
        for failure in report_outcomes(outcomes_df, ["t"], by=["id"])
    ] == [(1, 3)]
    assert capsys.readouterr().out.endswith(
        "(name): 1 unexpected, 1 looked at for id 3; failing slices: 4\n"
    )


def test_failures_are_printed_and_raise_only_on_request(table, capsys):
    suite = Suite("levels", [checks.not_null("id"), checks.unique("level")])
    assert validate_and_announce(table, suite).count() == 2
    assert capsys.readouterr().out.splitlines() == [
        "levels: 1 failed",
        "  check 1, expect_column_values_to_be_unique(level): 3 unexpected, 5 looked at",
    ]
    with pytest.raises(ValidationError) as exc_info:
        validate_and_announce(table, suite, raise_on_failure=True)
    assert [failure.seq for failure in exc_info.value.failures] == [1]


def test_unexpected_values_are_listed_only_for_failed_value_checks(table):
    suite = [
        checks.not_null("name"),
        checks.unique("id"),
        checks.between("level", 8, 8),
        checks.unique("missing"),
    ]
    result_df = get_top_unexpected_values(
        table, Suite("t", [*suite, checks.compound_unique("level", "name")]), n=5
    )
    assert sorted(
        collect_rows(
            result_df.select("seq", "place", "offending_value", "offending_rows")
        )
    ) == [
        (2, 1, '["7"]', 3),
        (2, 2, '["9"]', 1),
        (4, 1, '["7",null]', 2),
    ]
    empty_df = get_top_unexpected_values(table, Suite("t", suite[:1]), n=5)
    assert (empty_df.dtypes, empty_df.count()) == (result_df.dtypes, 0)
