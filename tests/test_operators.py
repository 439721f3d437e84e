import random
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyline.functions.rows import content_fingerprint
from tallyline.operators import joins, periods
from tallyline.operators.components import connected_components
from tallyline.operators.copies import distinct_rows
from tallyline.operators.grouping import count_by_key_sets, order_timestamps_first
from tallyline.operators.joins import join_lookup, prefilter
from tallyline.operators.ranking import top_ranked_per_group
from tallyline.operators.skew import SALT_COLUMN, HotKeys
from tallyline.operators.totals import RunningTotals
from tallyline.sources.outputs import OutputTable
from tallyline.sources.workspace import materialize
from tests.support import (
    MANY_PARTITIONS,
    NO_BROADCAST,
    bag,
    create_df,
    get_executed_plan,
    collect_rows,
    settings,
    find_shuffles,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 6,000 skewed rows: one third with key 5 and one sixth with a null key."""
    key = F.when(F.col("id") % 3 == 0, 5).when(F.col("id") % 6 != 1, F.col("id") % 1000)
    return spark.range(6000, numPartitions=40).select(key.alias("key"), "id")


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.range(800).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("detail")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_join_salts_hot_keys_and_matches_plain_join(
    spark, skewed, lookup, how
):
    with settings(spark, NO_BROADCAST | MANY_PARTITIONS):
        joined = join_lookup(skewed, lookup, ["key"], how, min_slice_rows=50)
        assert bag(joined) == bag(skewed.join(lookup, "key", how))
        hot_rows_per_partition = bag(
            joined.withColumn("task", F.spark_partition_id())
            .filter("key = 5")
            .select("task")
        )
    assert max(hot_rows_per_partition.values()) < hot_rows_per_partition.total() / 3


def test_anti_join_keeps_unmatched_hot_key(spark, skewed, lookup):
    lookup_without_hot_key = lookup.filter("key <> 5")
    with settings(spark, NO_BROADCAST):
        unmatched = join_lookup(
            skewed, lookup_without_hot_key, ["key"], "left_anti", min_slice_rows=50
        )
        assert bag(unmatched) == bag(
            skewed.join(lookup_without_hot_key, "key", "left_anti")
        )


def test_hot_keys_get_salt_buckets_proportional_to_row_share(skewed):
    salted = HotKeys(skewed, ["key"], min_slice_rows=10).sliced_rows()
    salt_counts = dict(
        collect_rows(salted.groupBy("key").agg(F.count_distinct(SALT_COLUMN)))
    )
    assert {key: count for key, count in salt_counts.items() if count > 1} == {
        5: 22,
        None: 11,
    }
    assert bag(salted.drop(SALT_COLUMN)) == bag(skewed)


def test_lookup_with_small_limit_is_broadcast_regardless_of_threshold(
    spark, skewed, lookup
):
    with settings(spark, NO_BROADCAST):
        assert "SortMergeJoin" not in get_executed_plan(
            join_lookup(skewed, lookup.orderBy("detail").limit(20), ["key"])
        )


def test_lookup_is_broadcast_only_below_threshold(spark, skewed, lookup):
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookup(skewed, lookup, ["key"])
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "SortMergeJoin" in get_executed_plan(
            join_lookup(skewed, lookup, ["key"])
        )


def test_prefilter_keeps_all_matches_and_shuffles_only_to_build_filter(spark, skewed):
    filter_keys = create_df(spark, [(None,), (5,), (5,), (7,), (-1,)], "key bigint")
    assert bag(prefilter(skewed, filter_keys)) == bag(
        skewed.filter("key IS NULL OR key IN (5, 7)")
    )
    assert prefilter(skewed, filter_keys.limit(0)).count() == 0
    assert sum(
        map(bag, joins.split_by_prefilter(skewed, filter_keys)), Counter()
    ) == bag(skewed)
    assert len(find_shuffles(prefilter(skewed, filter_keys))) == 1


def test_prefilter_has_low_false_positive_rate_at_capacity(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_ADDRESS_BITS", joins.FILTER_ADDRESS_BITS - 10)
    key_count = joins.FILTER_CAPACITY >> 10
    filtered = prefilter(spark.range(key_count + 100_000), spark.range(key_count))
    assert filtered.filter(F.col("id") < key_count).count() == key_count
    assert filtered.count() - key_count < 2000


@pytest.mark.parametrize(
    ("n", "as_column"), [(0, False), (3, False), (1500, False), (3, True)]
)
def test_top_n_per_group_supports_literal_and_column_limits(skewed, n, as_column):
    rank_by_key, expected = Counter(), Counter()
    for key, row_id in reversed(collect_rows(skewed)):
        rank_by_key[key] += 1
        expected[key, row_id, rank_by_key[key]] += rank_by_key[key] <= n
    top = top_ranked_per_group(
        skewed.withColumn("n", F.lit(n)),
        ["key"],
        [F.desc("id")],
        F.col("n") if as_column else n,
    )
    assert bag(top.drop("n")) == +expected


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    assert (
        "Partial"
        in get_executed_plan(
            top_ranked_per_group(skewed, ["key"], [F.desc("id")], 3)
        ).split("Exchange")[-1]
    )


def test_grouping_sets_distinguish_null_keys_from_ungrouped_columns(spark):
    df = create_df(spark, [(None, None), (None, 1), (None, 1)], "a int, b int")
    assert bag(count_by_key_sets(df, [["a"], ["b"], ["b", "a"]])) == Counter(
        [
            (None, None, 0, 3),
            (None, None, 1, 1),
            (None, 1, 1, 2),
            (None, None, 2, 1),
            (None, 1, 2, 2),
        ]
    )
    with pytest.raises(ValueError, match="differ"):
        count_by_key_sets(df, [["a", "b"], ["b", "a"]])


def test_grouping_keys_put_timestamps_first_without_changing_result(spark):
    df = create_df(spark, [(1, "a", None)] * 2, "id int, name string, at timestamp")
    assert order_timestamps_first(df, df.columns) == ["at", "id", "name"]
    assert "hashpartitioning(at#" in get_executed_plan(distinct_rows(df))
    assert collect_rows(distinct_rows(df)) == [(1, "a", None)]


@pytest.mark.parametrize(("width", "is_broadcast"), [(1, True), (2000, False)])
def test_broadcast_decision_uses_uncompressed_lookup_size(
    spark, skewed, width, is_broadcast
):
    lookup_df = spark.range(10_000, numPartitions=1).select(
        F.col("id").alias("key"), F.lit("x" * width).alias("note")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        joined = join_lookup(skewed, materialize(lookup_df), ["key"], "left")
        assert re.search(r"\w+Join", get_executed_plan(joined))[0] == (
            "BroadcastHashJoin" if is_broadcast else "SortMergeJoin"
        )
        assert joined.agg(F.count("*"), F.count("note")).first() == (6000, 5000)


def test_fingerprint_ignores_row_order_but_detects_content_changes(spark):
    def compute_fingerprint(*rows):
        return (
            create_df(spark, rows, "a int, b int")
            .agg(content_fingerprint(["a", "b"]))
            .first()[0]
        )

    original = compute_fingerprint((1, None), (2, 3))
    assert original == compute_fingerprint((2, 3), (1, None))
    assert original != compute_fingerprint((None, 1), (2, 3))
    assert original != compute_fingerprint((1, None), (2, 3), (2, 3), (2, 3))


@pytest.mark.parametrize("edges_per_chunk", [50, 1_000_000])
def test_connected_components_of_long_chain_star_and_pairs(spark, edges_per_chunk):
    nodes = random.Random(1).sample(range(-(2**40), 2**40), 1000)
    chain = nodes[:500]
    star = nodes[500:900]
    pairs = list(zip(nodes[900::2], nodes[901::2]))
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], node) for node in star],
        *pairs,
        *pairs,
        (7, 7),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        labels = collect_rows(
            connected_components(
                create_df(spark, edges, "node bigint, neighbour bigint"),
                edges_per_chunk,
            )
        )
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, *pairs])
    )


@pytest.mark.parametrize(
    "limits",
    [
        {"MAX_JOINED_PERIODS": 1000},
        {"MAX_JOINED_PERIODS": 1},
        {"MAX_JOINED_PERIODS": 32, "COUNTS_PER_TILE": 200, "PERIODS_PER_TILE": 40},
        {"MAX_JOINED_PERIODS": 32, "COUNTS_PER_TILE": 15},
        {"MAX_JOINED_PERIODS": 32, "PERIODS_PER_TILE": 1},
    ],
    ids=[
        "joined",
        "one_tile",
        "many_tiles",
        "tiles_without_counts",
        "tiles_without_periods",
    ],
)
def test_top_items_per_request_matches_brute_force_for_each_strategy(
    spark, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(periods, name, limit)
    rng = random.Random(2)
    days = [date(2024, 1, 1) + timedelta(days=offset) for offset in range(30)]
    daily_counts = [
        (owner, item, day, 1 if owner == "flat" else rng.randint(1, 1 + 200 // item))
        for owner in ("steep", "flat")
        for item in range(1, 150)
        for day in rng.sample(days, rng.choice([1, 2, 10, 30]))
    ]
    daily_counts += [
        ("steep", 999, days[4], 300),
        ("quiet", 1, days[0], 2),
        ("quiet", 2, days[1], 2),
    ]
    requests = [
        (
            request_id,
            rng.choice(["steep", "flat", "unknown"]),
            *rng.choices([None, *days], k=2),
            rng.choice([1, 2, 7, 500]),
        )
        for request_id in range(300)
    ]
    requests += [
        (300, "quiet", None, None, 1),
        (301, "quiet", None, None, 5),
        (302, "quiet", days[1], None, 5),
    ]
    expected = Counter()
    for request_id, owner, first_date, last_date, n in requests:
        totals = Counter()
        for row_owner, item, day, event_count in daily_counts:
            totals[item] += event_count * (
                row_owner == owner and (first_date or day) <= day <= (last_date or day)
            )
        ranked = sorted(
            (+totals).items(), key=lambda item_total: (-item_total[1], item_total[0])
        )
        expected.update(
            (request_id, rank, *item_total)
            for rank, item_total in enumerate(ranked[:n], 1)
        )
    counts_df = create_df(
        spark, daily_counts, "owner string, item int, date date, events int"
    )
    result = periods.top_items_per_request(
        counts_df.select(
            "owner", "item", F.explode(F.array_repeat("date", "events")).alias("date")
        ),
        create_df(
            spark,
            requests,
            "request int, owner string, first_date date, last_date date, n int",
        ),
    )
    assert bag(result) == expected


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_running_totals_keep_one_row_per_key_and_skip_replayed_batches(
    spark, out, partition_by
):
    table = OutputTable(spark, out, partition_by)
    totals = RunningTotals(table, ["day", "key"], {"events": F.sum})
    day = date(2024, 1, 1)
    for batch in (0, 1, 1, 2, 2, 3):
        totals.merge(
            create_df(
                spark,
                [(day, None, 1), (None, batch % 2, 10)],
                "day date, key int, events bigint",
            ),
            batch,
        )
    stored = spark.read.parquet(out).select("day", "key", "events")
    assert bag(stored) == Counter([(day, None, 4), (None, 0, 20), (None, 1, 20)])


def test_running_totals_rewrite_only_files_with_changed_keys(spark, out):
    table = OutputTable(spark, out)
    totals = RunningTotals(table, ["key"], {"events": F.sum}, target_file_bytes=1)
    totals.merge(
        spark.range(400, numPartitions=4).selectExpr(
            "nullif(id, 0) AS key", "1L AS events"
        )
    )
    files_before = set(table.file_sizes())
    totals.merge(create_df(spark, [(None, 5), (1000, 7)], "key bigint, events bigint"))
    assert len(files_before & set(table.file_sizes())) == 3
    assert (bag(table.read().filter("events > 1")), table.read().count()) == (
        Counter([(None, 6), (1000, 7)]),
        401,
    )


def test_large_top_n_request_does_not_increase_join_fanout_for_small_requests(spark):
    events = spark.range(2000).selectExpr(
        "1L AS owner", "id AS item", "DATE '2024-01-01' AS date"
    )
    period = ["CAST(NULL AS date) AS first_date", "CAST(NULL AS date) AS last_date"]
    requests = spark.range(1000).selectExpr(
        "id AS request", "1L AS owner", *period, "if(id = 0, 2147483647, 3) AS n"
    )
    result = periods.top_items_per_request(events, materialize(requests))
    assert re.search(
        r"Join \[owner#\w+, first_day#\w+, last_day#\w+, cut#",
        get_executed_plan(result),
    )
    assert result.count() == 2000 + 999 * 3
