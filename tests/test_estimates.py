"""Validate approximate aggregates against exact results and ML models against held-out labels."""

import math
import string
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tallyline.operators.sketches import estimate_frequent_items
from tallyline.plans.audits import profiles, volumes
from tallyline.plans.insights import adoption, conversion, locations, segments
from tallyline.portable_sql import read_job_sql
from tallyline.sources.tables import read_table
from tests.awkward import write_tables
from tests.support import bag, create_df, records, collect_rows, run_sql, settings, utc

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def folded(text):
    return text and text.strip(" ").translate(ASCII_LOWER)


def area_under_curve(predictions):
    labelled = predictions.dropna(subset="converted").astype({"converted": bool})
    ranks = labelled.score.rank()
    positives = labelled.converted.sum()
    return (
        (ranks[labelled.converted].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(ranks) - positives)
    )


def test_approx_top_locations_within_error_bound(spark, data_dir):
    exact_counts = Counter(
        event["location_id"] for event in records(data_dir, "usage_events")
    )
    del exact_counts[None]
    max_error = math.ceil(exact_counts.total() / 10_000)
    top_rows = sorted(collect_rows(locations.approx_top_locations(spark, data_dir)))
    assert [rank for rank, _, _ in top_rows] == list(
        range(1, min(20, len(exact_counts)) + 1)
    )
    assert top_rows == sorted(top_rows, key=lambda row: (-row[2], row[1]))
    omitted = [
        exact_counts[location]
        for location in exact_counts.keys() - {location for _, location, _ in top_rows}
    ]
    for _, location, estimate in top_rows:
        assert abs(estimate - exact_counts[location]) <= max_error
        assert max(omitted) <= exact_counts[location] + 2 * max_error


@pytest.mark.parametrize(
    "key", ["floor(pow(50000, rand(1)))", "id % 30000"], ids=["skewed", "flat"]
)
def test_frequent_items_within_error_bound_when_sketch_evicts_most_keys(spark, key):
    df = spark.range(120_000, numPartitions=4).select(F.expr(key).alias("key"))
    exact_counts = Counter(key for (key,) in collect_rows(df))
    estimates = Counter(
        dict(collect_rows(estimate_frequent_items(df, "key", 20, 0.01, "rows")))
    )
    assert len(estimates) >= 20 and estimates.keys() <= exact_counts.keys()
    assert all(
        abs(count - estimates[key]) <= 1200 for key, count in exact_counts.items()
    )


def test_approx_distinct_key_counts_within_tolerance(spark, data_dir):
    events = records(data_dir, "usage_events")
    actual = collect_rows(profiles.approx_unique_check(spark, data_dir))
    assert [row[0] for row in actual] == [
        "company_id",
        "location_id",
        "user_id",
        "user_id,created_at",
        "all_columns",
    ]
    for key_name, row_count, distinct_count, duplicate_count in actual:
        keys = [
            tuple(event[column] for column in profiles.CANDIDATE_KEYS[key_name])
            for event in events
        ]
        keys = [key for key in keys if set(key) != {None}]
        assert (row_count, duplicate_count) == (len(keys), len(keys) - distinct_count)
        assert duplicate_count >= 0
        assert distinct_count == pytest.approx(len(set(keys)), rel=0.05, abs=2)


def test_approx_monthly_active_users_within_tolerance(spark, data_dir):
    users = defaultdict(list)
    for event in records(data_dir, "usage_events"):
        for period in (
            (event["created_at"].isoformat()[:7], "all") if event["created_at"] else ()
        ):
            users[folded(event["product_area"]), period].append(event["user_id"])
    with settings(spark, {"spark.sql.session.timeZone": "Pacific/Honolulu"}):
        actual = collect_rows(adoption.approx_monthly_active_users(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(
        (*key, len(ids)) for key, ids in users.items()
    )
    for area, period, _, estimate in actual:
        assert estimate == pytest.approx(
            len(set(users[area, period]) - {None}), rel=0.05, abs=2
        )


def test_approx_quantiles_within_rank_tolerance(spark, data_dir):
    events = [
        event
        for event in records(data_dir, "usage_events")
        if event["location_id"] is not None
    ]
    counts = sorted(
        Counter(
            (e["location_id"], e["created_at"].date())
            for e in events
            if e["created_at"]
        ).values()
    )
    actual = collect_rows(volumes.approx_location_count_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == ([5, 25, 50, 75, 95, 99] if counts else [])
    for percentile, value, location_days in actual:
        tolerance = len(counts) / 1000 + 1
        assert (location_days, value in counts) == (len(counts), True)
        target_rank = len(counts) * percentile / 100
        assert (
            bisect_left(counts, value) + 1 - tolerance
            <= target_rank
            <= bisect_right(counts, value) + tolerance
        )


def test_predicts_probability_for_every_company_with_first_week_events(spark, data_dir):
    scored_df = conversion.predict_conversion(spark, data_dir)
    from_clause = f"({read_job_sql(adoption.timesheets_active_after_signup)}) JOIN companies USING (company_id)"
    expected_sql = f"SELECT company_id, first_week_events, converted FROM {from_clause} WHERE first_week_events > 0"
    assert bag(scored_df.where("score BETWEEN 0 AND 1").drop("score")) == bag(
        run_sql(data_dir, expected_sql)
    )


@pytest.mark.parametrize("tables", ["small_dir", "large_dir"])
def test_conversion_scores_predict_held_out_labels(spark, request, tables):
    assert (
        area_under_curve(
            conversion.predict_conversion(
                spark, request.getfixturevalue(tables)
            ).toPandas()
        )
        > 0.7
    )


def test_conversion_model_learns_from_rarest_industry(spark, tmp_path):
    start = utc("2024-01-01")
    industries = [f"trade {i % 12}" for i in range(1200)] + ["rare trade"] * 80
    companies = [
        (company, start, None, name, name == "rare trade")
        for company, name in enumerate(industries)
    ]
    events = [
        (company, 1, 1, start, "Schedule", None, None)
        for company in range(len(companies))
    ]
    scored_df = conversion.predict_conversion(
        spark, write_tables(tmp_path, usage_events=events, companies=companies)
    )
    assert area_under_curve(scored_df.toPandas()) > 0.95


def test_out_of_fold_scores_have_no_label_leakage(spark, small_dir):
    events = read_table(spark, small_dir, "usage_events")
    companies = read_table(spark, small_dir, "companies")
    examples = conversion.build_trial_features(events, companies)
    company_id = examples.where("converted").first().company_id
    flipped = examples.withColumn(
        "converted", F.col("converted") & (F.col("company_id") != company_id)
    )
    scores_before, scores_after = (
        dict(
            collect_rows(
                conversion.out_of_fold_scores(df).select("company_id", "score")
            )
        )
        for df in (examples, flipped)
    )
    assert scores_before != pytest.approx(scores_after, abs=1e-6)
    assert scores_before[company_id] == pytest.approx(
        scores_after[company_id], abs=1e-6
    )


@pytest.mark.parametrize(
    "labels", [[None] * 4, [True] * 4, [True, False, None], [True, False] * 10]
)
def test_scoring_handles_degenerate_training_data(spark, labels):
    rows = [(company, label, [1.0]) for company, label in enumerate(labels)]
    examples = create_df(
        spark, rows, "company_id bigint, converted boolean, features array<double>"
    )
    examples = examples.withColumn("features", array_to_vector(F.col("features")))
    assert conversion.out_of_fold_scores(examples).where(
        "score > 0 AND score < 1"
    ).count() == len(labels)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_clusters_locations_with_similar_device_shares(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = pd.DataFrame(records(data_dir, "usage_events"), dtype=object).dropna(
        subset=["location_id", "device_os"]
    )
    devices = events.device_os.map(folded)
    counts = pd.crosstab(
        events.location_id, devices.where(devices.isin(segments.MAIN_DEVICES), "other")
    )
    actual = (
        segments.cluster_locations_by_device(spark, data_dir)
        .toPandas()
        .set_index("location_id")
        .sort_index()
    )
    shares = actual[list(segments.SHARE_COLUMNS)]
    assert actual.total_events.to_dict() == counts.sum(axis=1).to_dict()
    assert np.allclose(
        shares,
        counts[[*segments.MAIN_DEVICES, "other"]].div(counts.sum(axis=1), axis=0),
    )

    centroids = shares.groupby(actual.segment).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == actual.segment).mean() >= 0.95
    if len(actual) >= 100:
        assert (
            distances[np.arange(len(actual)), actual.segment].sum()
            <= ((shares - shares.mean()) ** 2).sum().sum() / 2
        )


@pytest.mark.parametrize("location_count", [0, 1, 6])
def test_locations_with_identical_device_mix_share_one_segment(
    spark, tmp_path, location_count
):
    events = [
        (1, location, 1, None, None, None, "iOS") for location in range(location_count)
    ]
    data_dir = write_tables(tmp_path, usage_events=events)
    segment_counts = bag(
        segments.cluster_locations_by_device(spark, data_dir).select("segment")
    )
    assert segment_counts == +Counter({(0,): location_count})


@pytest.mark.parametrize("mixes", [2, 3])
def test_one_segment_per_device_mix_when_fewer_mixes_than_clusters(
    spark, tmp_path, mixes
):
    events = [
        (1, location, 1, None, None, None, segments.MAIN_DEVICES[location % mixes])
        for location in range(12)
    ]
    actual = segments.cluster_locations_by_device(
        spark, write_tables(tmp_path, usage_events=events)
    )
    assert list(bag(actual.select("segment")).values()) == [12 // mixes] * mixes
    assert len(bag(actual.drop("location_id"))) == mixes
