"""Edge-case tests for individual jobs, using small inputs and hand-calculated expected results."""

from collections import Counter
from datetime import date

import pytest

from tallyline.catalog import JOBS
from tests.awkward import SCHEMAS, write_tables
from tests.support import collect_rows, utc

JANUARY, FEBRUARY, APRIL, JULY = (date(2024, month, 1) for month in (1, 2, 4, 7))
NOON = "2024-07-01 12:00"


def event(
    time=None,
    company=1,
    location=1,
    user=1,
    area="Timesheets",
    action=None,
    device=None,
):
    return company, location, user, time and utc(time), area, action, device


def make_feed_row(record_id, delivery_id, received_at=NOON, **fields):
    return record_id, delivery_id, utc(received_at), *event(**fields)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, tables, expected, **parameters):
        data_dir = write_tables(
            tmp_path, **{name: tables.get(name, []) for name in SCHEMAS}
        )
        assert Counter(
            collect_rows(JOBS[job_name](spark, data_dir, **parameters))
        ) == Counter(expected)

    return assert_job_output


def test_first_week_uses_company_time_zone(check):
    zones = {1: "America/Chicago", 2: "Asia/Tokyo", 3: "Mars/Olympus"}
    times = {
        1: "2024-01-08 05:59",
        2: "2024-01-07 15:00",
        3: "2024-01-07 23:59",
        4: "2024-01-08 00:00",
    }
    tables = {
        "companies": [
            (company, None, zone, None, None) for company, zone in zones.items()
        ],
        "usage_events": [event(time, company) for company, time in times.items()],
    }
    expected = [(1, zones[1], False, True), (2, zones[2], True, False)]
    expected += [(3, "UTC", True, True), (4, "UTC", False, False)]
    check("first_week_local_time", tables, expected)


def test_monthly_top_locations_report_previous_rank_outside_top_n(check):
    visits = {
        "2024-01-31 23:59": [7, 7, 8, 9],
        "2024-02-01 00:00": [9, 9, 7],
        "2024-04-01 00:00": [9, None, None],
    }
    events = [
        event(time, location=location)
        for time, locations in visits.items()
        for location in locations
    ]
    expected = [
        (JANUARY, 1, 7, 2, 0, None),
        (FEBRUARY, 1, 9, 2, 1, 3),
        (APRIL, 1, 9, 1, 0, None),
    ]
    check("monthly_top_locations", {"usage_events": events}, expected, n=1)


def test_adoption_retention_requires_consecutive_months(check):
    usages = [
        ("2024-01-07", 1),
        ("2024-01-08", 2),
        ("2024-02-01", 1),
        ("2024-02-02", 2),
        ("2024-04-01", 1),
    ]
    events = [event(*usage) for usage in [*usages, ("2024-04-01", None)]]
    expected = [
        (JANUARY, 2, 1, 0, 0.5),
        (FEBRUARY, 2, 2, 1, 1.0),
        (APRIL, 1, 1, 0, 1.0),
    ]
    check("monthly_first_week_adoption", {"usage_events": events}, expected)


def test_volume_bounds_count_days_without_events_as_zero(spark, tmp_path):
    feed = [
        make_feed_row(i, 1, time="2024-07-01" if i < 16 else "2024-07-08")
        for i in range(33)
    ]
    data_dir = write_tables(
        tmp_path, usage_events=[event("2024-01-01")] * 26, usage_feed=feed
    )
    results_by_day = {
        row[0]: row[1:]
        for row in JOBS["learn_volume_bounds"](spark, data_dir).collect()
    }
    # One Monday has 26 events and 25 have none: the mean is 1 and the variance 26.
    bounds = 1, 1 - 3 * 26**0.5, 1 + 3 * 26**0.5
    assert results_by_day[JULY] == pytest.approx((16, *bounds, True))
    assert results_by_day[date(2024, 7, 8)] == pytest.approx((17, *bounds, False))
    assert (results_by_day[date(2024, 7, 2)], len(results_by_day)) == (
        (0, 0, 0, 0, True),
        42,
    )


def test_partition_key_comparison_uses_lower_median(check):
    events = [event(NOON, company) for company in (1, 2, 2, 3, 3, 3)] + [
        event("2024-07-02", None, device="iOS")
    ] * 4
    one_partition_stats = (1, 10, 10, 10, 1.0)
    two_partition_stats = (2, 4, 4, 6, 0.6)
    expected = [
        ("company_id", 4, 1, 2, 4, 0.4),
        *[
            (scheme, *one_partition_stats)
            for scheme in ("month", "location_id", "product_area")
        ],
        *[
            (scheme, *two_partition_stats)
            for scheme in ("date", "device_os", "date_device")
        ],
    ]
    check("compare_partition_keys", {"usage_events": events}, expected)


def test_deduplication_keeps_earliest_arrival(check):
    feed = [
        make_feed_row(1, 10, "2024-07-02"),
        make_feed_row(3, 20),
        make_feed_row(2, 30),
        make_feed_row(4, 30, device=""),
    ]
    check("deduplicate_events", {"usage_feed": feed}, [(*feed[2], 3), (*feed[3], 1)])


def test_arrivals_are_late_only_when_delay_exceeds_24_hours(check):
    times = ["2024-06-30 12:00", "2024-06-30 11:59:59.5", None]
    feed = [
        *[make_feed_row(i, i % 2, time=time) for i, time in enumerate(times)],
        make_feed_row(9, 9, time=f"{NOON}:00.5"),
    ]
    tables = {
        "usage_feed": feed,
        "deliveries": [(delivery, "east", None, None) for delivery in (0, 1)],
    }
    check(
        "feed_arrival_metrics",
        tables,
        [(JULY, "east", 2, 3, 1, 0, 1, 86_400), (JULY, None, 1, 1, 0, 1, 0, -1)],
    )


def test_frequent_action_requires_at_least_ten_rows(check):
    events = (
        [event(area=None)] * 10
        + [event(area="")] * 9
        + [event()] * 6
        + [event(area="timesheets")] * 6
    )
    check("frequent_action_counts", {"usage_events": events}, [(None, None, None, 10)])


def test_value_drift_is_measured_by_distribution_overlap(check):
    tables = {
        "usage_events": [
            event(device=device) for device in ("iOS", "iOS", "iOS", None)
        ],
        "usage_feed": [
            make_feed_row(i, 1, device=device)
            for i, device in enumerate(["iOS", None, None, "ios", "ios"])
        ],
    }
    check(
        "feed_value_drift",
        tables,
        [(JULY, "device_os", 5, 1, 2, 0.2 + 0.25)],
        columns=["device_os"],
    )


def test_resent_delivery_requires_matching_events_and_counts(check):
    sent = {5: (NOON, "aab"), 2: ("2024-07-02", "baa"), 3: ("2024-07-02", "abb")}
    feed = [
        make_feed_row(0, delivery, time, action=name)
        for delivery, (time, names) in sent.items()
        for name in names
    ]
    check(
        "resent_deliveries",
        {"usage_feed": feed},
        [(2, utc("2024-07-02"), 3, 5, utc(NOON))],
    )


def test_reports_collector_gaps_of_at_least_six_hours(check):
    times = [
        "2024-07-01 00:10",
        "2024-07-01 00:50",
        "2024-07-01 06:49",
        "2024-07-01 12:49",
    ]
    feed = [
        *[make_feed_row(i, 1, time) for i, time in enumerate(times)],
        make_feed_row(9, 2, "2024-07-01 09:00"),
    ]
    tables = {
        "usage_feed": feed,
        "deliveries": [(1, "east", None, None), (2, "west", None, None)],
    }
    check(
        "collector_silences", tables, [("east", utc(times[2]), utc(times[3]), 21_600)]
    )


def test_foreign_key_check_ignores_null_keys(check):
    tables = {
        "companies": [(1, None, None, None, None)],
        "usage_events": [event(company=company) for company in (1, 2, 2, 3, None)],
        "usage_feed": [make_feed_row(1, 7)],
    }
    expected = [
        ("usage_events", "company_id", "companies", 4, 3, 2, False),
        ("usage_feed", "company_id", "companies", 1, 0, 0, True),
        ("usage_feed", "delivery_id", "deliveries", 1, 1, 1, False),
        *[
            (table, "company_id", "companies", 0, 0, 0, True)
            for table in ("usage_export", "report_requests")
        ],
    ]
    check("check_foreign_keys", tables, expected)


def test_cleaning_can_move_location_into_top_n(check):
    events = [event(NOON, location=1)] * 5 + [
        event(NOON, location=2, user=user) for user in (1, 2, 0)
    ]
    check(
        "top_locations_after_cleaning",
        {"usage_events": events},
        [(1, 5, 1, 1, None), (2, 3, 2, None, 1)],
        n=1,
    )


def test_inactivity_equal_to_gap_does_not_end_session(check):
    times = ["2024-01-01 23:45", "2024-01-02 00:15", "2024-01-02 00:45:00.000001"]
    events = [
        *map(event, times),
        event(times[1], area="Schedule"),
        event(),
        event(NOON, user=0),
    ]
    first, second, third = map(utc, times)
    check(
        "user_sessions",
        {"usage_events": events},
        [(1, 1, first, second, 3, 2), (1, 2, third, third, 1, 1)],
    )


def test_retention_counts_weeks_from_signup_and_keeps_inactive_companies_in_cohort(
    check,
):
    usages = [
        ("2024-01-10 11:59", 1),
        ("2024-01-24 12:00", 1),
        ("2024-01-03 11:59", 2),
        ("2024-01-10 12:00", 2),
    ]
    tables = {
        "companies": [
            (company, utc("2024-01-03 12:00"), None, None, None)
            for company in (1, 2, 3)
        ],
        "usage_events": [event(*usage) for usage in usages],
    }
    expected = [
        (JANUARY, True, 0, 1, 1, 1.0),
        (JANUARY, True, 3, 1, 1, 1.0),
        (JANUARY, False, 1, 2, 1, 0.5),
    ]
    check("signup_cohort_retention", tables, expected)
