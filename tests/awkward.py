"""Small edge-case tables. All values, including the invalid ones, are synthetic test data."""

import json
import random
from datetime import date, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import utc

INT = pa.int32()
LONG = pa.int64()
TEXT = pa.string()
INSTANT = pa.timestamp("us", "UTC")
EVENT_FIELDS = {
    "company_id": INT,
    "location_id": INT,
    "user_id": INT,
    "created_at": INSTANT,
    "product_area": TEXT,
    "event_action": TEXT,
    "device_os": TEXT,
}
SCHEMAS = {
    "usage_events": EVENT_FIELDS,
    "usage_feed": {
        "record_id": LONG,
        "delivery_id": LONG,
        "received_at": INSTANT,
        **EVENT_FIELDS,
    },
    "deliveries": {
        "delivery_id": LONG,
        "collector": TEXT,
        "sent_at": INSTANT,
        "declared_rows": LONG,
    },
    "usage_export": {
        "line_no": LONG,
        "company_id": LONG,
        "location_id": TEXT,
        "user_id": INT,
        "created_at": TEXT,
        "product_area": TEXT,
        "event_action": TEXT,
        "platform": TEXT,
        "client_info": TEXT,
    },
    "companies": {
        "company_id": LONG,
        "signed_up_at": INSTANT,
        "time_zone": TEXT,
        "industry": TEXT,
        "converted": pa.bool_(),
    },
    "report_requests": {
        "request_id": LONG,
        "requested_at": INSTANT,
        "company_id": LONG,
        "first_date": pa.date32(),
        "last_date": pa.date32(),
        "top_n": INT,
    },
    "check_suites": {"task": TEXT, "target_table": TEXT, "suite_json": TEXT},
    "orders": {
        "o_custkey": LONG,
        "o_orderdate": pa.timestamp("us"),
        "o_orderpriority": TEXT,
    },
    "lineitem": {"l_suppkey": LONG, "l_returnflag": TEXT, "l_linestatus": TEXT},
}

EDGE_IDS = [None, 0, -1, 2**31 - 1, -(2**31)]
EDGE_TIMES = [
    None,
    *map(
        utc,
        [
            "0001-01-03 00:00:00",
            "1582-10-07 12:00:00",
            "1969-12-31 23:59:59.999999",
            "1970-01-01 00:00:00",
            "2024-01-01 00:00:00",
            "2024-01-07 23:59:59.999999",
            "2024-01-08 00:00:00",
            "2024-02-29 23:59:59.999999",
            "2024-03-01 00:00:00",
            "2024-03-10 02:30:00",
            "2024-03-31 23:59:59.999999",
            "2024-04-01 00:00:00",
            "2024-06-30 23:59:59.999999",
            "2024-07-01 00:00:00",
            "2030-01-01 00:00:00",
            "2030-01-01 00:00:00.000001",
            "9999-12-30 23:59:59.999999",
        ],
    ),
]
AREAS = [
    "Timesheets",
    "timesheets",
    "TIMESHEETS",
    " Timesheets ",
    "Timesheets\u00a0",
    "TİMESHEETS",
    "Manager's Log",
]
EDGE_TEXTS = [None, "", " ", "null", "\uff5e", "🕒", "é", "e\u0301", "\tios"]
DEVICES = ["iOS", "ios", " IOS", "Android", "Windows", "macOS "]
ACTIONS = ["saved", "page_viewed", 'tapped "save", twice', "trace\n" * 1200]
EXPORT_LOCATIONS = [
    *[
        "12",
        " 12 ",
        "+12",
        "-7",
        "-0",
        "0012",
        "0" * 30 + "5",
        "2147483647",
        "-2147483648",
        None,
        "",
        "  ",
    ],
    *[
        "12.0",
        "NULL",
        "2147483648",
        "9" * 30,
        "12\n",
        "\t12",
        "1 2",
        "١٢",
        "+",
        "1e3",
        "0x1F",
        "12\u00a0",
    ],
]
EXPORT_TIMES = [
    *[
        "2023-12-05 10:00:00",
        " 2023-12-31 23:59:59 ",
        "2024-02-29 00:00:00",
        "2023-03-12 02:30:00",
        None,
        "",
        " ",
    ],
    *["0001-01-02 00:00:00", "1582-10-10 00:00:00", "9999-12-30 23:59:59"],
    *[
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2023-12-05 24:00:00",
        "2023-12-05 10:00:60",
        "2023-12-05",
    ],
    *[
        "2023-12-05T10:00:00",
        "2023-12-5 10:00:00",
        "2023-12-05 10:00:00\n",
        "2023-12-05 10:00:00.5",
        "🕒",
        "\uff5e",
    ],
]
ZONES = [
    *[
        "America/Los_Angeles",
        "Pacific/Kiritimati",
        "Asia/Kathmandu",
        "Australia/Sydney",
        "Etc/GMT+12",
    ],
    *[
        None,
        "",
        "UTC",
        "PST",
        "+05:00",
        "america/chicago",
        " America/Chicago",
        "Not/Chosen",
        "SystemV/PST8",
    ],
]


def write_tables(data_dir, **tables):
    """Write each table as a directory of up to three Parquet files and return the data directory."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(max(1, min(3, len(rows)))):
            write_file(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::3],
            )
    return str(data_dir)


def write_file(path, table_name, rows):
    schema = pa.schema(SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def make_tables(seed=7):
    rng = random.Random(seed)
    choice = rng.choice

    def random_id(max_id):
        return (
            choice(EDGE_IDS)
            if rng.random() < 0.1
            else 1 + int(max_id * rng.random() ** 2)
        )

    def random_timestamp(start, days):
        return utc(start) + timedelta(days=days * rng.random())

    def make_event(created_at):
        created_at = choice(EDGE_TIMES) if rng.random() < 0.3 else created_at
        texts = [
            choice(values if rng.random() < 0.8 else EDGE_TEXTS)
            for values in (AREAS, ACTIONS, DEVICES)
        ]
        return (random_id(150), random_id(90), random_id(4000), created_at, *texts)

    events = [make_event(random_timestamp("2024-02-26", 14)) for _ in range(800)] + [
        (None,) * 7
    ] * 3
    events += [
        (3, 3, 3, utc("2024-03-02 10:00:00"), "Timesheets", "saved", "iOS")
    ] * 400 + rng.sample(events, 30)
    rng.shuffle(events)

    feed, deliveries = [], [(900, None, None, 0), (901, "intake", None, 5)]
    for delivery_id in range(-2, 60):
        received_at = random_timestamp("2024-07-06", 4)
        delays = [
            timedelta(hours=hours, microseconds=micros)
            for hours in (0, 24, 80)
            for micros in (-1, 0, 1)
        ]
        rows = [
            make_event(received_at - choice(delays))
            for _ in range(choice([1, 1, 2, 20]))
        ]
        rows += choice(
            [[], [], rows[:1], rng.sample(events, 3), [row[3:] for row in feed[:2]]]
        )
        feed += [
            (2**53 + 1 - len(feed) - i, delivery_id, received_at, *row)
            for i, row in enumerate(rows)
        ]
        if rng.random() < 0.9:
            deliveries.append(
                (
                    delivery_id,
                    choice(["intake", "Intake", "", None]),
                    None,
                    choice([len(rows)] * 4 + [0, None]),
                )
            )

    # Resend the largest delivery three times with one timestamp: reversed, unchanged, and with a duplicate row.
    largest = max(
        ([row for row in feed if row[1] == delivery_id] for delivery_id in range(60)),
        key=len,
    )
    for delivery_id, rows in (
        (70, largest[::-1]),
        (71, largest),
        (72, largest + largest[:1]),
    ):
        received_at = largest[0][2] + timedelta(hours=6)
        feed += [
            (2**53 + 1 - len(feed) - i, delivery_id, received_at, *row[3:])
            for i, row in enumerate(rows)
        ]

    export = [
        (
            3 * line,
            choice([1, 2, None, 2**31, -(2**31)]),
            choice(EXPORT_LOCATIONS),
            random_id(9),
            choice(EXPORT_TIMES),
        )
        + (choice(AREAS), choice(ACTIONS), choice(EDGE_TEXTS), "build")
        for line in range(600)
    ]
    signup_times = [
        *EDGE_TIMES,
        utc("2024-02-23 00:00:00"),
        *[random_timestamp("2024-02-20", 14) for _ in range(20)],
    ]
    companies = [
        (
            company_id,
            choice(signup_times),
            choice(ZONES),
            choice(["café", "retail", None]),
            choice([True, False, None]),
        )
        for company_id in [*range(-1, 130), 2**32 + 140]
    ]
    dates = [
        None,
        date.min,
        date.max,
        date(1970, 1, 1),
        date(2024, 2, 29),
        date(2024, 3, 1),
        date(2024, 3, 5),
    ]
    requests = [
        (
            request_id,
            utc("2024-07-01"),
            choice([1, 1, 2, 3, None, 0, 2**32 + 1, random_id(150)]),
            choice(dates),
            choice(dates),
        )
        + (choice([None, -1, 0, 1, 3, 2**31 - 1]),)
        for request_id in range(150)
    ]
    order_dates = [
        timestamp and timestamp.replace(tzinfo=None) for timestamp in EDGE_TIMES
    ]
    return {
        "usage_events": events,
        "usage_feed": feed,
        "deliveries": deliveries,
        "usage_export": export + rng.sample(export, 40) + export[:1] * 300,
        "companies": companies,
        "report_requests": requests + rng.sample(requests, 20),
        "check_suites": make_suites(),
        "orders": [
            (
                random_id(40),
                choice(order_dates),
                choice(["1-URGENT", "2-HIGH", "2-high", None]),
            )
            for _ in range(100)
        ],
        "lineitem": [
            (random_id(40), choice(["A", "a", None]), choice(["F", "", None]))
            for _ in range(200)
        ],
    }


def make_suites():
    def make_expectation(check_type, **kwargs):
        return {"expectation_type": f"expect_{check_type}", "kwargs": kwargs}

    def make_suite_json(*expectations):
        return json.dumps({"expectations": expectations, "unknown": [1]})

    between = "column_values_to_be_between"
    decreasing = "column_values_to_be_decreasing"
    compound = "compound_columns_to_be_unique"
    row_count = "table_row_count_to_equal"
    valid_suite = make_suite_json(
        make_expectation(between, column="user_id", min_value=0.5, max_value=1e30),
        make_expectation(
            between,
            column="user_id",
            min_value=-1,
            max_value=2**31 - 1,
            strict_min=True,
            strict_max=True,
        ),
        make_expectation(
            between, column="user_id", min_value="5", max_value=True, strict_min="true"
        ),
        make_expectation(
            between, column="company_id", min_value=0, max_value=10**25, strict_min=1
        ),
        make_expectation(between, column="record_id", max_value=2**53),
        make_expectation(decreasing, column="device_os", order_by="location_id"),
        make_expectation(decreasing, column="user_id", order_by="user_id"),
        make_expectation(compound, column_list=["device_os", "location_id"]),
        make_expectation(
            compound,
            column_list=["location_id", "device_os", "location_id"],
            column="label",
        ),
        make_expectation(compound, column_list=["user_id"]),
        make_expectation("column_values_to_be_unique", column="user_id"),
        make_expectation(
            "column_values_to_not_be_null", column="user_id", order_by="missing"
        ),
        make_expectation(row_count, value=1233.0),
        make_expectation(row_count, value=-5, column="missing"),
    )
    invalid_suite = make_suite_json(
        {},
        {"expectation_type": 5, "kwargs": {"column": "user_id"}},
        {"expectation_type": "expect_column_to_exist", "kwargs": ["column"]},
        make_expectation("column_to_exist", column=""),
        make_expectation("column_to_exist", column=7),
        make_expectation("column_to_exist", column="USER_ID"),
        make_expectation("column_to_exist", column="it's `a.b` \\ ${x} 🕒"),
        make_expectation("column_values_to_not_be_null", column="USER_ID"),
        make_expectation("column_values_to_be_of_type", column="user_id", type_=""),
        make_expectation("column_values_to_be_of_type", column="user_id", type_="int"),
        make_expectation(between, column="created_at"),
        make_expectation(between, column="device_os", min_value=0),
        make_expectation(decreasing, column="user_id"),
        make_expectation(decreasing, column="user_id", order_by=""),
        make_expectation(decreasing, column="user_id", order_by=["created_at"]),
        make_expectation(compound, column_list="user_id"),
        make_expectation(compound, column_list=["user_id", 5]),
        make_expectation(row_count, value="20"),
        make_expectation(row_count, value=20.5),
        make_expectation(row_count, value=True),
    )
    malformed = [
        None,
        "",
        "null",
        "[]",
        "{}",
        valid_suite[:-9],
        valid_suite + " x",
        valid_suite + "]",
        valid_suite + "," + valid_suite,
    ]
    malformed += [
        "{'expectations': []}",
        '{"expectations": {}}',
        '{"expectations": "[]"}',
    ]
    malformed += [make_suite_json({}, 1), make_suite_json(None)]
    return [
        ("events", "usage_events", valid_suite),
        ("feed", "usage_feed", f"\n {valid_suite}\n"),
        ("broken", "usage_events", invalid_suite),
        (
            "repeated_keys",
            "deliveries",
            '{"meta": {"n": 1, "n": 2}, "expectations": []}',
        ),
        ("no_checks", "deliveries", make_suite_json()),
        ("other_table", "companies", valid_suite),
        ("no_table", None, valid_suite),
        *[
            (f"unreadable_{i}", "usage_events", suite_json)
            for i, suite_json in enumerate(malformed)
        ],
    ]
