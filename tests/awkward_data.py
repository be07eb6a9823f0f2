"""Generate a small edge-case dataset that still satisfies each table's key constraints.

All data is synthetic, including the deliberately malformed CSV and log lines. The tables are skewed towards a
single hot user, session, product, batch, file, run or log. Timestamps include ties, exact boundary values and
pre-epoch values; some strings differ only in case, whitespace or Unicode normalization form.
"""

import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import (
    TABLE_SCHEMAS,
    CSV_HEADER,
    make_arrow_table,
    csv_line,
    make_event,
)

START = datetime(2025, 3, 3, tzinfo=UTC)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)

# The last two sort in opposite order by code point and by UTF-16 code unit.
PRODUCT_IDS = ["P1", "P2", "P3", "P4", "P5", "p1", "P1 ", "", "\uff5e", "\U0001f33f"]
USER_IDS = [
    "user_1",
    "user_1 ",
    "user-7",
    "user",
    "USER_7",
    "probe_user_7",
    " ",
    "user\U0001f33f",
    "u" * 50,
]
PRODUCT_NAMES = [
    "Lamp",
    "Rake",
    'Pot 12", boxed',
    " Lamp ",
    "back\\slash\\",
    '"',
    "#1",
    "",
    "\U0001f33f" * 200,
    None,
]
CATEGORIES = [
    "Home",
    "Cycling",
    "cycling",
    "Caf\u00e9",
    "Cafe\u0301",
    "Bags, Cases",
    "",
    None,
]
PRICES = [
    Decimal(text) for text in ("20.00", "20.00", "0.00", "0.01", "7.35", "99999999.99")
] + [None]
INVALID_OVERRIDES = [
    {"user_id": ""},
    {"event_type": "View"},
    {"event_type": "view "},
    {"event_type": "click"},
    {"price": Decimal("-0.01")},
    {"device_type": "tv"},
    {"device_type": ""},
    {"user_id": "u" * 51},
    {"product_name": "n" * 200 + " "},
    {"session_id": "s" * 6000, "product_category": "c" * 101},
]
NULL_OVERRIDES = [
    {"user_id": None},
    {"event_type": None},
    {"product_id": None},
    {"event_timestamp": None},
]


def write(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "user_events": _generate_stored_events(rng),
        "incoming_events": _generate_feed(rng),
        "landing_files": _generate_files(rng),
        "direct_inserts": _generate_statements(rng),
        "product_catalog": _generate_catalog(rng),
        "batch_timings": _generate_timings(rng),
        "job_log": _generate_logs(rng),
    }
    tables["keyed_events"] = _generate_keyed_events(rng, tables["incoming_events"])
    tables["loaded_events"] = _generate_loaded_events(rng, tables["landing_files"])
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _skewed_choice(
    rng: random.Random, hot_value: object, other_value: object
) -> object:
    return hot_value if rng.random() < 0.4 else other_value


def _random_timestamp(rng: random.Random) -> datetime:
    day = rng.choice(
        [0, 1, 2, 3, 4, 5, 6, 6, 7, 11, 12, 20, 21, 27, 28, 34, 35, 36, 41]
    )
    offset = (
        rng.choice([0, 0, 0, 1, 30, 59, 60, 61]) * timedelta(seconds=1)
        + rng.choice([0, 0, 0, 1]) * TICK
    )
    return (
        START
        + day * DAY
        + rng.choice([0, 1, 2, 4, 11, 35, 47]) * timedelta(minutes=30)
        + offset
    )


def _random_age(rng: random.Random) -> timedelta:
    return rng.choice(
        [0 * TICK] * 4
        + [timedelta(minutes=30), DAY / 2, DAY, DAY + TICK, 9 * DAY, -TICK, -400 * DAY]
    )


def _random_event(
    rng: random.Random, timestamp: datetime, fault_overrides: list[dict]
) -> dict:
    fields = {
        "user_id": _skewed_choice(
            rng, "user_guest", rng.choice(USER_IDS + [f"user_{rng.randrange(60)}"] * 9)
        ),
        "event_type": rng.choice(["view", "view", "purchase"]),
        "product_id": _skewed_choice(rng, "P1", rng.choice(PRODUCT_IDS)),
        "product_name": rng.choice(PRODUCT_NAMES),
        "product_category": rng.choice(CATEGORIES),
        "price": rng.choice(PRICES),
        "event_timestamp": timestamp,
        "session_id": _skewed_choice(
            rng, "endless", rng.choice([None, ""] + [f"s{rng.randrange(40)}"] * 8)
        ),
        "device_type": rng.choice(["mobile", "desktop", "tablet", None]),
    }
    while rng.random() < 0.12:
        fields |= rng.choice(fault_overrides)
    return fields


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _generate_stored_events(rng: random.Random) -> list[dict]:
    timestamps = [_random_timestamp(rng) for _ in range(1200)] + [
        datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC)
    ]
    timestamps += [START + timedelta(seconds=rng.randrange(150)) for _ in range(300)]
    fault_overrides = INVALID_OVERRIDES + [
        {"product_name": text}
        for text in ("two\nlines", "two\r\nlines\r", "\n", "a\n\nb")
    ]
    rows = [
        _random_event(rng, ts, fault_overrides)
        | {"inserted_at": _skewed_choice(rng, None, ts + _random_age(rng))}
        for ts in timestamps
    ]
    rows.append(
        rows[0]
        | {"event_type": "purchase", "product_category": "Unpriced", "price": None}
    )
    rows = _with_duplicates(rng, rows) + [rows[1]] * 600
    ids = rng.sample([*range(-50, len(rows) - 51), 2**60], len(rows))
    return [row | {"event_id": event_id} for row, event_id in zip(rows, ids)]


def _generate_feed(rng: random.Random) -> list[dict]:
    arrival_times = [_random_timestamp(rng) for _ in range(150)]
    rows = []
    for row_no in range(1500):
        batch = _skewed_choice(rng, 0, rng.randrange(len(arrival_times)))
        key = _skewed_choice(
            rng,
            "again",
            rng.choice(
                [None, "", " ", "K1", "k" * 37] + [f"k{rng.randrange(400)}"] * 12
            ),
        )
        fields = _random_event(
            rng,
            arrival_times[batch] - _random_age(rng),
            INVALID_OVERRIDES + NULL_OVERRIDES,
        )
        rows.append(
            fields
            | {
                "batch_id": 7 * batch,
                "row_no": row_no,
                "arrived_at": arrival_times[batch],
                "event_key": key,
            }
        )
    return _with_duplicates(rng, rows)


def _generate_keyed_events(
    rng: random.Random, incoming_events: list[dict]
) -> list[dict]:
    required_columns = (
        "event_key",
        "user_id",
        "event_type",
        "product_id",
        "event_timestamp",
    )
    events_by_key = {
        row["event_key"]: row
        for row in incoming_events[::4]
        if all(row[name] is not None for name in required_columns)
    }
    events_by_key.pop("again")
    return [
        row
        | {
            "event_id": i**5,
            "inserted_at": rng.choice(
                [None, row["arrived_at"], _random_timestamp(rng)]
            ),
        }
        for i, row in enumerate(events_by_key.values(), -3)
    ]


def _generate_files(rng: random.Random) -> list[dict]:
    prices = (
        "1.005",
        "-0.004",
        "-0.005",
        "7",
        ".5",
        "$5",
        "5 net",
        "99999999.995",
        "1e99999999",
    )
    timestamps = ("2025-02-31 10:15:00", "2025-03-18 27:61:00", "pending")
    fault_overrides = (
        INVALID_OVERRIDES
        + NULL_OVERRIDES
        + [{"price": text} for text in prices]
        + [{"event_timestamp": text} for text in timestamps]
    )

    def generate_csv(arrived_at: datetime, num_records: int) -> str:
        lines = [
            rng.choice(
                [CSV_HEADER] * 4
                + [
                    "\ufeff" + CSV_HEADER,
                    " " + CSV_HEADER,
                    "  \n" + CSV_HEADER,
                    CSV_HEADER + ",",
                    "",
                    "\t",
                ]
            )
        ]
        for _ in range(num_records):
            line = csv_line(
                _random_event(rng, arrived_at - _random_age(rng), fault_overrides)
            )
            malformed_lines = [
                line + ",spare",
                line.rpartition(",")[0],
                "",
                "  ",
                "\t",
                " \x01",
                CSV_HEADER,
                "a;b",
            ]
            lines.append(rng.choice([line] * 20 + malformed_lines))
        line_ending = rng.choice(["\n", "\r\n", "\r"])
        return line_ending.join(lines) + rng.choice([line_ending, ""])

    names = [f"events_20250303_000000_{i}.csv" for i in range(14)]
    names += [
        "_hidden.csv",
        ".dot.csv",
        "a b+c%41~\u00e9.csv",
        "x:y[1]*.csv",
        "../up.csv",
        "k=v.csv",
    ]
    names += [
        "events_20250303_000000_1.csv.tmp",
        "UPPER.CSV",
        "notes.txt",
        "\u65e5" * 80 + ".csv",
        "\u672c" * 80,
    ]
    files = []
    for i, name in enumerate(names):
        arrived_at = _random_timestamp(rng)
        text = generate_csv(arrived_at, 400 if i == 0 else 25)
        landed_at = arrived_at - rng.choice(
            [TICK, timedelta(hours=1), 2 * DAY, -timedelta(hours=3)]
        )
        files.append(
            {
                "file_name": name,
                "landed_at": landed_at,
                "arrived_at": arrived_at,
                "content": text,
            }
        )
    extra_files = {
        "empty.csv": "",
        "empty2.csv": "",
        "header.csv": CSV_HEADER,
        "header2.csv": CSV_HEADER,
        "blank.csv": " \n\n",
    }
    extra_files |= dict.fromkeys(["copy.csv", "copy.csv.tmp"], files[1]["content"])
    return files + [
        files[1] | {"file_name": name, "content": text}
        for name, text in extra_files.items()
    ]


def _generate_loaded_events(rng: random.Random, files: list[dict]) -> list[dict]:
    """Append a source file to ``files`` and return its loaded events.

    Some events are dropped, duplicated, modified or attributed to the wrong file to simulate load errors.
    """
    events = _with_duplicates(
        rng, [_random_event(rng, START, INVALID_OVERRIDES) for _ in range(150)]
    )
    events += [make_event(event_timestamp=START, product_name=None)] * 200
    content = "\n".join([CSV_HEADER, *map(csv_line, events)])
    files.append(
        {
            "file_name": "loaded.csv",
            "landed_at": START,
            "arrived_at": START,
            "content": content,
        }
    )
    fault_overrides = (
        [{}] * 12
        + [{"file_name": name} for name in (None, "gone.csv", "empty.csv", "notes.txt")]
        + INVALID_OVERRIDES[:3]
    )
    return [
        rng.choice(events)
        | {"event_id": event_id, "file_name": "loaded.csv"}
        | rng.choice(fault_overrides)
        for event_id in range(-5, 700)
    ]


def _generate_statements(rng: random.Random) -> list[dict]:
    return [
        _random_event(rng, START, INVALID_OVERRIDES + NULL_OVERRIDES)
        | {
            "statement_id": _skewed_choice(rng, 0, rng.randrange(80)),
            "row_no": row_no,
            "issued_at": _random_timestamp(rng),
            "sets_inserted_at": rng.random() < 0.5,
            "inserted_at": rng.choice([None, _random_timestamp(rng)]),
        }
        for row_no in range(400)
    ]


def _generate_catalog(rng: random.Random) -> list[dict]:
    return [
        {
            "product_category": category,
            "slot": slot,
            "product_name": rng.choice(PRODUCT_NAMES[:-1]),
            "price": Decimal(slot),
        }
        for category in CATEGORIES[:-1]
        for slot in rng.sample(range(20), rng.randint(1, 9))
    ]


def _generate_timings(rng: random.Random) -> list[dict]:
    rows = [
        {
            "run_id": _skewed_choice(rng, 0, rng.randrange(120)),
            "batch_no": batch_no,
            "started_at": _random_timestamp(rng),
            "record_count": rng.choice([1, 10, 201, 5000]),
            "processing_time_ms": rng.choice(
                [0, 64, 320, 10_000, 10_001, 200_000, rng.randrange(5_000_000)]
            ),
        }
        for batch_no in range(500)
    ]
    return _with_duplicates(rng, rows)


def _generate_logs(rng: random.Random) -> list[dict]:
    success = "{t} | INFO     | BatchMetrics | Batch {b} | Records: 7 | Processing Time: 31ms | Throughput: 2.50"
    progress = "Stream Progress | Batch: {b} | Input Rows: 9 | Processed Rows/Sec: 1.00"
    failure = "{t} | ERROR    | ingest | Write of batch {b} failed: "
    templates = [success + " records/sec"] * 4 + [
        success,
        success + " records/sec\n",
        " " + success + " records/sec",
    ]
    templates += [
        success.replace("INFO ", "DEBUG") + " records/sec",
        "",
        "    at writer.step(writer:3)",
    ]
    templates += [
        "{t} | INFO     | StreamProgress | " + progress,
        "Stream Progress | Batch: x " + progress,
    ] * 2
    templates += [
        failure,
        failure + "connection lost",
        failure + "a | b failed: c\nd",
        "x" + failure,
    ]
    timestamps = [f"{_random_timestamp(rng):%Y-%m-%d %H:%M:%S}" for _ in range(20)] + [
        "2025-02-30 00:00:00",
        "2025-03-09 02:30:00",
    ]
    batch_ids = ["0"] * 8 + ["00", "1", "2", "9" * 18, "9" * 19]
    rows = [
        {
            "log_id": log_id,
            "line_no": line_no,
            "line_text": rng.choice(templates).format(
                t=rng.choice(timestamps), b=rng.choice(batch_ids)
            ),
        }
        for log_id, num_lines in enumerate([900, 200, 60, 1])
        for line_no in range(1, num_lines + 1)
        if rng.random() < 0.95
    ]
    return _with_duplicates(rng, rows)
