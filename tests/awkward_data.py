"""A small synthetic dataset of mostly edge cases: ties, nulls, duplicates, a hot key and boundary timestamps.

All ids and the deliberately malformed payloads are invented for the tests.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INTEGER = pa.int64()
TIME = pa.timestamp("us", "UTC")
MESSAGE_COLUMNS = {"seq": INTEGER, "arrived_at": TIME, "payload": TEXT}
COLUMNS = {
    "stored_events": {
        **dict.fromkeys(
            [
                "event_type",
                "user_id",
                "country",
                "platform",
                "user_a",
                "user_b",
                "winner",
            ],
            TEXT,
        ),
        **{"game_tier": INTEGER, "duration": INTEGER, "purchase_value": pa.float64()},
        **{"product_id": TEXT, "event_time": TIME},
    },
    "raw_messages": MESSAGE_COLUMNS,
    "clean_messages": MESSAGE_COLUMNS,
    "known_users": {"user_id": TEXT, "country": TEXT},
    "account_names": {"user_id": TEXT, "account_name": TEXT},
    "erasure_requests": {"user_id": TEXT, "requested_at": TIME},
    "cleaning_rules": {
        "rule_no": INTEGER,
        "rule_type": TEXT,
        "field_name": TEXT,
        "event_types": pa.list_(TEXT),
    },
    "rule_mappings": {"rule_no": INTEGER, "old_text": TEXT, "new_text": TEXT},
}

USERS = [
    "",
    " ",
    "7",
    "n",
    "Ann",
    "ann",
    "é",
    "é",
    "￮",
    "😀",
    'q"\\',
    "x" * 51,
    *map("p{}".format, range(28)),
]
EDGE_CASE_EVENT_TYPES = [
    "",
    "Init",
    "match ",
    "purchase",
    "other",
    "a/b=c%20",
    "é" * 200,
    "__HIVE_DEFAULT_PARTITION__",
]
COUNTRIES = [
    "PT",
    "US",
    "pt",
    " PT",
    "NO",
    "",
    "Unknown",
    "Türkiye",
    'a,"b"',
    "620",
    "[x]",
]
PLATFORMS = ["ios", "iOS", "android", "", "straße", "手机", "n/a", "android-box"]
PRODUCTS = ["gems", "Gems", "chips", "", "1001", "verão", "skin", "pass"]
AMOUNTS = [0.99, 0.1, 0.2, 1.005, 2.675, 0.0, -0.0, -0.99, 5.0, 1234567.891]
LEVELS = [-3, -1, 0, 1, 2, 3, 4, 7, 8, 9, 63, 64, 2**40, -(2**63), 2**63 - 1]
DURATIONS = [-1, 0, 1, 29, 30, 60, 300, 301, 1800, 3600, 7200, 86400, 86401]
WIRE_KEYS = {
    name: name if name == "purchase_value" else name.replace("_", "-")
    for name in COLUMNS["stored_events"]
}
INVALID_VALUES = [
    None,
    7,
    -1,
    620,
    7.0,
    2.5,
    "7",
    "",
    True,
    [],
    ["a", 1],
    {},
    {"k": 'v"', "n": None},
]
MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "42",
    "gateway error",
    '[{"event-type": "init"}]',
    '{"event-type": "init"} x',
    "{}{}",
]


def write_table(folder: Path, name: str, rows: list) -> None:
    records = [
        row if isinstance(row, dict) else dict(zip(COLUMNS[name], row)) for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, pa.schema(COLUMNS[name])),
        folder / f"{name}.parquet",
    )


def _event(rng: random.Random) -> dict:
    def sample_user() -> str:
        return "guest" if rng.random() < 1 / 3 else rng.choice(USERS)

    user_a, user_b = sample_user(), sample_user()
    fields = {
        "init": {
            "user_id": sample_user(),
            "country": rng.choice(COUNTRIES),
            "platform": rng.choice(PLATFORMS),
        },
        "in-app-purchase": {
            "user_id": sample_user(),
            "purchase_value": rng.choice(AMOUNTS),
            "product_id": rng.choice(PRODUCTS),
        },
        "match": {
            "user_a": user_a,
            "user_b": user_b,
            "winner": rng.choice([user_a, user_b] * 4 + [sample_user()]),
            "game_tier": rng.choice([0, 4, 5, 10, 11]),
            "duration": rng.choice(DURATIONS),
        },
    }
    event_type = rng.choice([*fields, "match"])
    extra_fields = fields[rng.choice(list(fields))] if rng.random() < 0.15 else {}
    event = {
        "event_type": (
            rng.choice(EDGE_CASE_EVENT_TYPES) if rng.random() < 0.06 else event_type
        ),
        **extra_fields,
        **fields[event_type],
    }
    return {name: value for name, value in event.items() if rng.random() > 0.06}


def _generate_stored_events(rng: random.Random, count: int) -> list[dict]:
    days = [
        datetime(2025, 3, 9, tzinfo=UTC) + timedelta(n)
        for n in (-30, -29, -7, -6, -1, 0, 1, 2, 8, 24, 25)
    ]
    days += [datetime(1969, 12, 31, tzinfo=UTC), datetime(2035, 1, 1, tzinfo=UTC)]
    seconds = [0, 1, 30, 60, 3599, 3600, 6 * 3600, 18 * 3600 - 1, 18 * 3600, 86399]
    rows = [{}]
    while len(rows) < count:
        event_time = (
            rng.choice(days) + timedelta(seconds=rng.choice(seconds))
            if rng.random() > 0.05
            else None
        )
        rows += [{**_event(rng), "event_time": event_time}] * rng.choice(
            [1] * 8 + [2, 4]
        )
    return rows


def _generate_postmatch_report(rng: random.Random) -> dict:
    return {
        "coin-balance-after-match": rng.choice([-5, 0, 10, 250]),
        "level-after-match": rng.choice(LEVELS),
        "device": rng.choice(["", "A", "a", "d" * 201]),
        "platform": rng.choice(PLATFORMS),
    }


def _generate_payload(rng: random.Random, arrived_at: datetime) -> str:
    event = {WIRE_KEYS[name]: value for name, value in _event(rng).items()}
    epoch_seconds = int(arrived_at.timestamp()) - rng.choice(
        [0, 0, 0, 0, 1, 60, 300, 301, 600, 601, -600, -601, 90_000]
    )
    event["time"] = rng.choice(
        [epoch_seconds] * 30 + [0, -1, 1000 * epoch_seconds, 253402300799, 253402300800]
    )
    reports = []
    for side in "ab":
        if "user-a" in event and rng.random() < 0.9:
            reports.append(_generate_postmatch_report(rng))
            event[f"user-{side}-postmatch-info"] = reports[-1]
    for record in (event, *reports):
        if rng.random() < 0.2:
            record[rng.choice([*record, "campaign", "Country", "a.b"])] = rng.choice(
                INVALID_VALUES
            )
    return json.dumps(
        event, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )


def _messages(rng: random.Random, count: int, malformed_payloads: list) -> list[tuple]:
    arrived_at = datetime(2025, 4, 2, 12, tzinfo=UTC)
    rows = []
    for seq in rng.sample(range(-count, 10 * count), count):
        arrived_at += timedelta(
            seconds=rng.choice(
                [0] * 24 + [0.5, 0.5, 30, 30, 60, 60, 60, 300, 600, 1800]
            )
        )
        if rows and rng.random() < 0.15:
            payload = rng.choice(rows[-12:])[2]
        else:
            payload = (
                rng.choice(malformed_payloads)
                if rng.random() < 0.04
                else _generate_payload(rng, arrived_at)
            )
        rows.append((seq, arrived_at, payload))
    return rows


def write_edge_case_dataset(folder: Path, seed: int, size: int = 1500) -> None:
    rng = random.Random(seed)
    tables = {
        "stored_events": _generate_stored_events(rng, size),
        "raw_messages": _messages(rng, size, [None, *MALFORMED_PAYLOADS]),
        "clean_messages": _messages(rng, size, MALFORMED_PAYLOADS),
        "known_users": [
            (rng.choice(["guest", *USERS]), rng.choice(COUNTRIES)) for _ in range(40)
        ],
        "account_names": [
            (user, rng.choice([None, "", "Ann", "名"]))
            for user in ["guest", *rng.sample(USERS, 25)]
        ],
        "cleaning_rules": [
            (-1, "map_id", "event-type", None),
            (2, "uppercase", "platform", []),
            (3, "map_id", "country", ["init", None]),
            (5, "uppercase", "country", ["init", "match"]),
            (8, "map_id", "product-id", ["in-app-purchase"]),
            (9, "map_id", "winner", None),
            (10, "uppercase", "Country", None),
            (11, "uppercase", "campaign", ["never"]),
        ],
        "rule_mappings": [
            *[
                (-1, "Init", "init"),
                (-1, "purchase", "in-app-purchase"),
                (-1, "other", None),
            ],
            *[(3, "620", "pt"), (3, "pt", "PT"), (3, "", None), (3, "NO", "NO")],
            *[(8, "Gems", "gems"), (8, "gems", ""), (99, "skin", "unused")],
        ],
        "erasure_requests": [
            (user, datetime(2025, 3, 1, tzinfo=UTC))
            for user in ("", "Ann", "Ann", "p1 ", "😀", None)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_table(folder, name, rows)
