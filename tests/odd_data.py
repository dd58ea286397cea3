"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from panewise import schemas
from panewise.sources.tables import TABLE_SCHEMAS
from tests.support import (
    MICROSECOND,
    SECOND,
    to_arrow_table,
    parse_utc,
    format_date,
    make_event,
    event_json,
    event_messages,
    make_message,
    make_metrics_json,
)

CLIENTS = [None, "", "null", "a", "A ", "café", "café", 'q"\\/', "17", "～", "😀"]

_VALID_FIELDS = '"event_name": "translation_delivered", "nr_words": 7'
_TIMESTAMP_FIELD = '"timestamp": "2025-03-30 00:10:00.5"'
_VALID_EVENT_JSON = f'{{{_TIMESTAMP_FIELD}, {_VALID_FIELDS}, "duration": 40}}'

TIMESTAMP_STRINGS = [
    "2025-3-30 0:4:5.6",
    "2025-03-30 02:30:00.000001",
    "2024-02-29 23:59:59.999999",
    "1969-12-31 23:40:00.5",
    "1970-01-01 00:00:00.0",
    "2131-01-01 00:00:00.0",
    "0001-01-02 00:00:00.0",
    "1582-10-10 00:00:00.0",
    "9999-12-31 00:00:00.0",
    "2025-03-30 00:04:05",
    "2025-03-30 00:04:05.",
    "2025-03-30 00:04:05.1234567",
    "2025-03-30T00:04:05.1Z",
    "2025-02-30 00:00:00.0",
    "2025-13-01 00:00:00.0",
    "2025-03-30 24:00:00.0",
    "2025-03-30 23:59:60.0",
    "0000-01-01 00:00:00.0",
    "25-03-30 00:04:05.1",
    " 2025-03-30 00:04:05.1",
    "2025-03-30 00:04:05.1\n",
    "",
]
_JSON_VALUES = [
    '"20"',
    '""',
    "3.5",
    "20.0",
    "2e1",
    "-0",
    "020",
    "true",
    "null",
    "NaN",
    "[1]",
    '{"a":1}',
]

EDGE_CASE_TEXTS = [
    *["", " \t", "{}", "null", "17", '"text"', "INFO flushed", "{", "}", "{{}", "{,}"],
    *[
        f" {_VALID_EVENT_JSON}\t",
        _VALID_EVENT_JSON[:-1],
        _VALID_EVENT_JSON * 2,
        f"{_VALID_EVENT_JSON},{_VALID_EVENT_JSON}",
        f"{_VALID_EVENT_JSON} x",
        f"[{_VALID_EVENT_JSON}]",
    ],
    *[
        f"{_VALID_EVENT_JSON}]",
        f"{_VALID_EVENT_JSON}}}",
        _VALID_EVENT_JSON.replace('"', "'"),
        _VALID_EVENT_JSON[:-1] + ",}",
    ],
    _VALID_EVENT_JSON.replace("duration", "\\u0064uration"),
    _VALID_EVENT_JSON.replace("duration", "Duration"),
    _VALID_EVENT_JSON[:-1]
    + ', "note": "}", "extra": {"duration": 9, "duration": [{}]}}',
    _VALID_EVENT_JSON[:-1] + ', "note": "bad \\x escape"}',
    _VALID_EVENT_JSON[:-1] + ', "note": "raw\ttab"}',
    _VALID_EVENT_JSON[:-1] + ', "duration": 9223372036854775808}',
    f'{{"duration": "first", {_TIMESTAMP_FIELD}, {_VALID_FIELDS}, "duration": 8}}',
    *[
        f'{_VALID_EVENT_JSON[:-1]}, "{name}": {value}}}'
        for name in ("duration", "nr_words", "client_name", "event_name", "timestamp")
        for value in _JSON_VALUES
    ],
    *[
        f'{{"timestamp": {json.dumps(text)}, {_VALID_FIELDS}, "duration": 8}}'
        for text in TIMESTAMP_STRINGS
    ],
]
INVALID_UTF8_PAYLOADS = [
    b"\xff\xfe",
    _VALID_EVENT_JSON[:-1].encode() + b', "note": "\xe9"}',
    _VALID_EVENT_JSON.encode("utf-16"),
]


def generate_edge_case_events(count: int = 500, seed: int = 1) -> list[dict]:
    """Generate events covering midnight, window boundaries, late arrivals, duplicates and nulls."""
    rng = random.Random(seed)
    events = []
    for _ in range(count):
        base_time = parse_utc("00:00:00") + timedelta(
            minutes=rng.choice([-20, 55, 150, 1500])
        )
        offset = rng.choice(
            [0 * SECOND, -MICROSECOND, 40 * SECOND, rng.uniform(0, 60) * SECOND]
        )
        event_time = base_time + timedelta(minutes=rng.randrange(40)) + offset
        row = make_event(
            event_time,
            event_time
            + rng.choice([0, 0, 0, 0, -90, 20, 60, 300, 600, 900, 100_000]) * SECOND,
            translation_id=rng.choice(["", "x", "X", f"t{rng.randrange(200)}"]),
            source_language=rng.choice(["en", "pt", "EN", ""]),
            client_name=rng.choice([*CLIENTS, *["A"] * 6]),
            event_name=rng.choice(
                [*schemas.EVENT_NAMES, *[schemas.DELIVERED] * 8, "Delivered"]
            ),
            nr_words=rng.choice([1, 3, 7, 0, -1, 20_000, rng.randrange(1, 250)]),
            duration=rng.choice([8, 40, 60, 61, 0, -8, *rng.sample(range(1, 130), 6)]),
        )
        if rng.random() < 0.15:
            row[rng.choice([name for name in row if name != "publish_time"])] = None
        events.append(row)
    republished = [
        row | {"publish_time": row["publish_time"] + SECOND} for row in events[:20]
    ]
    return [
        *events,
        *events[10:40],
        *republished,
        make_event("01:10:00", duration=2**40),
        make_event("1969-12-31 23:30:00.25", "00:00:00"),
        make_event("2131-01-01 00:00:00", "00:00:00"),
    ]


def write_odd_tables(folder: Path) -> Path:
    rng = random.Random(2)
    events = generate_edge_case_events()
    raw_lines = [*map(event_json, events), *EDGE_CASE_TEXTS]
    rng.shuffle(raw_lines)
    line_rows = [
        {
            "line_id": 3 * i - 50,
            "file_name": rng.choice(["a", "A", "b/c=d"]),
            "raw_line": raw_line,
        }
        for i, raw_line in enumerate(raw_lines)
    ]
    line_rows += [
        {"line_id": 10**12, "file_name": "clean", "raw_line": _VALID_EVENT_JSON}
    ]
    payloads = [
        *EDGE_CASE_TEXTS,
        *INVALID_UTF8_PAYLOADS,
        _VALID_EVENT_JSON.replace(", ", ",\r\n"),
    ]
    messages = event_messages(events)
    messages += [
        make_message(-i, "00:10:30", payload) for i, payload in enumerate(payloads)
    ]
    tables = {
        "translation_events": events,
        "event_lines": line_rows,
        "event_messages": [*messages, *messages[::7], *[messages[3]] * 200],
        "metric_messages": _generate_metric_messages(rng),
        "result_lines": _generate_result_lines(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(to_arrow_table(rows, name), folder / f"{name}.parquet")
    return folder


def write_empty_tables(folder: Path) -> Path:
    for name in TABLE_SCHEMAS:
        pq.write_table(to_arrow_table([], name), folder / f"{name}.parquet")
    return folder


def _generate_edge_case_date(rng: random.Random) -> object:
    valid_date = format_date(
        parse_utc("00:00:00") + timedelta(minutes=5 * rng.randrange(-3, 16))
    )
    edge_cases = [
        None,
        17,
        "",
        "2025-3-30 0:10:00",
        "2025-02-30 00:00:00",
        "2025-03-30 00:10:30",
        "😀",
    ]
    extreme_dates = [
        "0001-01-02 00:00:00",
        "1582-10-10 00:00:00",
        "9999-12-31 00:00:00",
    ]
    return rng.choice([*edge_cases, *extreme_dates, *[valid_date] * 40])


def _generate_metric_messages(rng: random.Random) -> list[dict]:
    payloads = [
        make_metrics_json(
            "00:00:00",
            date=_generate_edge_case_date(rng),
            client_name=rng.choice([*CLIENTS, 17]),
            nr_events=rng.choice([0, "2", 2.0, None, *range(1, 30)]),
            total_nr_words=rng.choice([None, *range(-1, 20)]),
            slowest_translation=rng.choice(["1.5", 2, *[round(rng.random(), 2)] * 10]),
            average_delivery_time=rng.choice(
                [None, "61", 60, 61, *[rng.uniform(1, 99)] * 20]
            ),
        )
        for _ in range(600)
    ]
    messages = [
        make_message(
            message_id, parse_utc("02:00:00") + rng.randrange(3) * SECOND, payload
        )
        for message_id, payload in enumerate(
            [*payloads, *EDGE_CASE_TEXTS[:25], *INVALID_UTF8_PAYLOADS]
        )
    ]
    return [*messages, *messages[::5]]


def _generate_result_lines(rng: random.Random) -> list[dict]:
    averages = [
        None,
        "2.5",
        True,
        20,
        -1e-7,
        1e22,
        *[rng.uniform(1, 99) for _ in range(20)],
    ]
    raw_lines = [
        json.dumps(
            {
                "date": _generate_edge_case_date(rng),
                "average_delivery_time": rng.choice(averages),
            }
        )
        for _ in range(400)
    ]
    return [
        {
            "line_id": line_id,
            "run_id": rng.randrange(4),
            "feed_name": rng.choice(["web", "Web", ""]),
            "file_name": f"part-{line_id % 3}",
            "raw_line": raw_line,
        }
        for line_id, raw_line in enumerate(
            [*raw_lines, *raw_lines[:20], *EDGE_CASE_TEXTS[:25]]
        )
    ]
