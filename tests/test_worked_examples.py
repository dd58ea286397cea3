"""Test queries on small synthetic datasets against hand-computed results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from panewise import schemas
from panewise.plans.catalog import QUERIES
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    parse_utc,
    format_date,
    make_event,
    event_json,
    event_messages,
    make_message,
    make_metrics_json,
    collect_rows,
)

EVENTS = [
    make_event("09:30:00", translation_id="a", nr_words=10, duration=50),
    make_event("10:00:00", translation_id="b", nr_words=30, duration=10),
    make_event("10:04:30", "10:07:00", translation_id="b", nr_words=60, duration=30),
    make_event(
        "10:04:40", client_name=None, translation_id="c", nr_words=5, duration=20
    ),
    make_event(
        "10:04:50", client_name="B", translation_id="d", nr_words=8, duration=80
    ),
    make_event("10:03:00", event_name=schemas.FAILED, duration=0),
    make_event(
        "10:03:10", event_name=None, nr_words=None, duration=None, source_language="EN"
    ),
]
WINDOW_END = "2025-03-30 10:05:00"


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table_name, rows in ({"translation_events": EVENTS} | tables).items():
            pq.write_table(
                to_arrow_table(rows, table_name), tmp_path / f"{table_name}.parquet"
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "multi_horizon_client_average": [
            ("A", 1, 2, 3, 30.0, 20.0, 30.0),
            ("B", 1, 1, 1, 80.0, 80.0, 80.0),
            (None, 1, 1, 1, 20.0, 20.0, 20.0),
        ],
        "client_outcome_rates": [
            ("A", 4, 2, 1, 0, 1, 0.25, 0.0),
            ("B", 1, 1, 0, 0, 0, 0.0, 0.0),
            (None, 1, 1, 0, 0, 0, 0.0, 0.0),
        ],
        "client_vs_others_delivery": [
            ("A", 2, 20.0, 2, 50.0, 0.4),
            ("B", 1, 80.0, 3, 20.0, 4.0),
            (None, 1, 20.0, 3, 40.0, 0.5),
        ],
        "slowest_clients_per_window": [
            (1, "B", 1, 80.0),
            (2, "A", 2, 20.0),
            (3, None, 1, 20.0),
        ],
        "slowest_translation_lookup": [
            ("A", "b", parse_utc("10:04:30"), 60, 30, 2.0),
            ("B", "d", parse_utc("10:04:50"), 8, 80, 0.1),
            (None, "c", parse_utc("10:04:40"), 5, 20, 0.25),
        ],
        "gap_filled_moving_average": [(5, 28.0)],
    }.items(),
)
def test_single_window_matches_expected(run, name, expected):
    assert_same_rows(run(name).filter(f"date = '{WINDOW_END}'").drop("date"), expected)


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "client_peak_window": [
            ("A", WINDOW_END, 2, 90, 24),
            ("B", WINDOW_END, 1, 8, 10),
            (None, WINDOW_END, 1, 5, 10),
        ],
        "lateness_loss_by_delay": [
            (0, 5, 1, 0, 3, 0.06),
            (10, 5, 1, 0, 2, 0.04),
            (60, 5, 1, 0, 2, 0.04),
            *[(delay, 5, 0, 0, 0, 0.0) for delay in (300, 600, 3600, 86400)],
        ],
        "batch_stream_reconciliation": [
            ("A", date(2025, 3, 30), 24, 21, 3, 0, 10.0),
            ("B", date(2025, 3, 30), 10, 10, 0, 0, None),
            (None, date(2025, 3, 30), 10, 10, 0, 0, None),
        ],
        "audit_event_values": [
            ("A", "unknown_event_name", 1, 0.2),
            ("A", "unknown_language", 1, 0.2),
            ("A", "bad_nr_words", 1, 0.2),
            ("A", "bad_duration", 2, 0.4),
        ],
        "reused_translation_ids": [
            ("b", 2, 2, 2, parse_utc("10:00:00"), parse_utc("10:04:30"))
        ],
    }.items(),
)
def test_full_result_matches_expected(run, name, expected):
    assert_same_rows(run(name), expected)


def test_event_on_minute_boundary_starts_new_window(run):
    events = [make_event("18:20:00"), make_event("18:19:59.999999")]
    windows = run("assign_sliding_windows", translation_events=events).select(
        "event_time", "date"
    )
    window_ends = [
        format_date(parse_utc(f"18:{minute}:00")) for minute in range(20, 31)
    ]
    on_boundary, before_boundary = ([row["event_time"]] * 10 for row in events)
    assert_same_rows(
        windows,
        [*zip(on_boundary, window_ends[1:]), *zip(before_boundary, window_ends)],
    )


def test_gaps_are_filled_only_on_days_with_events(run):
    events = [make_event("23:59:30")]
    filled_rows = sorted(
        collect_rows(run("gap_filled_moving_average", translation_events=events))
    )
    assert len(filled_rows) == 1440 and filled_rows[0] == (
        "2025-03-30 00:01:00",
        0,
        None,
    )
    assert filled_rows[-2:] == [
        ("2025-03-30 23:59:00", 0, None),
        ("2025-03-31 00:00:00", 1, 20.0),
    ]


def test_deduplicates_events_that_differ_only_in_publish_time(run):
    events = [
        make_event("10:00:00", "10:09:00"),
        make_event("10:00:00"),
        make_event("10:00:00", duration=None),
    ]
    deduped_df = run("deduplicate_events", translation_events=events)
    assert_same_rows(
        deduped_df.select("duration", "first_publish_time", "nr_copies"),
        [(20, parse_utc("10:00:00"), 2), (None, parse_utc("10:00:00"), 1)],
    )


def test_moving_average_includes_file_and_topic_sources(run):
    lines = [{"file_name": "f", "raw_line": event_json(row)} for row in EVENTS]
    messages = event_messages(EVENTS[1:2])
    result = run(
        "files_and_topic_moving_average", event_lines=lines, event_messages=messages
    )
    assert collect_rows(result.filter(f"date = '{WINDOW_END}'")) == [
        (WINDOW_END, 5, 1, 25.0)
    ]


def test_detects_client_name_variants_by_case_whitespace_or_unicode_form(run):
    variants = ["CAFÉ", "cafe\u0301", "café\t", "\ncafé", "café\xa0\u3000"]
    names = ["café", "café", "cafe", "ca fé", *variants]
    events = [make_event("10:00:00", client_name=name) for name in names]
    result = run("client_name_variants", translation_events=events)
    assert_same_rows(result, [(name, 1, "café", 2) for name in variants])


@pytest.mark.parametrize(
    ("name", "expected"),
    {
        "audit_metric_messages": [
            (5, parse_utc("10:30:00"), "bad_count", 2),
            (6, parse_utc("10:31:00"), "not_json_object", 1),
        ],
        "metrics_hourly_rollup": [("A", "2025-03-30 11:00:00", 2, 4, 60, 0.5, 35.0)],
        "metric_publish_delays": [("2025-03-30 11:00:00", 4, 1, 32.0, 120.0)],
    }.items(),
)
def test_published_metric_queries_match_expected(run, name, expected):
    revised_metrics = {
        "nr_events": 3,
        "slowest_translation": 0.5,
        "average_delivery_time": 40,
    }
    messages = [
        make_message(1, "10:10:02", make_metrics_json("10:10:00")),
        make_message(2, "10:15:00", make_metrics_json("10:10:00", **revised_metrics)),
        make_message(3, "10:11:06", make_metrics_json("10:11:00")),
        make_message(4, "11:02:00", make_metrics_json("11:00:00")),
        *[make_message(5, "10:30:00", make_metrics_json("10:30:00", nr_events=0))] * 2,
        make_message(6, "10:31:00", "[]"),
    ]
    assert_same_rows(run(name, metric_messages=messages), expected)


@pytest.mark.parametrize(
    "name", ["stream_global_moving_average", "client_vs_others_delivery"]
)
def test_average_does_not_overflow_when_sum_exceeds_int64(run, name):
    events = [
        make_event("10:00:00", duration=2**63 - 1),
        make_event("10:00:01", duration=5),
    ]
    result = run(name, translation_events=events, event_messages=event_messages(events))
    assert (
        collect_rows(result.select("average_delivery_time"))
        == [((2**63 + 4) / 2,)] * 10
    )
