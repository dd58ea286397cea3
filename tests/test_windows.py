"""Test window aggregations against per-event reference implementations."""

import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panewise import schemas
from panewise.operators import clients, dispersion, lateness, measures, metrics, series
from panewise.operators.windows import WindowGrid
from tests.odd_data import generate_edge_case_events
from tests.support import (
    MICROSECOND,
    SECOND,
    assert_same_rows,
    parse_utc,
    format_date,
    make_event,
    make_df,
    reference_metrics,
    reference_totals,
    get_window_ends,
)

GRIDS = [
    WindowGrid(600, 60),
    WindowGrid(600, 600),
    WindowGrid(100, 60),
    WindowGrid(60, 120),
    WindowGrid(7, 3),
    WindowGrid(1, 1),
    WindowGrid(7200, 60),
    WindowGrid(5000, 70),
]

THREE_EVENTS = [
    make_event("18:11:08.5", nr_words=30, duration=20),
    make_event("18:15:19.9", nr_words=30, duration=31),
    make_event("18:23:19.9", nr_words=100, duration=54, client_name="B"),
]


def minute_timestamps(first, last):
    return [
        format_date(parse_utc(f"18:{minute}:00")) for minute in range(first, last + 1)
    ]


def test_moving_average_matches_hand_computed_values(spark):
    spans = [
        (12, 15, 20.0),
        (16, 21, 25.5),
        (22, 23, 31.0),
        (24, 25, 42.5),
        (26, 33, 54.0),
    ]
    expected = [
        (date, mean)
        for first, last, mean in spans
        for date in minute_timestamps(first, last)
    ]
    assert_same_rows(
        metrics.compute_moving_average(make_df(spark, THREE_EVENTS)).drop("nr_events"),
        expected,
    )


def test_client_metrics_match_hand_computed_values(spark):
    spans = {
        (12, 15): ("A", 1, 30, 1.5, 20.0),
        (16, 21): ("A", 2, 60, 0.97, 25.5),
        (22, 25): ("A", 1, 30, 0.97, 31.0),
        (24, 33): ("B", 1, 100, 1.85, 54.0),
    }
    expected = [
        (*values, date)
        for span, values in spans.items()
        for date in minute_timestamps(*span)
    ]
    assert_same_rows(
        metrics.compute_delivery_metrics(make_df(spark, THREE_EVENTS)), expected
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    events = [
        make_event("18:20:00"),
        make_event(parse_utc("18:20:00") - MICROSECOND, client_name="B"),
    ]
    expected = [("A", date) for date in minute_timestamps(21, 30)] + [
        ("B", date) for date in minute_timestamps(20, 29)
    ]
    result = metrics.compute_delivery_metrics(make_df(spark, events))
    assert_same_rows(result.select("client_name", "date"), expected)


@pytest.mark.parametrize("seconds", [0, -60, 1.5, 60.0, "60", True, None])
def test_grid_requires_positive_integer_seconds(seconds):
    with pytest.raises(ValueError, match="size"):
        WindowGrid(seconds, 60)
    with pytest.raises(ValueError, match="period"):
        WindowGrid(600, seconds)


@pytest.mark.parametrize("grid", GRIDS, ids=str)
def test_totals_and_metrics_match_reference(spark, grid):
    events = generate_edge_case_events()
    events_df = make_df(spark, events)
    assert_same_rows(
        metrics.compute_window_totals(events_df, grid), reference_totals(events, grid)
    )
    assert_same_rows(
        metrics.compute_delivery_metrics(events_df, grid),
        reference_metrics(events, grid),
    )


@pytest.mark.parametrize("grid", GRIDS, ids=str)
def test_metrics_with_allowed_lateness_match_reference(spark, grid):
    events = generate_edge_case_events()
    windows = lateness.aggregate_on_time_windows(
        make_df(spark, events), grid, allowed_lateness=20
    )
    assert_same_rows(
        windows.select("client_name", *metrics.delivery_metric_columns(), grid.date()),
        reference_metrics(
            events, grid, lambda row, end: row["publish_time"] < end + 20 * SECOND
        ),
    )


def test_delivery_metrics_accept_custom_filter_and_extra_measures(spark):
    events = [
        make_event("10:00:00", event_name=schemas.FAILED, duration=d) for d in (10, 30)
    ]
    result = metrics.compute_delivery_metrics(
        make_df(spark, [*events, make_event("10:00:00")]),
        WindowGrid(60, 60),
        extra=[measures.max_measure("longest", "duration")],
        selected=F.col("event_name") == schemas.FAILED,
    )
    assert_same_rows(result, [("A", 2, 60, 1.0, 20.0, "2025-03-30 10:01:00", 30)])


def test_average_does_not_overflow_on_large_durations(spark):
    events = [make_event("10:00:00", duration=2**63 - 1)] * 3
    assert_same_rows(
        metrics.compute_delivery_metrics(make_df(spark, events)),
        reference_metrics(events),
    )


@pytest.mark.parametrize(
    "task_width", [dispersion.MAX_VALUES_PER_TASK, 0], ids=["in-task", "in-ranges"]
)
def test_duration_stats_are_exact_for_large_values_with_low_variance(
    spark, many_tasks, task_width
):
    rng = random.Random(0)
    grid = WindowGrid(120, 60)
    events = [
        make_event(
            parse_utc("10:00:00") + rng.randrange(3000) * SECOND,
            duration=2**40 + rng.randrange(9),
        )
        for _ in range(300)
    ]
    hot_key_durations = [
        rng.choice([-1, 1]) * rng.randrange(1, 3000) for _ in range(4000)
    ]
    events += [
        make_event("10:00:00", client_name=None, duration=duration)
        for duration in hot_key_durations
    ]
    windows = defaultdict(list)
    for row in events:
        for end in get_window_ends(row["event_time"], grid):
            windows[row["client_name"], format_date(end)].append(row["duration"])
    expected = [
        (
            *key,
            len(d),
            min(d),
            float(statistics.median(d)),
            max(d),
            statistics.pstdev(d),
        )
        for key, d in windows.items()
    ]
    assert_same_rows(
        dispersion.compute_duration_stats(make_df(spark, events), grid, task_width),
        expected,
    )


@pytest.mark.parametrize("weight", [0.2, 0.9])
def test_exponential_smoothing_matches_recurrence_on_long_series(spark, weight):
    rng = random.Random(0)
    events, expected, smoothed = [], [], None
    for minute in sorted(rng.sample(range(20_000), 4000)):
        duration = rng.choice([2**50, *range(1, 200)])
        start = parse_utc("00:00:00") + minute * 60 * SECOND
        smoothed = weight * duration + (1 - weight) * (
            duration if smoothed is None else smoothed
        )
        events.append(make_event(start, duration=duration, client_name=None))
        expected.append(
            (None, format_date(start + 60 * SECOND), 1, float(duration), smoothed)
        )
    assert_same_rows(
        series.compute_smoothed_durations(make_df(spark, events), weight), expected
    )


def test_slow_episode_spans_days_and_ends_at_empty_window(spark):
    start = parse_utc("00:00:00")
    slow_events = [
        make_event(start + step * 600 * SECOND, duration=61 + step)
        for step in range(300)
    ]
    event_after_gap = make_event(start + 3001 * 60 * SECOND, duration=70)
    event_at_threshold = make_event(start + 4000 * 60 * SECOND, duration=60)
    assert_same_rows(
        clients.find_slow_episodes(
            make_df(spark, [*slow_events, event_after_gap, event_at_threshold])
        ),
        [
            ("A", "2025-03-30 00:01:00", "2025-04-01 02:00:00", 3000, 360.0),
            ("A", "2025-04-01 02:02:00", "2025-04-01 02:11:00", 10, 70.0),
        ],
    )
