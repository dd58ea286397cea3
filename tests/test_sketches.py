"""Test sketch estimates against exact results on windows that exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

from panewise import schemas
from panewise.operators import sketches
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.sources.tables import EventFeed
from panewise.sources.window_table import client_speed_table
from panewise.streaming.revisions import update_client_speeds
from panewise.streaming.runner import RunConfig, StopCondition
from tests.odd_data import generate_edge_case_events
from tests.support import (
    SECOND,
    append_parquet_file,
    parse_utc,
    format_date,
    make_event,
    make_df,
    collect_rows,
    get_window_ends,
)

HOURLY_GRID = WindowGrid(3600, 3600)


def make_high_volume_events(nr_clients):
    rng = random.Random(0)
    burst_events = [
        make_event(
            parse_utc("09:00:00") + rng.randrange(400) * SECOND,
            translation_id=f"t{number}",
            client_name=f"c{rng.randrange(nr_clients)}",
            duration=rng.randrange(1, 10**6),
        )
        for number in range(60_000)
    ]
    return [*burst_events, *generate_edge_case_events()]


def group_events_by_window(events, grid):
    windows = defaultdict(list)
    for row in events:
        for end in (
            get_window_ends(row["event_time"], grid) if row["event_time"] else ()
        ):
            windows[end].append(row)
    return {format_date(end): rows for end, rows in windows.items()}


def assert_quantiles_within_tolerance(values, ranks, estimates):
    values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for rank, estimate in zip(ranks, estimates, strict=True):
        nr_below = bisect_left(values, estimate)
        nr_at_or_below = bisect_right(values, estimate)
        assert nr_below < nr_at_or_below
        assert nr_below <= (rank + 0.01) * len(values) and nr_at_or_below >= (
            rank - 0.01
        ) * len(values)


def test_percentiles_are_observed_values_within_one_percent_rank_error(spark):
    events = make_high_volume_events(2)
    ranks = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    windows = group_events_by_window(
        [row for row in events if row["duration"] is not None], DEFAULT_GRID
    )
    result = collect_rows(
        sketches.estimate_duration_percentiles(make_df(spark, events), ranks)
    )
    assert sorted(date for date, *_ in result) == sorted(windows)
    for date, nr_events, *estimates in result:
        assert nr_events == len(windows[date])
        assert_quantiles_within_tolerance(
            [row["duration"] for row in windows[date]], ranks.values(), estimates
        )


def test_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    events = make_high_volume_events(50_000)
    grid = WindowGrid(3600, 300)
    events.append(make_event("20:00:00", client_name=None, translation_id=""))
    windows = group_events_by_window(events, grid)
    events_df = make_df(spark, events)
    result = sorted(collect_rows(sketches.estimate_distinct_counts(events_df, grid)))
    assert [date for date, *_ in result] == sorted(windows)
    for date, nr_events, *estimates in result:
        assert nr_events == len(windows[date])
        for column, estimate in zip(["client_name", "translation_id"], estimates):
            exact = len({row[column] for row in windows[date]} - {None})
            assert abs(estimate - exact) <= 0.05 * exact
    result_with_duplicates = sketches.estimate_distinct_counts(
        events_df.union(events_df).repartition(5), grid
    )
    assert sorted(collect_rows(result_with_duplicates)) == [
        (date, 2 * n, *rest) for date, n, *rest in result
    ]


def test_speed_quantiles_stay_within_one_percent_rank_error_across_micro_batches(
    spark, tmp_path
):
    events = make_high_volume_events(2)
    for part in range(3):
        append_parquet_file(tmp_path / "feed", events[part::3], "translation_events")
    feed = EventFeed(str(tmp_path / "feed"), read_limit=1)
    table_path = str(tmp_path / "table")
    run_config = RunConfig(str(tmp_path / "checkpoint"), StopCondition.CAUGHT_UP)
    update_client_speeds(feed.subscribe(spark), table_path, run_config, HOURLY_GRID)

    speeds = defaultdict(list)
    for date, rows in group_events_by_window(events, HOURLY_GRID).items():
        for row in rows:
            has_speed = row["nr_words"] is not None and row["duration"]
            if row["event_name"] == schemas.DELIVERED and has_speed:
                speeds[row["client_name"], date].append(
                    row["nr_words"] / row["duration"]
                )
    result = collect_rows(client_speed_table(spark, table_path, HOURLY_GRID).read())
    assert len(result) == len(speeds)
    for client, date, nr_events, *estimates in result:
        assert nr_events == len(speeds[client, date])
        assert_quantiles_within_tolerance(speeds[client, date], [0.05, 0.5], estimates)
