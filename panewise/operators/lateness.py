"""The impact of late events on the streaming metrics.

An event misses any of its windows that had closed (window end plus allowed lateness) by its
publish time. This depends only on the event itself, so it can be computed from stored events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.operators import measures, metrics, windows
from panewise.operators.metrics import CLIENT_KEYS
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.schemas import INT, STRING, TIMESTAMP, build_schema

LATE_EVENT_SCHEMA = build_schema(
    translation_id=STRING,
    client_name=STRING,
    event_time=TIMESTAMP,
    publish_time=TIMESTAMP,
    windows_missed=INT,
    first_missed_date=STRING,
    last_missed_date=STRING,
)

# Allowed lateness values to compare by default, in seconds.
DEFAULT_DELAYS = (0, 10, 60, 300, 600, 3600, 86400)
# Block size used when recomputing missed windows.
_MISSED_WINDOWS_PER_BLOCK = 16


def _first_on_time_window(grid: WindowGrid, allowed_lateness: int) -> Column:
    """Return an event's first on-time window, or ``last_window + 1`` if it misses them all."""
    first_open_window = grid.first_open(F.col("publish_time"), allowed_lateness)
    return F.least(
        F.greatest("first_window", first_open_window), F.expr("last_window + 1")
    )


def _assign_delivery_windows(
    events: DataFrame, grid: WindowGrid, allowed_lateness: int = 0
) -> DataFrame:
    windowed = windows.assign_window_range(
        events.filter(metrics.is_measurable_delivery()), grid
    )
    return windowed.withColumn(
        "first_in_time", _first_on_time_window(grid, allowed_lateness)
    )


def find_late_events(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID, allowed_lateness: int = 0
) -> DataFrame:
    """Return deliveries that miss at least one window, with the range missed. Supports streams."""
    return (
        _assign_delivery_windows(events, grid, allowed_lateness)
        .filter("first_in_time > first_window")
        .withColumn("last_missed", F.col("first_in_time") - 1)
        .select(
            "translation_id",
            *CLIENT_KEYS,
            "event_time",
            "publish_time",
            F.expr("int(first_in_time - first_window)").alias("windows_missed"),
            grid.date("first_window").alias("first_missed_date"),
            grid.date("last_missed").alias("last_missed_date"),
        )
    )


def aggregate_on_time_windows(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID, allowed_lateness: int = 0
) -> DataFrame:
    """Aggregate on-time deliveries per client and ``window``, matching the streaming job."""
    aggregates = metrics.delivery_measures()
    windowed = _assign_delivery_windows(events, grid, allowed_lateness)
    on_time = windowed.withColumn("first_window", F.col("first_in_time"))
    return windows.merge_panes(
        windows.aggregate_panes(on_time, CLIENT_KEYS, aggregates),
        grid,
        CLIENT_KEYS,
        aggregates,
    )


def aggregate_missed_windows(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID, allowed_lateness: int = 0
) -> DataFrame:
    """Recompute the complete delivery measures for only those windows that an event missed.

    Only panes in the blocks affected by a client's late events are exploded into windows.
    """
    aggregates = [
        *metrics.delivery_measures(),
        measures.max_measure("whole_from", "first_in_time"),
    ]
    windowed = _assign_delivery_windows(events, grid, allowed_lateness)
    missed_ranges = windowed.filter("first_in_time > first_window").selectExpr(
        *CLIENT_KEYS, "first_window", "first_in_time - 1 AS last_window"
    )
    block_key = F.struct(*CLIENT_KEYS, "block")
    affected_blocks = windows.split_at_block_boundaries(
        missed_ranges, _MISSED_WINDOWS_PER_BLOCK
    ).select(block_key.alias("touched"))
    panes = windows.split_at_block_boundaries(
        windows.aggregate_panes(windowed, CLIENT_KEYS, aggregates),
        _MISSED_WINDOWS_PER_BLOCK,
    )
    affected_panes = panes.join(
        affected_blocks.distinct(), block_key == F.col("touched"), "left_semi"
    ).drop("block")
    merged = windows.merge_panes(affected_panes, grid, CLIENT_KEYS, aggregates)
    return merged.filter(F.col("window") < F.col("whole_from")).drop("whole_from")


def compute_loss_by_delay(
    events: DataFrame,
    grid: WindowGrid = DEFAULT_GRID,
    delays: Sequence[int] = DEFAULT_DELAYS,
) -> DataFrame:
    """Count late events and missed windows for each allowed lateness value in a single scan."""
    window_count = F.expr("last_window - first_window + 1")

    def build_loss_stats(delay: int) -> Column:
        missed_count = _first_on_time_window(grid, delay) - F.col("first_window")
        is_late = missed_count > 0
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("nr_events"),
            F.count_if(is_late).alias("nr_late"),
            F.count_if(is_late & (missed_count == window_count)).alias("nr_lost"),
            F.coalesce(F.sum(missed_count), F.lit(0)).alias("windows_missed"),
            F.try_divide(F.sum(missed_count), F.sum(window_count)).alias(
                "missed_share"
            ),
        )

    stats_by_delay = F.array(*[build_loss_stats(delay) for delay in delays]).alias(
        "losses"
    )
    return (
        _assign_delivery_windows(events, grid)
        .agg(stats_by_delay)
        .select(F.inline("losses"))
    )


def reconcile_stream_with_batch(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID, allowed_lateness: int = 0
) -> DataFrame:
    """Count batch windows that are complete, partial or missing in the stream, per client and day.

    Each event's window range is split into a late and an on-time range, so a single aggregation
    yields both the batch and the streaming results without a join.
    """
    split_ranges = _assign_delivery_windows(events, grid, allowed_lateness).selectExpr(
        *CLIENT_KEYS,
        "double(duration) AS duration",
        "stack(2, false, first_window, first_in_time - 1, true, first_in_time, last_window)"
        " AS (in_time, first_window, last_window)",
    )
    aggregates = [
        *metrics.duration_measures(),
        measures.count("stream_events", F.col("in_time")),
        measures.total("stream_duration", F.expr("if(in_time, duration, null)")),
    ]
    window_stats = windows.merge_panes(
        windows.aggregate_panes(split_ranges, CLIENT_KEYS, aggregates),
        grid,
        CLIENT_KEYS,
        aggregates,
    )
    is_partial = F.expr("stream_events BETWEEN 1 AND nr_events - 1")
    mean_diff = F.abs(
        metrics.mean_duration() - F.try_divide("stream_duration", "stream_events")
    )
    return window_stats.groupBy(*CLIENT_KEYS, grid.day()).agg(
        F.count("*").alias("nr_windows"),
        F.count_if(F.expr("stream_events = nr_events")).alias("nr_equal"),
        F.count_if(is_partial).alias("nr_short"),
        F.count_if(F.expr("stream_events = 0")).alias("nr_missing"),
        F.max(F.when(is_partial, mean_diff)).alias("max_average_gap"),
    )
