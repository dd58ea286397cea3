"""Moving average variants: gap-filled, multi-horizon and exponentially smoothed."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions import times
from panewise.operators import metrics, windows
from panewise.operators.metrics import CLIENT_KEYS
from panewise.operators.windows import WINDOWS_PER_BLOCK, DEFAULT_GRID, WindowGrid
from panewise.session import materialize

# A weight this small has no effect at double precision, even for the largest 64-bit duration.
_NEGLIGIBLE_WEIGHT = 1e-100


def compute_gap_filled_average(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute the moving average for all windows of each day with events, including empty ones.

    A window belongs to a day if it ends in the interval (midnight, next midnight]. Days without
    events are omitted, so a single event with a bad timestamp does not add decades of rows.
    """
    measures = metrics.duration_measures()
    assigned = windows.assign_window_range(events.dropna(subset="duration"), grid)
    midnight = times.units_since_epoch(F.col("event_time"), times.DAY) * times.DAY
    by_day = windows.aggregate_panes(
        assigned.withColumn("midnight", midnight), ["midnight"], measures
    )
    by_day = materialize(by_day, "daily-panes")

    first = grid.first_open(F.timestamp_seconds("midnight"))
    last = grid.first_open(F.timestamp_seconds(F.col("midnight") + times.DAY)) - 1
    day_windows = F.explode(F.when(first <= last, F.sequence(first, last))).alias(
        "window"
    )
    calendar = by_day.select("midnight").distinct().select(day_windows)
    panes = by_day.groupBy("first_window", "last_window").agg(
        *[m.merged() for m in measures]
    )
    filled = calendar.join(
        windows.merge_panes(panes, grid, (), measures), "window", "left"
    )
    return filled.select(grid.date(), "nr_events", metrics.mean_duration()).fillna(
        0, "nr_events"
    )


def compute_horizon_averages(
    events: DataFrame, horizons: Mapping[str, int], grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute each client's delivery count and mean duration over several lookback periods.

    Returns one row per client and ``grid`` window with deliveries. ``horizons`` maps a name to a
    lookback in seconds from the window end; each adds ``nr_events_<name>`` and ``average_<name>``.
    """
    spans = [grid.size, *horizons.values()]
    if any(seconds < 1 or seconds % grid.period for seconds in spans):
        raise ValueError(
            f"window size and horizons must be multiples of {grid.period} seconds"
        )
    step_grid = WindowGrid(grid.period, grid.period)
    measures = metrics.duration_measures()
    step, window = F.col("step"), F.col("window")

    deliveries = events.filter(metrics.is_measurable_delivery())
    panes = windows.aggregate_windows(
        deliveries, step_grid, CLIENT_KEYS, measures
    ).withColumnRenamed("window", "step")
    panes = panes.withColumns(
        {"first_window": step, "last_window": step + (max(spans) // grid.period - 1)}
    )
    output_windows = F.explode(F.sequence(step, step + (grid.size // grid.period - 1)))
    series = (
        windows.partition_by_block(panes, CLIENT_KEYS)
        .withColumn("window", output_windows)
        .groupBy("block", *CLIENT_KEYS, "window")
        .agg(
            *[
                F.sum(F.when(window == step, F.col(m.name))).alias(m.name)
                for m in measures
            ]
        )
    )

    block_spec = Window.partitionBy("block", *CLIENT_KEYS).orderBy("window")
    counts, averages = [], []
    for name, seconds in horizons.items():
        frame = block_spec.rangeBetween(1 - seconds // grid.period, Window.currentRow)
        nr_events = F.sum("nr_events").over(frame)
        counts.append(F.coalesce(nr_events, F.lit(0)).alias(f"nr_events_{name}"))
        averages.append(
            (F.sum("total_duration").over(frame) / nr_events).alias(f"average_{name}")
        )
    return (
        series.select(
            *CLIENT_KEYS, step_grid.date(), *counts, *averages, "block", "window"
        )
        .filter(F.floor(window / WINDOWS_PER_BLOCK) == F.col("block"))
        .drop("block", "window")
    )


def compute_smoothed_durations(
    events: DataFrame, alpha: float = 0.2, step: int = 60
) -> DataFrame:
    """Compute the exponential moving average of each client's mean duration per ``step`` seconds.

    Each value is ``alpha * mean + (1 - alpha) * previous``, seeded with the first mean. Steps
    without deliveries are skipped and cause no decay.

    The recurrence is unrolled into a running sum of scaled terms. To prevent overflow, the series
    is split into segments over which a weight decays to a negligible value, and each segment
    carries over the last value of the previous one. A client's series is processed in a single
    partition, but has at most one row per step regardless of event volume.
    """
    if not 0 < alpha < 1:
        raise ValueError(f"weight must lie between 0 and 1, not {alpha}")
    decay = 1 - alpha
    segment_size = math.ceil(math.log(_NEGLIGIBLE_WEIGHT) / math.log(decay))
    grid = WindowGrid(step, step)
    deliveries = events.filter(metrics.is_delivered() & (F.col("duration") >= 1))
    totals = windows.aggregate_windows(
        deliveries, grid, CLIENT_KEYS, metrics.duration_measures()
    )

    position = (
        F.row_number().over(Window.partitionBy(*CLIENT_KEYS).orderBy("window")) - 1
    )
    segmented = totals.withColumns(
        {"minute_average": metrics.mean_duration(), "position": position}
    ).withColumn("stretch", F.floor(F.col("position") / segment_size))

    scale = F.pow(F.lit(decay), F.col("position") % segment_size)
    term = F.col("minute_average") * F.when(F.col("position") == 0, 1.0).otherwise(
        alpha
    )
    segment_spec = Window.partitionBy(*CLIENT_KEYS, "stretch").orderBy("window")
    ema = scale * F.sum(term / scale).over(
        segment_spec.rowsBetween(Window.unboundedPreceding, 0)
    )

    client_spec = Window.partitionBy(*CLIENT_KEYS).orderBy("stretch", "window")
    segment_end = F.when(
        F.col("position") % segment_size == segment_size - 1, F.col("own")
    )
    carry = F.last(segment_end, True).over(
        client_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    smoothed = F.col("own") + scale * decay * F.coalesce(carry, F.lit(0.0))
    return segmented.withColumn("own", ema).select(
        *CLIENT_KEYS,
        grid.date(),
        "nr_events",
        "minute_average",
        smoothed.alias("smoothed_delivery_time"),
    )
