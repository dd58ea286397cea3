"""Pane-based aggregation over event-time windows.

Windows are indexed from the epoch, so the windows containing an event form an index range,
``first_window`` to ``last_window``. This representation covers sliding, tumbling, uneven and
gapped windows; a late event just gets a shorter range. Events with the same keys and range form a
*pane*. Events are pre-aggregated into panes before the first shuffle, and only panes are exploded
into windows, so a hot key costs no more than any other key after the scan.

The technique is from Li et al., "No Pane, No Gain" (SIGMOD Record 34(1), 2005).
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions import times
from panewise.operators.measures import Measure

# Number of consecutive windows per key that are aggregated in the same task.
WINDOWS_PER_BLOCK = 256
# Above this many windows per event, running totals are cheaper than exploding every pane.
_MAX_PANE_COPIES = 32


@dataclass(frozen=True)
class WindowGrid:
    """Epoch-aligned windows that last ``size`` seconds and start every ``period`` seconds.

    The start is inclusive and the end is exclusive. Results are labeled with the window end.
    """

    size: int = 600
    period: int = 60

    def __post_init__(self) -> None:
        for name, seconds in (("size", self.size), ("period", self.period)):
            if isinstance(seconds, bool) or not isinstance(seconds, int) or seconds < 1:
                raise ValueError(
                    f"window {name} must be whole seconds above 0, not {seconds!r}"
                )

    def __str__(self) -> str:
        return f"windows of {self.size} s every {self.period} s"

    def first_open(self, timestamp: Column, grace: Column | int = 0) -> Column:
        """Return the first window index whose end plus ``grace`` seconds is after ``timestamp``."""
        return F.floor(
            (F.unix_seconds(timestamp) - grace - (self.size - self.period))
            / self.period
        )

    def last_started(self, timestamp: Column) -> Column:
        """Return the index of the last window that starts at or before ``timestamp``."""
        return times.units_since_epoch(timestamp, self.period)

    def start_seconds(self, window_index: Column) -> Column:
        """Return the window start in epoch seconds."""
        return window_index * self.period

    def end_seconds(self, window_index: Column) -> Column:
        """Return the window end in epoch seconds."""
        return window_index * self.period + self.size

    def date(self, window_col: str = "window") -> Column:
        """Return the published ``date`` (formatted window end) for the index in ``window_col``."""
        return times.format_date(self.end_seconds(F.col(window_col))).alias("date")

    def day(self) -> Column:
        """Return ``window_day``, the UTC calendar day on which ``window`` ends."""
        window_end = F.timestamp_seconds(self.end_seconds(F.col("window")))
        return times.utc_day(window_end).alias("window_day")


DEFAULT_GRID = WindowGrid()


def aggregate_windows(
    events: DataFrame,
    grid: WindowGrid,
    keys: Sequence[str],
    measures: Sequence[Measure],
) -> DataFrame:
    """Aggregate the measures per key and ``window``, omitting empty windows."""
    return merge_panes(
        aggregate_panes(assign_window_range(events, grid), keys, measures),
        grid,
        keys,
        measures,
    )


def assign_window_range(events: DataFrame, grid: WindowGrid) -> DataFrame:
    """Add the range of windows containing each ``event_time``, dropping rows where it is null."""
    event_time = F.col("event_time")
    return events.filter(event_time.isNotNull()).withColumns(
        {
            "first_window": grid.first_open(event_time),
            "last_window": grid.last_started(event_time),
        }
    )


def explode_windows(df: DataFrame) -> DataFrame:
    """Explode each row into one row per ``window`` in its range."""
    window_indices = F.sequence("first_window", "last_window")
    return _drop_empty_ranges(df).withColumn("window", F.explode(window_indices))


def list_event_windows(events: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return one row per event and containing window, with the window's bounds and date."""
    window = F.col("window")
    return explode_windows(assign_window_range(events, grid)).select(
        *events.columns,
        F.timestamp_seconds(grid.start_seconds(window)).alias("window_start"),
        F.timestamp_seconds(grid.end_seconds(window)).alias("window_end"),
        grid.date(),
    )


def aggregate_panes(
    df: DataFrame, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Pre-aggregate events with assigned window ranges into one row per key and range."""
    return (
        _drop_empty_ranges(df)
        .groupBy("first_window", "last_window", *keys)
        .agg(*[measure.started() for measure in measures])
    )


def merge_panes(
    panes: DataFrame, grid: WindowGrid, keys: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Merge panes into one row per key and ``window``."""
    if grid.size <= grid.period:
        return panes.withColumnRenamed("last_window", "window").drop("first_window")
    copies = grid.size // grid.period
    if copies <= _MAX_PANE_COPIES:
        block_panes = partition_by_block(panes, keys)
    else:
        block_panes = _to_cumulative_panes(
            partition_by_block(panes, keys, copies), keys, measures, copies
        )
    aggs = [measure.merged() for measure in measures]
    return (
        explode_windows(block_panes)
        .groupBy("window", "block", *keys)
        .agg(*aggs)
        .drop("block")
    )


def partition_by_block(
    panes: DataFrame, keys: Sequence[str], block_size: int = WINDOWS_PER_BLOCK
) -> DataFrame:
    """Split each pane's range at ``block`` boundaries and repartition by key and block.

    This co-locates all panes of a window, so they can be exploded and merged without another
    shuffle, and spreads each key's history across many tasks. The partition count is explicit
    because Spark would otherwise size partitions by the panes rather than the exploded rows.
    """
    num_partitions = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return split_at_block_boundaries(panes, block_size).repartition(
        num_partitions, *keys, "block"
    )


def split_at_block_boundaries(df: DataFrame, block_size: int) -> DataFrame:
    """Explode each row into one row per overlapping ``block``, clipping its range to that block."""
    first = F.col("first_window")
    last = F.col("last_window")
    blocks = F.sequence(F.floor(first / block_size), F.floor(last / block_size))
    block_start = F.col("block") * block_size
    return df.withColumn("block", F.explode(blocks)).withColumns(
        {
            "first_window": F.greatest(first, block_start),
            "last_window": F.least(last, block_start + (block_size - 1)),
        }
    )


def _drop_empty_ranges(df: DataFrame) -> DataFrame:
    return df.filter(F.col("first_window") <= F.col("last_window"))


def _to_cumulative_panes(
    panes: DataFrame, keys: Sequence[str], measures: Sequence[Measure], block_size: int
) -> DataFrame:
    """Replace long overlapping ranges with short disjoint ranges that hold running totals.

    Ranges that touch the same edge of a block are nested. Ordered from longest to shortest, each
    is merged with all preceding ranges and trimmed to the windows the next range does not cover.
    Ranges that touch neither edge are unchanged.
    """
    first = F.col("first_window")
    last = F.col("last_window")
    edge = F.col("edge")
    block_start = F.col("block") * block_size
    block_edge = F.when(first == block_start, "start").when(
        last == block_start + (block_size - 1), "end"
    )
    edge_spec = Window.partitionBy(*keys, "block", "edge").orderBy(first - last)
    running_frame = edge_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    next_length = F.coalesce(F.lead(last - first + 1).over(edge_spec), F.lit(0))
    totals = {
        measure.name: F.when(edge.isNull(), F.col(measure.name)).otherwise(
            measure.merge(F.col(measure.name)).over(running_frame)
        )
        for measure in measures
    }
    ranges = {
        "first_window": F.when(edge == "start", first + next_length).otherwise(first),
        "last_window": F.when(edge == "end", last - next_length).otherwise(last),
    }
    return _drop_empty_ranges(
        panes.withColumn("edge", block_edge).withColumns(totals | ranges)
    )
