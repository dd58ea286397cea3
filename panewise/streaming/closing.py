"""Event-time windows on a stream, each sent once when a clock passes its end.

Windows are cut by event time, but by default the clock follows the publish time, which the topic
sets and which no sender with a wrong clock can run ahead. The watermark is therefore declared on
the clock, and its mark is handed on to the column that says when a window is due. From there it
is an ordinary streaming aggregation: combined before the shuffle, sent in append mode, and
evicted from the state store once sent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.functions.times import DAY, MINUTE
from panewise.operators.measures import Measure
from panewise.operators.windows import (
    WINDOWS_PER_BLOCK,
    WindowGrid,
    explode_windows,
    assign_window_range,
    aggregate_panes,
)
from panewise.streaming.copies import keep_first_per_batch


class WatermarkSource(StrEnum):
    """What tells a streaming job how far time has come."""

    PUBLISH_TIME = "publish-time"
    # For sources without publish times.
    EVENT_TIME = "event-time"
    # For replays: no event is late, and windows close when the job is drained.
    STANDING = "standing"

    def reading(self) -> Column:
        """The time that a row shows to have come; null if it shows nothing."""
        if self is WatermarkSource.STANDING:
            return F.lit(None).cast("timestamp")
        return F.col(
            "publish_time" if self is WatermarkSource.PUBLISH_TIME else "event_time"
        )


@dataclass(frozen=True)
class WindowClosePolicy:
    """When windows close. All spans are whole seconds.

    A window closes ``allowed_lateness`` after its end, and counts exactly the events whose own
    clock reading is earlier than that. The clock waits for all input that is known to be unread,
    and ``delay`` holds it back further, for rows that the source does not have yet. For each of
    ``previews`` a provisional result is sent that long before closing, unless the next result is
    due at once. An event time that is ``stray_gap`` ahead of all the rest does not move the clock.
    """

    clock: WatermarkSource = WatermarkSource.PUBLISH_TIME
    allowed_lateness: int = 0
    delay: int = 0
    previews: tuple[int, ...] = ()
    stray_gap: int = DAY

    def __post_init__(self) -> None:
        for seconds in (
            self.allowed_lateness,
            self.delay,
            *self.previews,
            self.stray_gap,
        ):
            if isinstance(seconds, bool) or not isinstance(seconds, int) or seconds < 0:
                raise ValueError(
                    f"expected whole seconds of at least 0, not {seconds!r}"
                )
        if not self.stray_gap:
            raise ValueError("stray_gap must be above 0")


# For input that is all there, and for live topics, whose writers may be a little behind each other.
ON_TIME_POLICY = WindowClosePolicy()
LIVE_POLICY = WindowClosePolicy(delay=MINUTE)


@dataclass(frozen=True, eq=False)
class StatefulWindowAggregator:
    """The ``measures`` per key and window. Rows with equal ``identity`` columns count once."""

    grid: WindowGrid
    closing: WindowClosePolicy
    keys: Sequence[str]
    measures: Sequence[Measure]
    identity: Sequence[str] = ()

    def panes(self, events: DataFrame, clock: int | None) -> DataFrame:
        """A micro-batch's events as panes of the windows that are still open at ``clock``."""
        placed = assign_window_range(
            events.dropDuplicates(self.identity) if self.identity else events, self.grid
        )
        grace = self.closing.allowed_lateness - F.col("ahead")
        arrival = F.greatest(self.closing.clock.reading(), _timestamp_literal(clock))
        first = F.greatest("first_window", self.grid.first_open(arrival, grace))
        placed = placed.withColumn(
            "ahead", F.explode(F.lit(sorted({0, *self.closing.previews})))
        )
        groups = [*self.keys, *self.identity, "ahead"]
        return aggregate_panes(
            placed.withColumn("first_window", first), groups, self.measures
        )

    def overtaken(self, clock: int | None) -> tuple[Column, Column]:
        """The first and last window that an event was in time for but ``clock`` has closed."""
        time = F.col("event_time")
        grace = self.closing.allowed_lateness
        in_time = self.grid.first_open(self.closing.clock.reading(), grace)
        closed = self.grid.first_open(_timestamp_literal(clock), grace) - 1
        last = F.when(closed.isNotNull(), F.least(self.grid.last_started(time), closed))
        return F.greatest(self.grid.first_open(time), in_time), last

    def close(self, panes: DataFrame, clock: DataFrame) -> DataFrame:
        """From streams of panes and of the clock's ``seconds``, each ``window`` once it is due.

        ``ahead`` is 0, or the seconds of a preview. An identity is remembered for as long as it
        has an open window.
        """
        ticks = clock.select(F.timestamp_seconds("seconds").alias("clock"))
        clocked = panes.select(F.struct("*").alias("pane")).unionByName(ticks, True)
        clocked = clocked.withWatermark("clock", "0 seconds")

        def due(window: str, ahead: Column | int) -> Column:
            seconds = (
                self.grid.end_seconds(F.col(window))
                + self.closing.allowed_lateness
                - ahead
            )
            # A watermark starts at the epoch, and would take any earlier window for closed.
            instant = F.timestamp_seconds(F.greatest(seconds, F.lit(1)))
            return instant.alias("due", metadata=clocked.schema["clock"].metadata)

        # A filter would be moved below the watermark and hide the ticks from it.
        panes = clocked.select(F.inline(F.when(F.isnotnull("pane"), F.array("pane"))))
        if self.identity:
            remembered = panes.select("*", due("last_window", 0))
            panes = remembered.dropDuplicates([*self.identity, "ahead", "due"]).drop(
                "due"
            )
        windows = (
            explode_windows(panes)
            .select("*", due("window", F.col("ahead")))
            .groupBy("due", *self.keys, "window", "ahead")
            .agg(*[measure.merged() for measure in self.measures])
            .drop("due")
        )
        if not self.closing.previews:
            return windows
        blocks = windows.withColumn(
            "block", F.floor(F.col("window") / WINDOWS_PER_BLOCK)
        )
        newest = keep_first_per_batch(
            blocks, [*self.keys, "window"], "ahead", within="block"
        )
        return newest.drop("block")


def _timestamp_literal(seconds: int | None) -> Column:
    return F.timestamp_seconds(F.lit(seconds).cast("bigint"))
