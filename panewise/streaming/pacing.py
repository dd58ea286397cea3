"""Strategies for advancing the watermark, based on the input read so far and the known backlog.

Each micro-batch is summarised per *lane*, a unit of input such as a file or a partition. A
strategy derives a watermark from that summary and keeps its state in a dict that is saved as JSON
with each micro-batch. All times are whole seconds since the epoch.
"""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise import schemas
from panewise.functions import times
from panewise.sources.tables import EventFeed
from panewise.sources.topics import KafkaTopic, PartitionedTopic, Topic
from panewise.streaming.closing import WatermarkSource, WindowClosePolicy


class LaneProgress(NamedTuple):
    """The number of timestamped rows in a lane, and their latest timestamp."""

    nr_rows: int
    newest: int


class WatermarkStrategy:
    """Uses the latest timestamp seen as the watermark, for sources that are always read in full."""

    def lane(self) -> Column:
        """Return an expression that identifies a row's lane."""
        return F.lit("")

    def advance(
        self, lane_progress: Mapping[str, LaneProgress], state: dict
    ) -> int | None:
        """Update ``state`` from a micro-batch and return the time up to which input is complete."""
        timestamps = [
            progress.newest for progress in lane_progress.values()
        ] + state.get("newest", [])
        state["newest"] = sorted(timestamps)[-1:]
        return max(timestamps, default=None)


@dataclass
class SlowestPartitionStrategy(WatermarkStrategy):
    """Follows the slowest partition, for sources whose partitions are each in publish order.

    The watermark does not advance until every ``expected`` partition has delivered a message.
    """

    partition: Column
    expected: Callable[[], Iterable[int]] = tuple

    def lane(self) -> Column:
        return self.partition.cast("string")

    def advance(
        self, lane_progress: Mapping[str, LaneProgress], state: dict
    ) -> int | None:
        for lane, progress in lane_progress.items():
            state[lane] = max(progress.newest, state.get(lane, progress.newest))
        if any(str(partition_id) not in state for partition_id in self.expected()):
            return None
        return min(state.values(), default=None)


@dataclass
class FileBacklogStrategy(WatermarkStrategy):
    """Keeps the watermark from passing unread files, for rate-limited sources read oldest first.

    The earliest publish time of each pending file is looked up once per job run.
    """

    all_rows: Callable[[], DataFrame]
    _waiting: dict[str, int] = field(default_factory=dict)

    def lane(self) -> Column:
        mtime = F.unix_micros("_metadata.file_modification_time")
        return F.concat_ws(" ", mtime, "_metadata.file_path")

    def advance(
        self, lane_progress: Mapping[str, LaneProgress], state: dict
    ) -> int | None:
        processed_files = {*lane_progress, *state.get("last_files", [])}
        latest_mtime = max(map(_parse_write_time, processed_files), default=0)
        state["last_files"] = sorted(
            lane for lane in processed_files if _parse_write_time(lane) == latest_mtime
        )
        scan_from = max([latest_mtime, *map(_parse_write_time, self._waiting)])
        known_files = [
            lane
            for lane in (*processed_files, *self._waiting)
            if _parse_write_time(lane) == scan_from
        ]
        is_recent = F.col("_metadata.file_modification_time") >= F.timestamp_micros(
            F.lit(scan_from)
        )
        new_files_df = self.all_rows().filter(
            is_recent & ~self.lane().isin(known_files)
        )
        min_publish_times = (
            new_files_df.groupBy(self.lane())
            .agg(F.min(F.unix_seconds("publish_time")))
            .collect()
        )
        self._waiting = {
            lane: publish_time
            for lane, publish_time in [*self._waiting.items(), *min_publish_times]
            if publish_time is not None
            and lane not in processed_files
            and _parse_write_time(lane) >= latest_mtime
        }
        latest_seen = super().advance(lane_progress, state)
        return (
            None if latest_seen is None else min([latest_seen, *self._waiting.values()])
        )


@dataclass
class OutlierTolerantStrategy(WatermarkStrategy):
    """Uses the latest event time that is not an outlier, to tolerate producer clock skew.

    Event times are grouped into buckets of ``gap`` seconds. The watermark starts at the bucket of
    the median recent event and advances up to the first empty bucket, so it crosses a gap only
    once most events have.
    """

    gap: int

    def lane(self) -> Column:
        return times.units_since_epoch(F.col("event_time"), self.gap).cast("string")

    def advance(
        self, lane_progress: Mapping[str, LaneProgress], state: dict
    ) -> int | None:
        buckets = {
            bucket: LaneProgress(*progress)
            for bucket, *progress in state.get("spans", [])
        }
        for lane, progress in lane_progress.items():
            previous = buckets.get(int(lane), LaneProgress(0, progress.newest))
            buckets[int(lane)] = LaneProgress(
                previous.nr_rows + progress.nr_rows,
                max(previous.newest, progress.newest),
            )
        if not buckets:
            return None
        cumulative_counts = list(
            accumulate(buckets[bucket].nr_rows for bucket in sorted(buckets))
        )
        current_bucket = next(
            bucket
            for bucket, n in zip(sorted(buckets), cumulative_counts)
            if 2 * n >= cumulative_counts[-1]
        )
        while current_bucket + 1 in buckets:
            current_bucket += 1
        # Evict outliers whenever the current bucket changes, so they never add up to a majority.
        last_retained = (
            max(buckets) if current_bucket == state.get("now") else current_bucket
        )
        state["spans"] = [
            [bucket, *progress]
            for bucket, progress in buckets.items()
            if current_bucket - 1 <= bucket <= last_retained
        ]
        state["now"] = current_bucket
        return buckets[current_bucket].newest


def select_watermark_strategy(
    spark: SparkSession, source: Topic | EventFeed, closing: WindowClosePolicy
) -> WatermarkStrategy:
    """Return a strategy under which input known to be in ``source`` cannot become late."""
    if closing.clock == WatermarkSource.EVENT_TIME:
        return OutlierTolerantStrategy(closing.stray_gap)
    if isinstance(source, PartitionedTopic):
        return SlowestPartitionStrategy(
            source.partition(), lambda: source.partitions(spark)
        )
    if source.read_limit is None or closing.clock == WatermarkSource.STANDING:
        return WatermarkStrategy()
    if isinstance(source, KafkaTopic):
        return SlowestPartitionStrategy(source.partition())
    return FileBacklogStrategy(
        lambda: spark.read.schema(schemas.ENVELOPE_SCHEMA).parquet(source.path)
    )


def _parse_write_time(lane: str) -> int:
    return int(lane.partition(" ")[0])
