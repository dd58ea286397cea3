"""Starts, monitors and stops a job's streaming queries."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panewise.session import default_settings, is_local_mode
from panewise.sources import filesystem
from panewise.sources.tables import create_file_stream_reader

# RocksDB keeps state on executor disks rather than on the heap, and only changelogs are uploaded.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, the default checkpoint file manager spawns several shell commands per rename.
LOCAL_MODE_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Seconds since the epoch, close to the maximum timestamp that Spark can represent.
_MAX_EPOCH_SECONDS = 9 * 10**12
_POLL_INTERVAL_SECONDS = 1


class StopCondition(StrEnum):
    """Determines when a streaming job returns."""

    # Keep running until the job is stopped or fails.
    STOPPED = "stopped"
    # Process one micro-batch, and leave the remaining input and open windows for the next run.
    ONE_BATCH = "one-batch"
    # Process all available input, and keep open windows for the next run.
    CAUGHT_UP = "caught-up"
    # Process all available input and close all windows. Use only when no more input will arrive.
    DRAINED = "drained"


@dataclass(frozen=True)
class RunConfig:
    """Runtime configuration for a streaming job.

    ``checkpoint`` is a shared directory for source offsets and window state; a job restarted with
    the same directory resumes. ``quiet_seconds`` is how long a published message may take to
    become readable: a topic with no new messages is considered complete up to that long ago.
    """

    checkpoint: str
    until: StopCondition = StopCondition.STOPPED
    trigger_seconds: int = 10
    quiet_seconds: int = 60

    def identity(self, spark: SparkSession) -> str:
        """Get or create the checkpoint's unique ID, which is stored in it and so survives a move."""
        checkpoint_id = filesystem.read_text(spark, f"{self.checkpoint}/_identity")
        if not checkpoint_id:
            checkpoint_id = f"checkpoint {uuid.uuid4().hex}"
            filesystem.write_file_atomically(
                spark, self.checkpoint, "_identity", checkpoint_id
            )
        return checkpoint_id


class Heartbeat:
    """A secondary input that advances a windowed job's watermark while the source is idle.

    Spark triggers a micro-batch only when there are new rows. Heartbeats supply those rows, and
    are stored as small files in the checkpoint directory so a retried micro-batch sees the same ones.
    """

    def __init__(self, spark: SparkSession, run: RunConfig) -> None:
        self._spark = spark
        self._folder = f"{run.checkpoint}/heartbeat"
        self._quiet_seconds = run.quiet_seconds
        self._last = -math.inf
        filesystem.make_dirs(spark, self._folder)
        if run.until != StopCondition.DRAINED and self._has_beat(_MAX_EPOCH_SECONDS):
            raise ValueError(
                f"the job at {run.checkpoint} was drained; use a new checkpoint"
            )

    def stream(self) -> DataFrame:
        """Return the heartbeat stream, with epoch seconds in the ``beat`` column."""
        return (
            create_file_stream_reader(self._spark)
            .text(self._folder)
            .selectExpr("bigint(value) AS beat")
        )

    def beat_if_idle(self, query: StreamingQuery) -> None:
        """Advance the watermark if the query's last trigger found no input.

        No heartbeat is sent while the job is processing a backlog, as it would make that data late.
        """
        progress = query.lastProgress
        if progress is None or "addBatch" in progress.durationMs:
            return
        complete_until = (
            int(datetime.fromisoformat(progress.timestamp).timestamp())
            - self._quiet_seconds
        )
        if complete_until >= self._last + self._quiet_seconds:
            self._beat(complete_until)

    def end_time(self) -> None:
        """Send a final heartbeat that advances the watermark past every window."""
        self._beat(_MAX_EPOCH_SECONDS)

    def _has_beat(self, seconds: int) -> bool:
        return filesystem.exists(self._spark, f"{self._folder}/{seconds}")

    def _beat(self, seconds: int) -> None:
        if not self._has_beat(seconds):
            filesystem.write_file_atomically(
                self._spark, self._folder, str(seconds), str(seconds)
            )
        self._last = seconds


def run_stream(
    spark: SparkSession,
    name: str,
    writer: DataStreamWriter,
    run: RunConfig,
    on_poll: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Run a streaming query in the checkpoint subdirectory ``name``, and raise if it fails.

    ``on_poll`` is called periodically with the running query.
    """
    if run.until in (StopCondition.CAUGHT_UP, StopCondition.DRAINED):
        writer = writer.trigger(availableNow=True)
    else:
        # Avoid Trigger.Once for a single micro-batch, because it ignores the source's read limit.
        interval_seconds = (
            run.trigger_seconds
            if run.until == StopCondition.STOPPED
            else _MAX_EPOCH_SECONDS
        )
        writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
    with _managed_query(spark, name, writer, run) as query:
        while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
            if run.until == StopCondition.ONE_BATCH and query.status[
                "message"
            ].startswith("Waiting"):
                break
            if on_poll is not None:
                on_poll(query)


def run_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    run: RunConfig,
    on_poll: Callable[[StreamingQuery], None] | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID. Both are replayed after a failure."""
    run_stream(
        df.sparkSession,
        "batches",
        df.writeStream.foreachBatch(process_batch),
        run,
        on_poll,
    )


@contextmanager
def following(
    spark: SparkSession, name: str, writer: DataStreamWriter, run: RunConfig
) -> Iterator[StreamingQuery]:
    """Run a downstream query in the background while the ``with`` block produces its input."""
    can_busy_poll = is_local_mode(spark) and run.until != StopCondition.STOPPED
    interval = f"{0 if can_busy_poll else _POLL_INTERVAL_SECONDS} seconds"
    with _managed_query(
        spark, name, writer.trigger(processingTime=interval), run
    ) as query:
        yield query


@contextmanager
def _managed_query(
    spark: SparkSession, name: str, writer: DataStreamWriter, run: RunConfig
) -> Iterator[StreamingQuery]:
    with default_settings(spark, _get_stream_settings(spark)):
        query = writer.start(checkpointLocation=f"{run.checkpoint}/{name}")
    try:
        yield query
    finally:
        query.stop()


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local_mode(spark):
        return STATE_STORE_SETTINGS
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return STATE_STORE_SETTINGS | LOCAL_MODE_SETTINGS | shuffle_settings
