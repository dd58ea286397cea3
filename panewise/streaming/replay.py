"""Replays stored events through the streaming pipeline: publisher, client metrics and subscriber."""

import uuid

from pyspark.sql import DataFrame

from panewise import schemas
from panewise.jobs.publisher import publish_events
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.sources import filesystem
from panewise.sources.sinks import TableSink
from panewise.sources.topics import FolderTopic
from panewise.streaming.client_metrics import send_topic_metrics
from panewise.streaming.closing import WatermarkSource, WindowClosePolicy
from panewise.streaming.runner import RunConfig, StopCondition
from panewise.streaming.subscriber import deliver_metrics


def replay_events(
    events: DataFrame, folder: str, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Replay events through both topics and return the metrics that the subscriber received.

    No replayed event is treated as late. Topics, checkpoints and the quarantine for invalid
    deliveries are stored in ``folder``. Rerunning with the same folder resumes every stage.
    """
    spark = events.sparkSession
    event_topic = _publish_once(events, folder)
    metrics_topic = FolderTopic(f"{folder}/metrics_topic")
    subscriber_sink = TableSink(f"{folder}/received")
    send_topic_metrics(
        spark,
        event_topic,
        metrics_topic,
        RunConfig(f"{folder}/metrics_checkpoint", StopCondition.DRAINED),
        grid,
        WindowClosePolicy(WatermarkSource.STANDING),
        quarantine=f"{folder}/quarantine",
    )
    subscriber_config = RunConfig(f"{folder}/subscription", StopCondition.CAUGHT_UP)
    deliver_metrics(
        spark, metrics_topic, subscriber_sink, subscriber_config, direct=True
    )
    return subscriber_sink.records(spark, schemas.CLIENT_METRICS_SCHEMA)


def _publish_once(events: DataFrame, folder: str) -> FolderTopic:
    """Publish idempotently: each attempt uses a new topic, recorded for reuse only on success."""
    spark = events.sparkSession
    topic_name = filesystem.read_text(spark, f"{folder}/published")
    if not topic_name:
        topic_name = f"event_topic-{uuid.uuid4().hex}"
        publish_events(events, FolderTopic(f"{folder}/{topic_name}"))
        filesystem.write_file_atomically(spark, folder, "published", topic_name)
    return FolderTopic(f"{folder}/{topic_name}")
