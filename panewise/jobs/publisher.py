"""Publish stored events to the event topic."""

from pyspark.sql import DataFrame

from panewise.operators.decoding import to_event_records
from panewise.sources.topics import Topic


def publish_events(events_df: DataFrame, topic: Topic) -> None:
    """Publish each event, without validation, as a UTF-8 JSON message with explicit nulls.

    The job fails if any message cannot be sent.
    """
    topic.send(to_event_records(events_df))
