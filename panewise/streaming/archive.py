"""Archive the event topic to a typed table for downstream batch jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions import times
from panewise.operators import checks, decoding
from panewise.schemas import (
    DATE,
    ENVELOPE_SCHEMA,
    EVENT_DETAILS_SCHEMA,
    TIMESTAMP,
    build_schema,
)
from panewise.sources.partitioned_table import PartitionedTable
from panewise.sources.quarantine import MESSAGE_CONTEXT_COLUMNS, screened
from panewise.sources.topics import Topic
from panewise.streaming.runner import RunConfig, run_foreach_batch


def archive_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of decoded messages, partitioned by publish day."""
    schema = build_schema(
        build_schema(ENVELOPE_SCHEMA, publish_day=DATE, event_time=TIMESTAMP),
        EVENT_DETAILS_SCHEMA,
    )
    return PartitionedTable(spark, path, schema, "publish_day")


def archive_events(
    spark: SparkSession,
    source: Topic,
    path: str,
    run: RunConfig,
    quarantine: str | None = None,
) -> None:
    """Archive each JSON object message exactly once, regardless of redeliveries or late arrival.

    Messages are deduplicated against the archive itself, so there is no streaming state to grow
    or expire, and a replayed micro-batch appends only the missing rows.
    """
    table = archive_table(spark, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        columns = table.schema.names
        with screened(
            batch_df,
            columns,
            MESSAGE_CONTEXT_COLUMNS,
            quarantine,
            batch_id,
            reused=True,
        ) as valid_df:
            new_df = valid_df.distinct()
            if table.exists():
                new_df = new_df.join(
                    _filter_archive_by_publish_time(table, valid_df),
                    ENVELOPE_SCHEMA.names,
                    "left_anti",
                )
            table.append(new_df)

    decoded_df = decoding.decode_events(source.subscribe(spark), "payload")
    dated_df = decoded_df.withColumn(
        "publish_day", times.utc_day(F.col("publish_time"))
    )
    run_foreach_batch(checks.check_encoding(dated_df, "payload"), write_batch, run)


def _filter_archive_by_publish_time(
    table: PartitionedTable, messages_df: DataFrame
) -> DataFrame:
    """Return the archived rows within the publish time range of ``messages_df``.

    A redelivered message keeps its publish time, so only this range can contain duplicates.
    """
    publish_micros = F.unix_micros("publish_time")
    bounds = messages_df.agg(F.min(publish_micros), F.max(publish_micros)).first()
    start, end = (F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)
    return table.read().filter(
        F.col("publish_day").between(times.utc_day(start), times.utc_day(end))
        & F.col("publish_time").between(start, end)
    )
