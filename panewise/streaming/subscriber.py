"""Consumers of the metrics topic: pass-through delivery, alerts, and tables of the latest results."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise import schemas
from panewise.functions import times
from panewise.operators import checks, decoding
from panewise.operators.ordering import get_latest_records
from panewise.operators.published import MESSAGE_ORDER_COLUMNS
from panewise.schemas import (
    BIGINT,
    CLIENT_METRICS_SCHEMA,
    DATE,
    DOUBLE,
    ENVELOPE_SCHEMA,
    INT,
    STRING,
)
from panewise.sources import filesystem
from panewise.sources.partitioned_table import PartitionedTable
from panewise.sources.quarantine import MESSAGE_CONTEXT_COLUMNS, screened
from panewise.sources.revised_table import MergeOnReadTable
from panewise.sources.sinks import Sink
from panewise.sources.topics import Topic
from panewise.streaming.copies import deduplicate_within_arrow_batches
from panewise.streaming.relay import StagedBatch, MicroBatchRelay
from panewise.streaming.runner import RunConfig, run_foreach_batch, run_stream

DELIVERY_SCHEMA = schemas.build_schema(
    schemas.build_schema(message_id=BIGINT), CLIENT_METRICS_SCHEMA
)
ALERT_SCHEMA = schemas.build_schema(
    client_name=STRING, date=STRING, message_id=BIGINT, average_delivery_time=DOUBLE
)

# The status board is bucketed so that an update only rewrites the buckets of affected clients.
_NUM_BOARD_BUCKETS = 16
# Sink query names. The one found in the checkpoint identifies a subscription as direct or staged.
_DIRECT, _STAGED = "direct", "deliveries"


def deliver_metrics(
    spark: SparkSession,
    source: Topic,
    sink: Sink,
    run: RunConfig,
    quarantine: str | None = None,
    view: Callable[[DataFrame], None] | None = None,
    direct: bool = False,
) -> None:
    """Decode every message and write it to the sink with its ID, without merging or filtering.

    The checkpoint holds the subscription state. Offsets are committed only after the rows reach
    the sink, so a restart resumes from the first unacknowledged message.
    ``view`` is called with each micro-batch before it is written to the sink.

    A ``direct`` subscription writes decoded rows straight to the sink, without staging and
    re-reading them, and does not support ``quarantine`` or ``view``. An existing subscription
    keeps the mode it was started in, regardless of ``direct``.
    """
    decoded_df = decoding.decode(
        source.subscribe(spark), "payload", CLIENT_METRICS_SCHEMA
    )
    checked_df = checks.check_encoding(decoded_df, "payload")
    has_direct_checkpoint = filesystem.exists(spark, f"{run.checkpoint}/{_DIRECT}")
    has_staged_checkpoint = filesystem.exists(spark, f"{run.checkpoint}/{_STAGED}")
    if has_direct_checkpoint or (direct and not has_staged_checkpoint):
        if quarantine is not None or view is not None:
            raise ValueError(
                f"{run.checkpoint} is direct, and cannot have a quarantine or a view"
            )
        with screened(
            checked_df, DELIVERY_SCHEMA.names, MESSAGE_CONTEXT_COLUMNS, quarantine
        ) as valid_df:
            run_stream(spark, _DIRECT, sink.writer(valid_df), run)
        return

    def stage_batch(batch_df: DataFrame, staged_batch: StagedBatch) -> None:
        batch_id = staged_batch.number
        is_reused = view is not None
        with screened(
            batch_df,
            DELIVERY_SCHEMA.names,
            MESSAGE_CONTEXT_COLUMNS,
            quarantine,
            batch_id,
            is_reused,
        ) as valid_df:
            valid_df.write.parquet(staged_batch.rows)
            if view is not None:
                view(valid_df)

    relay = MicroBatchRelay(spark, run)
    relay.carry(
        checked_df, stage_batch, _STAGED, sink.writer(relay.rows(DELIVERY_SCHEMA))
    )


def send_slow_alerts(
    spark: SparkSession,
    source: Topic,
    sink: Sink,
    run: RunConfig,
    threshold: float = 60,
) -> None:
    """Send one alert per client and window whose average delivery time exceeds ``threshold``.

    A result can be redelivered arbitrarily late, so every alert's deduplication key stays in the
    state store indefinitely. Malformed messages do not trigger alerts.
    """
    payload_schema = schemas.select_fields(
        CLIENT_METRICS_SCHEMA, "client_name", "date", "average_delivery_time"
    )
    slow_df = (
        decoding.decode_results(source.subscribe(spark), "payload", payload_schema)
        .filter(
            F.isnotnull("window_end") & (F.col("average_delivery_time") > threshold)
        )
        .select(ALERT_SCHEMA.names)
    )
    dedup_keys = ["client_name", "date"]
    alerts_df = deduplicate_within_arrow_batches(slow_df, dedup_keys).dropDuplicates(
        dedup_keys
    )
    run_stream(spark, "alerts", sink.writer(alerts_df), run)


def current_metrics_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the table of the latest result per client and window, partitioned by day."""
    schema = schemas.build_schema(
        CLIENT_METRICS_SCHEMA, ENVELOPE_SCHEMA, window_day=DATE
    )
    base_table = PartitionedTable(spark, path, schema, "window_day")
    return _build_latest_wins_table(
        base_table, ["client_name", "date"], MESSAGE_ORDER_COLUMNS
    )


def keep_current_metrics(
    spark: SparkSession,
    source: Topic,
    path: str,
    run: RunConfig,
    quarantine: str | None = None,
) -> None:
    """Upsert the latest published result per client and window into the current metrics table."""
    window_day = times.utc_day(F.col("window_end"))
    _upsert_stream(
        source, current_metrics_table(spark, path), window_day, run, quarantine
    )


def status_board_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return the status board table: one row per client, hash-partitioned by client name."""
    schema = schemas.build_schema(CLIENT_METRICS_SCHEMA, ENVELOPE_SCHEMA, bucket=INT)
    base_table = PartitionedTable(spark, path, schema, "bucket")
    return _build_latest_wins_table(
        base_table, ["client_name"], ["date", *MESSAGE_ORDER_COLUMNS]
    )


def keep_status_board(
    spark: SparkSession,
    source: Topic,
    path: str,
    run: RunConfig,
    quarantine: str | None = None,
) -> None:
    """Upsert the result of each client's most recent window into the status board table."""
    bucket = F.pmod(F.xxhash64("client_name"), F.lit(_NUM_BOARD_BUCKETS)).cast(INT)
    _upsert_stream(source, status_board_table(spark, path), bucket, run, quarantine)


def _build_latest_wins_table(
    base_table: PartitionedTable, keys: Sequence[str], order_by: Sequence[str]
) -> MergeOnReadTable:
    """Build a table that keeps the latest record per key.

    Existing rows are ranked together with updates, so duplicates and arrival order do not matter.
    """
    group_keys = [*keys, base_table.partition]
    return MergeOnReadTable(
        base_table,
        keys,
        lambda existing_df, updates_df: get_latest_records(
            existing_df.unionByName(updates_df), group_keys, order_by
        ),
    )


def _upsert_stream(
    source: Topic,
    table: MergeOnReadTable,
    partition_expr: Column,
    run: RunConfig,
    quarantine: str | None,
) -> None:
    def upsert_batch(batch_df: DataFrame, load_id: int) -> None:
        with screened(
            batch_df,
            table.base.schema.names,
            MESSAGE_CONTEXT_COLUMNS,
            quarantine,
            load_id,
        ) as valid_df:
            table.add(table.merge(valid_df.limit(0), valid_df))

    checked_df = checks.validate_dated_metrics(source.subscribe(table.base.spark))
    run_foreach_batch(
        checked_df.withColumn(table.base.partition, partition_expr), upsert_batch, run
    )
