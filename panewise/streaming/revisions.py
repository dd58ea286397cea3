"""Streaming jobs whose windows never close: every event, however late, updates a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panewise.operators import checks, metrics
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.sources import window_table
from panewise.sources.quarantine import MESSAGE_CONTEXT_COLUMNS, screened
from panewise.sources.topics import Topic
from panewise.sources.window_table import WindowAggregateTable
from panewise.streaming.runner import RunConfig, run_foreach_batch


def revise_client_metrics(
    spark: SparkSession,
    source: Topic,
    path: str,
    run: RunConfig,
    grid: WindowGrid = DEFAULT_GRID,
    quarantine: str | None = None,
) -> None:
    """Maintain a client metrics table in which each window appears as soon as it has an event."""
    checked_df = checks.check_deliveries(source.subscribe(spark), "payload")
    table = window_table.client_metrics_table(spark, path, grid)
    _ingest_messages(checked_df, metrics.DELIVERY_COLUMNS, table, run, quarantine)


def revise_moving_average(
    spark: SparkSession,
    source: Topic,
    path: str,
    run: RunConfig,
    grid: WindowGrid = DEFAULT_GRID,
    quarantine: str | None = None,
) -> None:
    """Maintain a moving average table that matches the batch job's output for the same events."""
    checked_df = checks.check_durations(source.subscribe(spark), "payload")
    table = window_table.moving_average_table(spark, path, grid)
    _ingest_messages(checked_df, ["event_time", "duration"], table, run, quarantine)


def update_client_speeds(
    events: DataFrame, path: str, run: RunConfig, grid: WindowGrid
) -> None:
    """Maintain a table of low and median speeds per client from a stream of decoded events."""
    table = window_table.client_speed_table(events.sparkSession, path, grid)
    table.claim(run.identity(table.spark))
    run_foreach_batch(
        events.filter(table.counted).select(*metrics.DELIVERY_COLUMNS), table.add, run
    )


def _ingest_messages(
    checked_df: DataFrame,
    columns: Sequence[str],
    table: WindowAggregateTable,
    run: RunConfig,
    quarantine: str | None,
) -> None:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with screened(
            batch_df, columns, MESSAGE_CONTEXT_COLUMNS, quarantine, batch_id
        ) as valid_df:
            table.add(valid_df, batch_id)

    table.claim(run.identity(table.spark))
    run_foreach_batch(checked_df, write_batch, run)
