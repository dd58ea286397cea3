"""Batch version of the streaming client metrics job, used to backfill or rebuild history."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from panewise import schemas
from panewise.operators import checks, metrics
from panewise.operators.metrics import CLIENT_KEYS
from panewise.operators.windows import DEFAULT_GRID, WindowGrid, aggregate_windows
from panewise.sources.lines import read_lines
from panewise.sources.partitioned_table import PartitionedTable
from panewise.sources.quarantine import LINE_CONTEXT_COLUMNS, screened


def get_history_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the client metrics table, partitioned by ``window_day``."""
    schema = schemas.build_schema(
        schemas.CLIENT_METRICS_SCHEMA, window_day=schemas.DATE
    )
    return PartitionedTable(spark, path, schema, "window_day")


def backfill_client_metrics(
    spark: SparkSession,
    input_pattern: str,
    table_path: str,
    grid: WindowGrid = DEFAULT_GRID,
    quarantine: str | None = None,
    days: tuple[date, date] | None = None,
) -> None:
    """Compute client metrics from event files and overwrite the affected daily partitions.

    No event is treated as late, and other partitions are left unchanged. A day's files also
    contain late-arriving events from earlier days, which would overwrite those partitions with
    partial data. To rebuild a date range, pass its first and last day as ``days`` and include
    every file that may contain events for that range.
    """
    validated_df = checks.check_deliveries(read_lines(spark, input_pattern), "raw_line")
    with screened(
        validated_df, metrics.DELIVERY_COLUMNS, LINE_CONTEXT_COLUMNS, quarantine
    ) as events_df:
        deliveries_df = events_df.filter(metrics.is_measurable_delivery())
        windows_df = aggregate_windows(
            deliveries_df, grid, CLIENT_KEYS, metrics.delivery_measures()
        )
        metrics_df = windows_df.select(
            *CLIENT_KEYS, *metrics.delivery_metric_columns(), grid.date(), grid.day()
        )
        if days is not None:
            metrics_df = metrics_df.filter(F.col("window_day").between(*days))
        get_history_table(spark, table_path).replace_partitions(metrics_df)
