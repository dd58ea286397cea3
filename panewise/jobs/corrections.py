"""Correct stored on-time client metrics with late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise import schemas
from panewise.operators import lateness, metrics
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.sources.partitioned_table import PartitionedTable

_MERGE_KEYS = ("client_name", "date", "window_day")


def get_corrected_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the day-partitioned metrics table; ``merge_action`` records each row's correction."""
    schema = schemas.build_schema(
        schemas.CLIENT_METRICS_SCHEMA,
        merge_action=schemas.STRING,
        window_day=schemas.DATE,
    )
    return PartitionedTable(spark, path, schema, "window_day")


def store_on_time_metrics(
    events_df: DataFrame,
    path: str,
    grid: WindowGrid = DEFAULT_GRID,
    allowed_lateness: int = 0,
) -> None:
    """Write the metrics the streaming job would emit, with every row marked ``unchanged``."""
    metrics_df = _build_metric_rows(
        lateness.aggregate_on_time_windows(events_df, grid, allowed_lateness),
        grid,
        "unchanged",
    )
    get_corrected_table(events_df.sparkSession, path).replace_partitions(metrics_df)


def merge_late_events(
    events_df: DataFrame,
    path: str,
    grid: WindowGrid = DEFAULT_GRID,
    allowed_lateness: int = 0,
) -> None:
    """Recompute the windows affected by late events and upsert them into the table.

    ``events_df`` must contain all events for those windows, since rounded metrics cannot be updated
    incrementally. Corrected rows are marked ``inserted`` or ``updated``. The merge is idempotent.
    """
    recomputed_df = _build_metric_rows(
        lateness.aggregate_missed_windows(events_df, grid, allowed_lateness),
        grid,
        "inserted",
    )
    get_corrected_table(events_df.sparkSession, path).upsert(
        recomputed_df, _MERGE_KEYS, _merge_corrections
    )


def _build_metric_rows(
    windows_df: DataFrame, grid: WindowGrid, action: str
) -> DataFrame:
    merge_action = F.lit(action).alias("merge_action")
    return windows_df.select(
        "client_name",
        *metrics.delivery_metric_columns(),
        grid.date(),
        merge_action,
        grid.day()
    )


def _merge_corrections(stored: DataFrame, complete: DataFrame) -> DataFrame:
    old, new = F.col("old"), F.col("new")
    join_condition = [old[key].eqNullSafe(new[key]) for key in _MERGE_KEYS]
    joined_df = stored.select(F.struct(*stored.columns).alias("old")).join(
        complete.select(F.struct(*stored.columns).alias("new")), join_condition, "full"
    )
    updated_row = new.withField("merge_action", F.lit("updated"))
    merged_row = F.when(new["nr_events"] > old["nr_events"], updated_row).otherwise(
        F.coalesce(old, new)
    )
    return joined_df.select(merged_row.alias("row")).select("row.*")
