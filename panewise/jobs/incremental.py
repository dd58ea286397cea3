"""Incrementally update a moving-average table as new event files arrive."""

from pyspark.sql import DataFrame, SparkSession

from panewise.operators import checks
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.sources.lines import stream_lines
from panewise.sources.quarantine import LINE_CONTEXT_COLUMNS, screened
from panewise.sources.window_table import moving_average_table
from panewise.streaming.runner import RunConfig, StopCondition, run_foreach_batch


def load_new_files(
    spark: SparkSession,
    input_pattern: str,
    table_path: str,
    grid: WindowGrid = DEFAULT_GRID,
    quarantine: str | None = None,
    files_per_load: int | None = None,
) -> None:
    """Merge all unprocessed files into the table, then stop.

    Each batch's file names are checkpointed in the table's ``_loads`` directory before the batch
    starts, so a file is never picked up by a later batch. An interrupted batch is retried with the
    same files and batch ID, which the table uses to avoid double counting.
    """
    table = moving_average_table(spark, table_path, grid)
    run_config = RunConfig(f"{table_path}/_loads", StopCondition.CAUGHT_UP)
    table.claim(run_config.identity(spark))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        with screened(
            batch_df,
            ["event_time", "duration"],
            LINE_CONTEXT_COLUMNS,
            quarantine,
            batch_id,
        ) as events_df:
            table.add(events_df, batch_id)

    validated_df = checks.check_durations(
        stream_lines(spark, input_pattern, files_per_load), "raw_line"
    )
    run_foreach_batch(validated_df, merge_batch, run_config)
