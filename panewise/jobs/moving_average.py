"""Batch job that writes the moving average delivery time of raw events as JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise import schemas
from panewise.operators import checks, measures, metrics
from panewise.operators.windows import DEFAULT_GRID, WindowGrid, aggregate_windows
from panewise.sources.lines import read_lines, write_json_lines
from panewise.sources.quarantine import LINE_CONTEXT_COLUMNS, screened


def write_moving_average(
    spark: SparkSession,
    input_pattern: str,
    output_path: str,
    grid: WindowGrid = DEFAULT_GRID,
    quarantine: str | None = None,
) -> DataFrame:
    """Write and return ``date`` and ``average_delivery_time`` for every non-empty window.

    Failed and canceled events are included. The output is unordered and overwrites any previous
    output. An invalid line fails the job unless ``quarantine`` is set.
    """
    validated_df = checks.check_durations(read_lines(spark, input_pattern), "raw_line")
    with screened(
        validated_df, ["event_time", "duration"], LINE_CONTEXT_COLUMNS, quarantine
    ) as events_df:
        averages_df = metrics.compute_moving_average(events_df, grid).select(
            schemas.MOVING_AVERAGE_SCHEMA.names
        )
        return write_json_lines(averages_df, output_path)


def write_combined_average(
    lines_df: DataFrame,
    messages_df: DataFrame,
    output_path: str,
    grid: WindowGrid = DEFAULT_GRID,
    quarantine: str | None = None,
) -> DataFrame:
    """Write one moving average over file lines and topic messages, with event counts per source.

    Events present in both sources count twice. Invalid records are quarantined with their source.
    """
    file_df = lines_df.filter(~checks.is_blank()).selectExpr(
        "'file' AS intake", "file_name AS origin", "binary(raw_line) AS payload"
    )
    topic_df = messages_df.selectExpr(
        "'topic' AS intake", "string(message_id) AS origin", "payload"
    )
    combined_df = file_df.unionByName(topic_df)
    validated_df = checks.check_durations(combined_df, "payload")
    source_counts = [
        measures.count("nr_file_events", F.col("intake") == "file"),
        measures.count("nr_topic_events", F.col("intake") == "topic"),
    ]
    event_columns = ["intake", "event_time", "duration"]
    with screened(
        validated_df, event_columns, combined_df.columns, quarantine
    ) as events_df:
        windows_df = aggregate_windows(
            events_df, grid, (), [*source_counts, *metrics.duration_measures()]
        )
        averages_df = windows_df.select(
            grid.date(), "nr_file_events", "nr_topic_events", metrics.mean_duration()
        )
        return write_json_lines(averages_df, output_path)
