"""Windowed queries over all stored events, regardless of client or outcome."""

from pyspark.sql import DataFrame, SparkSession

from panewise.functions.times import DAY, HOUR, MINUTE
from panewise.operators import metrics, series, sketches, windows
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.plans import sql_parts as sql
from panewise.sources.tables import read_events


def global_window_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute count, total and mean duration over ten-minute windows sliding every minute."""
    return metrics.compute_window_totals(read_events(spark, folder))


GLOBAL_WINDOW_TOTALS_SQL = sql.window_totals_query(sql.STORED_EVENTS)


def assign_sliding_windows(spark: SparkSession, folder: str) -> DataFrame:
    """List each event's ten sliding windows, to trace a published metric to its source events."""
    columns = ["translation_id", "client_name", "event_name", "event_time"]
    return windows.list_event_windows(
        read_events(spark, folder).select(columns), DEFAULT_GRID
    )


ASSIGN_SLIDING_WINDOWS_SQL = f"""
    SELECT translation_id, client_name, event_name, event_time,
        window_end - INTERVAL 600 SECOND AS window_start, window_end, date
    FROM {sql.explode_windows(sql.STORED_EVENTS)}"""


def tumbling_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean duration over ten-minute tumbling windows."""
    return metrics.compute_moving_average(
        read_events(spark, folder), WindowGrid(600, 600)
    )


TUMBLING_WINDOW_AVERAGE_SQL = sql.moving_average_query(sql.STORED_EVENTS, 600, 600)


def uneven_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean duration over partially overlapping 100-second windows sliding every minute."""
    return metrics.compute_moving_average(
        read_events(spark, folder), WindowGrid(100, MINUTE)
    )


UNEVEN_WINDOW_AVERAGE_SQL = sql.moving_average_query(sql.STORED_EVENTS, 100, MINUTE)


def gapped_window_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean duration for every other minute, excluding events between windows."""
    return metrics.compute_moving_average(
        read_events(spark, folder), WindowGrid(MINUTE, 2 * MINUTE)
    )


GAPPED_WINDOW_AVERAGE_SQL = sql.moving_average_query(
    sql.STORED_EVENTS, MINUTE, 2 * MINUTE
)


def day_long_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean duration over 24-hour windows sliding every minute."""
    return metrics.compute_moving_average(
        read_events(spark, folder), WindowGrid(DAY, MINUTE)
    )


DAY_LONG_MOVING_AVERAGE_SQL = f"""
    WITH minutes AS (
        SELECT date_trunc('minute', event_time) AS event_time, count(*) AS n, sum(duration) AS total
        FROM {sql.filter_timed_events(sql.STORED_EVENTS)} GROUP BY ALL)
    SELECT date, sum(n)::BIGINT AS nr_events, sum(total) / sum(n) AS average_delivery_time
    FROM {sql.explode_windows("minutes", DAY, MINUTE)} GROUP BY date"""


def gap_filled_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the moving average for every minute of each day with events, for charting."""
    return series.compute_gap_filled_average(read_events(spark, folder))


GAP_FILLED_MOVING_AVERAGE_SQL = f"""
    WITH days AS (SELECT DISTINCT event_time::DATE AS day FROM {sql.filter_timed_events(sql.STORED_EVENTS)}),
    calendar AS (
        SELECT {sql.format_date("day + to_minutes(unnest(range(1, 1441)))")} AS date FROM days)
    SELECT date, coalesce(nr_events, 0) AS nr_events, average_delivery_time
    FROM calendar LEFT JOIN ({sql.moving_average_query(sql.STORED_EVENTS)}) USING (date)"""


def approx_duration_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p95 and p99 duration per sliding window, within 1% rank error."""
    ranks = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return sketches.estimate_duration_percentiles(read_events(spark, folder), ranks)


def approx_distinct_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clients and translations in one-hour windows sliding every five minutes."""
    return sketches.estimate_distinct_counts(
        read_events(spark, folder), WindowGrid(HOUR, 5 * MINUTE)
    )
