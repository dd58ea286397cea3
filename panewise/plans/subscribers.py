"""Subscriber jobs and batch queries over the stored metrics topic."""

from pyspark.sql import DataFrame, SparkSession

from panewise.operators import published
from panewise.plans import sql_parts as sql
from panewise.plans.staging import open_metrics_topic, make_run_config
from panewise.schemas import CLIENT_METRICS_SCHEMA
from panewise.session import new_shared_path
from panewise.sources.sinks import TableSink
from panewise.sources.tables import read_raw_table
from panewise.sources.topics import FolderTopic
from panewise.streaming import subscriber

_METRICS_SQL = ", ".join(CLIENT_METRICS_SCHEMA.names)


def subscribe_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each parseable metrics message and write it to a table sink with its message ID."""
    work_dir = new_shared_path(spark, "subscription")
    sink = TableSink(f"{work_dir}/delivered")
    subscriber.deliver_metrics(
        spark,
        open_metrics_topic(spark, folder),
        sink,
        make_run_config(work_dir),
        f"{work_dir}/quarantine",
    )
    return sink.records(spark, subscriber.DELIVERY_SCHEMA)


SUBSCRIBE_METRICS_JOB_SQL = f"""
    SELECT message_id, {_METRICS_SQL} FROM {sql.PUBLISHED_METRICS} WHERE document IS NOT NULL"""


def stream_metrics_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest published metrics per client and window, and return the table."""
    work_dir = new_shared_path(spark, "current-metrics")
    table_path = f"{work_dir}/table"
    subscriber.keep_current_metrics(
        spark,
        open_metrics_topic(spark, folder),
        table_path,
        make_run_config(work_dir),
        f"{work_dir}/quarantine",
    )
    return subscriber.current_metrics_table(spark, table_path).read().drop("window_day")


STREAM_METRICS_TABLE_UPSERT_SQL = f"""
    SELECT DISTINCT ON (client_name, date) {_METRICS_SQL}, message_id, publish_time
    FROM {sql.PUBLISHED_METRICS} WHERE window_end IS NOT NULL
    ORDER BY publish_time DESC, message_id DESC"""


def stream_client_status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Build a table with one row per client, holding the metrics of its latest window."""
    work_dir = new_shared_path(spark, "status-board")
    table_path = f"{work_dir}/table"
    subscriber.keep_status_board(
        spark,
        open_metrics_topic(spark, folder),
        table_path,
        make_run_config(work_dir),
        f"{work_dir}/quarantine",
    )
    return (
        subscriber.status_board_table(spark, table_path)
        .read()
        .drop("publish_time", "bucket")
    )


STREAM_CLIENT_STATUS_BOARD_SQL = f"""
    SELECT DISTINCT ON (client_name) {_METRICS_SQL}, message_id
    FROM {sql.PUBLISHED_METRICS} WHERE window_end IS NOT NULL
    ORDER BY date DESC, publish_time DESC, message_id DESC"""


def stream_slow_client_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Emit one alert per client and window whose average delivery time exceeds one minute."""
    work_dir = new_shared_path(spark, "alerts")
    alerts_topic = FolderTopic(f"{work_dir}/alerts")
    subscriber.send_slow_alerts(
        spark,
        open_metrics_topic(spark, folder),
        alerts_topic,
        make_run_config(work_dir),
    )
    return alerts_topic.records(spark, subscriber.ALERT_SCHEMA)


def metrics_hourly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up published windows into hourly metrics per client without double-counting events."""
    return published.compute_hourly_rollup(
        read_raw_table(spark, folder, "metric_messages")
    )


METRICS_HOURLY_ROLLUP_SQL = f"""
    SELECT client_name,
        {sql.format_date("date_trunc('hour', window_end + INTERVAL 50 MINUTE)")} AS hour_end,
        count(*) AS nr_windows, sum(nr_events)::BIGINT AS nr_events,
        sum(total_nr_words)::BIGINT AS total_nr_words,
        min(slowest_translation) AS slowest_translation,
        sum(average_delivery_time * nr_events) / sum(nr_events) AS average_delivery_time
    FROM (
        SELECT DISTINCT ON (client_name, date) * FROM {sql.PUBLISHED_METRICS}
        WHERE nr_events >= 1 AND minute(window_end) % 10 = 0 AND second(window_end) = 0
            AND total_nr_words + slowest_translation + average_delivery_time IS NOT NULL
        ORDER BY publish_time DESC, message_id DESC)
    GROUP BY ALL"""


def metric_publish_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly statistics on the delay between window end and first publication."""
    return published.compute_publish_delays(
        read_raw_table(spark, folder, "metric_messages")
    )


METRIC_PUBLISH_DELAYS_SQL = f"""
    SELECT {sql.format_date("date_trunc('hour', window_end + INTERVAL 3599 SECOND)")} AS hour_end,
        count(*) AS nr_windows, count(*) FILTER (delay > 60) AS nr_overdue,
        avg(delay) AS mean_delay, max(delay) AS max_delay
    FROM (
        SELECT window_end, epoch(min(publish_time) - window_end) AS delay
        FROM {sql.PUBLISHED_METRICS} WHERE window_end IS NOT NULL GROUP BY client_name, window_end)
    GROUP BY ALL"""
