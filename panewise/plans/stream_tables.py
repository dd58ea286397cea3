"""Queries for the streaming jobs that maintain a table from the stored event topic or feed."""

from pyspark.sql import DataFrame, SparkSession

from panewise.functions.times import HOUR
from panewise.operators.windows import WindowGrid
from panewise.plans import sql_parts as sql
from panewise.plans.staging import open_event_feed, open_event_topic, make_run_config
from panewise.schemas import MOVING_AVERAGE_SCHEMA
from panewise.session import new_shared_path
from panewise.sources import window_table
from panewise.sources.topics import FolderTopic
from panewise.streaming import archive, dead_letters, revisions
from panewise.streaming.silences import InactivityLog


def stream_archive_events(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the event topic to a typed table partitioned by day, deduplicating messages."""
    work_dir = new_shared_path(spark, "archive")
    table_path = f"{work_dir}/table"
    archive.archive_events(
        spark,
        open_event_topic(spark, folder),
        table_path,
        make_run_config(work_dir),
        f"{work_dir}/quarantine",
    )
    return archive.archive_table(spark, table_path).read()


STREAM_ARCHIVE_EVENTS_SQL = f"""
    SELECT DISTINCT message_id, publish_time, publish_time::DATE AS publish_day, event_time,
        translation_id, source_language, target_language, client_name, event_name, nr_words,
        duration
    FROM {sql.TOPIC_EVENTS} WHERE document IS NOT NULL"""


def stream_dead_letters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages that would fail the strict streaming job, with reason and hex payload."""
    work_dir = new_shared_path(spark, "dead-letters")
    dlq_topic = FolderTopic(f"{work_dir}/dead_letters")
    dead_letters.route_dead_letters(
        spark, open_event_topic(spark, folder), dlq_topic, make_run_config(work_dir)
    )
    return dead_letters.read_dead_letters(spark, dlq_topic.path).selectExpr(
        "message_id", "publish_time", "reason", "hex(payload) AS payload_hex"
    )


STREAM_DEAD_LETTERS_SQL = f"""
    SELECT message_id, publish_time,
        CASE WHEN text IS NULL THEN 'bad_utf8'
            WHEN document IS NULL THEN 'not_json_object'
            WHEN event_name IS NULL THEN 'no_event_name'
            WHEN event_name <> 'translation_delivered' THEN NULL
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN nr_words IS NULL THEN 'bad_nr_words'
            WHEN duration IS NULL THEN 'bad_duration'
            WHEN duration = 0 THEN 'zero_duration' END AS reason,
        hex(payload) AS payload_hex
    FROM {sql.TOPIC_EVENTS} WHERE reason IS NOT NULL"""


def stream_client_metrics_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert client metrics into a table, including events that arrive arbitrarily late."""
    work_dir = new_shared_path(spark, "revised-metrics")
    table_path = f"{work_dir}/table"
    revisions.revise_client_metrics(
        spark,
        open_event_topic(spark, folder),
        table_path,
        make_run_config(work_dir),
        quarantine=f"{work_dir}/quarantine",
    )
    return window_table.client_metrics_table(spark, table_path).read()


STREAM_CLIENT_METRICS_UPSERT_SQL = sql.delivery_metrics_query(sql.TOPIC_EVENTS)


def stream_global_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the batch job's moving average incrementally from the event topic."""
    work_dir = new_shared_path(spark, "revised-average")
    table_path = f"{work_dir}/table"
    revisions.revise_moving_average(
        spark,
        open_event_topic(spark, folder),
        table_path,
        make_run_config(work_dir),
        quarantine=f"{work_dir}/quarantine",
    )
    return (
        window_table.moving_average_table(spark, table_path)
        .read()
        .select(MOVING_AVERAGE_SCHEMA.names)
    )


STREAM_GLOBAL_MOVING_AVERAGE_SQL = f"""
    SELECT date, average_delivery_time FROM ({sql.moving_average_query(sql.TOPIC_EVENTS)})"""


def stream_approx_client_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each client's hourly low-percentile and median speed, both robust to outliers."""
    work_dir = new_shared_path(spark, "client-speeds")
    table_path = f"{work_dir}/table"
    hourly_grid = WindowGrid(HOUR, HOUR)
    revisions.update_client_speeds(
        open_event_feed(folder).subscribe(spark),
        table_path,
        make_run_config(work_dir),
        hourly_grid,
    )
    return window_table.client_speed_table(spark, table_path, hourly_grid).read()


def stream_client_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each client's inactivity periods longer than one hour, including ongoing ones."""
    work_dir = new_shared_path(spark, "silences")
    inactivity_log = InactivityLog(spark, f"{work_dir}/table")
    inactivity_log.follow(
        open_event_feed(folder).subscribe(spark), make_run_config(work_dir)
    )
    return inactivity_log.read()


STREAM_CLIENT_SILENCES_SQL = f"""
    SELECT client_name, silent_from, resumed_at, micros // 1000000 AS silent_seconds
    FROM (
        SELECT client_name, publish_time AS silent_from,
            lead(publish_time) OVER (PARTITION BY client_name ORDER BY publish_time) AS resumed_at,
            epoch_us(coalesce(resumed_at, max(publish_time) OVER ())) - epoch_us(publish_time)
                AS micros
        FROM (SELECT DISTINCT client_name, publish_time FROM {sql.STORED_EVENTS}))
    WHERE micros > 3600000000"""
