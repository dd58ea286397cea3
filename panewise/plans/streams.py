"""Queries that run the publisher and the streaming client metrics job over the stored topics.

Each query returns the emitted records, read back from the target topic or table.
"""

from pyspark.sql import DataFrame, SparkSession

from panewise import schemas
from panewise.functions.json_text import parse_trusted_json
from panewise.functions.times import MINUTE
from panewise.jobs.publisher import publish_events
from panewise.plans import sql_parts as sql
from panewise.plans.staging import (
    append_by_partition,
    append_in_halves,
    open_event_feed,
    open_event_topic,
    stage_two_batch_feed,
    make_run_config,
)
from panewise.session import new_shared_path
from panewise.sources.sinks import TableSink
from panewise.sources.tables import read_events, read_table
from panewise.sources.topics import FolderTopic, PartitionedTopic
from panewise.streaming.client_metrics import (
    get_result_schema,
    send_feed_metrics,
    send_topic_metrics,
)
from panewise.streaming.closing import (
    ON_TIME_POLICY,
    WatermarkSource,
    WindowClosePolicy,
)
from panewise.streaming.replay import replay_events
from panewise.streaming.runner import StopCondition


def publish_events_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored events to the event topic and return each payload with its fields."""
    topic = FolderTopic(new_shared_path(spark, "event-topic"))
    publish_events(read_events(spark, folder), topic)
    payloads_df = topic.read(spark).selectExpr("string(payload) AS payload")
    decoded_df = payloads_df.withColumn(
        "event", parse_trusted_json(payloads_df.payload, schemas.EVENT_SCHEMA)
    )
    return decoded_df.select("payload", "event.*")


PUBLISH_EVENTS_JOB_SQL = f"""
    SELECT to_json(sent)::VARCHAR AS payload, *
    FROM (
        SELECT strftime(event_time, '%Y-%m-%d %H:%M:%S.%f') AS "timestamp", translation_id,
            source_language, target_language, client_name, event_name, nr_words, duration
        FROM {sql.STORED_EVENTS}) AS sent"""


def publish_to_subscriber_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the stored events through both topics and return the subscriber's metrics."""
    return replay_events(read_events(spark, folder), new_shared_path(spark, "replay"))


PUBLISH_TO_SUBSCRIBER_JOB_SQL = sql.delivery_metrics_query(sql.STORED_EVENTS)


def stream_client_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream client metrics from the event topic to the metrics topic, once per closed window."""
    return _run_topic_metrics(
        spark, folder, FolderTopic(new_shared_path(spark, "metrics-topic"))
    )


STREAM_CLIENT_METRICS_JOB_SQL = sql.delivery_metrics_query(
    sql.TOPIC_EVENTS, counted=sql.IS_ON_TIME
)


def stream_deduplicated_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the streaming metrics after deduplicating redelivered messages."""
    target = TableSink(new_shared_path(spark, "metrics"))
    return _run_topic_metrics(spark, folder, target, deduplicate=True)


STREAM_DEDUPLICATED_METRICS_SQL = sql.delivery_metrics_query(
    f"(SELECT DISTINCT * FROM {sql.TOPIC_EVENTS})", counted=sql.IS_ON_TIME
)


def stream_early_results(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the streaming metrics with early results for windows past their midpoint.

    ``is_final`` marks the result emitted on close, and ``as_of`` is the cutoff for counted events.
    The topic is loaded in two batches; early results are emitted for windows left open after each.
    """
    work_dir = new_shared_path(spark, "early-results")
    source = FolderTopic(f"{work_dir}/events")
    target = FolderTopic(f"{work_dir}/metrics")
    options = {
        "closing": WindowClosePolicy(previews=(5 * MINUTE,)),
        "quarantine": f"{work_dir}/quarantine",
    }
    for _ in append_in_halves(read_table(spark, folder, "event_messages"), source.path):
        send_topic_metrics(spark, source, target, make_run_config(work_dir), **options)
    send_topic_metrics(
        spark,
        source,
        target,
        make_run_config(work_dir, StopCondition.DRAINED),
        **options,
    )
    return target.records(spark, get_result_schema(options["closing"]))


_ARRIVALS_SQL = f"""
    SELECT *, second <= (min(second) OVER () + max(second) OVER ()) // 2 AS in_first_half
    FROM (SELECT *, epoch_us(publish_time) // 1000000 AS second FROM {sql.TOPIC_EVENTS})"""
_BEFORE_THE_MIDDLE_SQL = "publish_time < window_end - INTERVAL 5 MINUTE"
STREAM_EARLY_RESULTS_SQL = f"""
    WITH clocks AS (SELECT max(publish_time) AS clock FROM ({_ARRIVALS_SQL}) GROUP BY in_first_half)
    SELECT *, date AS as_of, true AS is_final FROM ({STREAM_CLIENT_METRICS_JOB_SQL})
    UNION ALL SELECT *, {sql.format_date("date::TIMESTAMP - INTERVAL 5 MINUTE")}, false
    FROM ({sql.delivery_metrics_query(sql.TOPIC_EVENTS, counted=_BEFORE_THE_MIDDLE_SQL)})
    SEMI JOIN clocks ON date::TIMESTAMP - INTERVAL 5 MINUTE <= clock AND clock < date::TIMESTAMP"""


def stream_event_time_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the streaming metrics with a two-minute event-time watermark delay.

    The topic is loaded in two batches. Events in the second are dropped from windows that the
    first closed. A timestamp separated from the bulk of the events by a day with no events is
    treated as clock skew and does not advance the watermark.
    """
    work_dir = new_shared_path(spark, "event-time-metrics")
    source = FolderTopic(f"{work_dir}/events")
    target = TableSink(f"{work_dir}/metrics")
    close_policy = WindowClosePolicy(WatermarkSource.EVENT_TIME, delay=2 * MINUTE)
    for is_complete in append_in_halves(
        read_table(spark, folder, "event_messages"), source.path
    ):
        run_config = make_run_config(
            work_dir, StopCondition.DRAINED if is_complete else StopCondition.CAUGHT_UP
        )
        send_topic_metrics(
            spark,
            source,
            target,
            run_config,
            closing=close_policy,
            quarantine=f"{work_dir}/quarantine",
        )
    return target.records(spark, get_result_schema())


_STILL_OPEN_SQL = "in_first_half OR window_end > coalesce((FROM clock), '-infinity')"
STREAM_EVENT_TIME_LATENESS_SQL = f"""
    WITH arrivals AS (SELECT *, event_time::DATE AS day FROM ({_ARRIVALS_SQL})),
    seen AS (FROM arrivals WHERE in_first_half AND day IS NOT NULL),
    today AS (
        SELECT min(day) FROM seen
        WHERE day >= (SELECT quantile_disc(day, 0.5) FROM seen)
            AND day + 1 NOT IN (SELECT day FROM seen)),
    clock AS (SELECT max(event_time) - INTERVAL 2 MINUTE FROM seen WHERE day = (FROM today))
    {sql.delivery_metrics_query("arrivals", counted=_STILL_OPEN_SQL)}"""


def stream_allowed_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the streaming metrics with five minutes of allowed lateness."""
    return _run_feed_metrics(
        spark,
        folder,
        StopCondition.DRAINED,
        WindowClosePolicy(allowed_lateness=5 * MINUTE),
    )


STREAM_ALLOWED_LATENESS_SQL = sql.delivery_metrics_query(
    sql.STORED_EVENTS, counted="publish_time < window_end + INTERVAL 5 MINUTE"
)


def stream_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metrics emitted once the job has caught up; the latest windows remain open."""
    return _run_feed_metrics(spark, folder, StopCondition.CAUGHT_UP)


STREAM_CLOSED_WINDOWS_SQL = sql.delivery_metrics_query(
    sql.STORED_EVENTS,
    counted=f"{sql.IS_ON_TIME} AND window_end <= (SELECT max(publish_time) FROM {sql.STORED_EVENTS})",
)


def stream_restart_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the job halfway through its input, restart it, and return the output of both runs.

    The input is split by row index, so some unread events are older than those already processed.
    """
    work_dir = new_shared_path(spark, "restart")
    feed = stage_two_batch_feed(read_events(spark, folder), f"{work_dir}/events")
    target = TableSink(f"{work_dir}/metrics")
    for stop_condition in (StopCondition.ONE_BATCH, StopCondition.DRAINED):
        send_feed_metrics(
            spark, feed, target, make_run_config(work_dir, stop_condition)
        )
    return target.records(spark, get_result_schema())


STREAM_RESTART_JOB_SQL = sql.delivery_metrics_query(
    sql.STORED_EVENTS, counted=sql.IS_ON_TIME
)

# Progress of each of the five partitions at each job run. The last partition lags far behind.
_PARTITION_PACES = ((1.0, 0.7, 0.5, 0.3, 0.0), (1.0, 1.0, 0.9, 0.7, 0.2), (1.0,) * 5)


def stream_partitioned_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the streaming metrics over five partitions that advance at different rates.

    A window closes once the slowest partition has passed its end, so the latest windows stay open.
    """
    work_dir = new_shared_path(spark, "partitioned-metrics")
    source = PartitionedTopic(f"{work_dir}/events")
    target = FolderTopic(f"{work_dir}/metrics")
    messages_df = read_table(spark, folder, "event_messages")
    for _ in append_by_partition(messages_df, source, _PARTITION_PACES):
        send_topic_metrics(
            spark,
            source,
            target,
            make_run_config(work_dir),
            closing=ON_TIME_POLICY,
            quarantine=f"{work_dir}/quarantine",
        )
    return target.records(spark, get_result_schema())


_SLOWEST_PARTITION_SQL = f"""(
    SELECT max(publish_time) FROM {sql.select_messages("event_messages")}
    GROUP BY (message_id % 5 + 5) % 5 ORDER BY 1 LIMIT 1)"""
STREAM_PARTITIONED_TOPIC_JOB_SQL = sql.delivery_metrics_query(
    sql.TOPIC_EVENTS,
    counted=f"{sql.IS_ON_TIME} AND window_end <= {_SLOWEST_PARTITION_SQL}",
)


def _run_topic_metrics(
    spark: SparkSession,
    folder: str,
    target: FolderTopic | TableSink,
    deduplicate: bool = False,
) -> DataFrame:
    work_dir = new_shared_path(spark, "topic-metrics")
    send_topic_metrics(
        spark,
        open_event_topic(spark, folder),
        target,
        make_run_config(work_dir, StopCondition.DRAINED),
        quarantine=f"{work_dir}/quarantine",
        deduplicate=deduplicate,
    )
    return target.records(spark, get_result_schema())


def _run_feed_metrics(
    spark: SparkSession,
    folder: str,
    until: StopCondition,
    closing: WindowClosePolicy = ON_TIME_POLICY,
) -> DataFrame:
    work_dir = new_shared_path(spark, "feed-metrics")
    target = TableSink(f"{work_dir}/metrics")
    send_feed_metrics(
        spark,
        open_event_feed(folder),
        target,
        make_run_config(work_dir, until),
        closing=closing,
    )
    return target.records(spark, get_result_schema())
