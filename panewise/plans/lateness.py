"""Queries that measure and correct the impact of late events on the streaming metrics."""

from pyspark.sql import DataFrame, SparkSession

from panewise.jobs import corrections
from panewise.operators import lateness
from panewise.plans import sql_parts as sql
from panewise.plans.staging import open_event_feed, make_run_config
from panewise.session import new_shared_path
from panewise.sources.sinks import TableSink
from panewise.sources.tables import read_events
from panewise.streaming.client_metrics import send_late_events


def lateness_loss_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much data the stream would drop under each of seven allowed lateness values."""
    return lateness.compute_loss_by_delay(read_events(spark, folder))


LATENESS_LOSS_BY_DELAY_SQL = " UNION ALL ".join(
    f"""
    SELECT {delay} AS delay_seconds, count(*) AS nr_events, count(*) FILTER (missed > 0) AS nr_late,
        count(*) FILTER (missed = 10) AS nr_lost,
        coalesce(sum(missed), 0)::BIGINT AS windows_missed, avg(missed) / 10 AS missed_share
    FROM (
        SELECT len(list_filter(range(1, 11), lambda step:
            date_trunc('minute', event_time) + to_seconds(60 * step + {delay}) <= publish_time))
            AS missed
        FROM {sql.filter_deliveries(sql.STORED_EVENTS)})"""
    for delay in lateness.DEFAULT_DELAYS
)


def batch_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the streaming metrics against the complete batch metrics, per client and day."""
    return lateness.reconcile_stream_with_batch(read_events(spark, folder))


BATCH_STREAM_RECONCILIATION_SQL = f"""
    SELECT client_name, window_end::DATE AS window_day, count(*) AS nr_windows,
        count(*) FILTER (streamed = complete) AS nr_equal,
        count(*) FILTER (streamed BETWEEN 1 AND complete - 1) AS nr_short,
        count(*) FILTER (streamed = 0) AS nr_missing,
        max(gap) FILTER (streamed < complete) AS max_average_gap
    FROM (
        SELECT client_name, window_end, count(*) AS complete,
            count(*) FILTER ({sql.IS_ON_TIME}) AS streamed,
            abs(avg(duration) - avg(duration) FILTER ({sql.IS_ON_TIME})) AS gap
        FROM {sql.DELIVERY_WINDOWS} GROUP BY ALL)
    GROUP BY ALL"""


def late_correction_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late events into a table of on-time client metrics and return the corrected table."""
    table_path = new_shared_path(spark, "corrections")
    events_df = read_events(spark, folder)
    corrections.store_on_time_metrics(events_df, table_path)
    corrections.merge_late_events(events_df, table_path)
    return corrections.get_corrected_table(spark, table_path).read().drop("window_day")


LATE_CORRECTION_MERGE_SQL = f"""
    SELECT complete.*,
        CASE WHEN streamed.nr_events IS NULL THEN 'inserted'
            WHEN streamed.nr_events < complete.nr_events THEN 'updated'
            ELSE 'unchanged' END AS merge_action
    FROM ({sql.delivery_metrics_query(sql.STORED_EVENTS)}) AS complete
    LEFT JOIN ({sql.delivery_metrics_query(sql.STORED_EVENTS, counted=sql.IS_ON_TIME)}) AS streamed
        ON streamed.date = complete.date
        AND streamed.client_name IS NOT DISTINCT FROM complete.client_name"""


def stream_late_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stream's side output of deliveries that arrived too late for a window."""
    work_dir = new_shared_path(spark, "late-events")
    sink = TableSink(f"{work_dir}/late_events")
    send_late_events(
        open_event_feed(folder).subscribe(spark), sink, make_run_config(work_dir)
    )
    return sink.records(spark, lateness.LATE_EVENT_SCHEMA)


STREAM_LATE_EVENTS_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER () AS delivery FROM {sql.filter_deliveries(sql.STORED_EVENTS)})
    SELECT translation_id, client_name, event_time, publish_time, count(*) AS windows_missed,
        min(date) AS first_missed_date, max(date) AS last_missed_date
    FROM {sql.explode_windows("numbered")} WHERE NOT {sql.IS_ON_TIME}
    GROUP BY delivery, translation_id, client_name, event_time, publish_time"""
