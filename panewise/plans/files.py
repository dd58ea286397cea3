"""End-to-end batch job queries that read stored event or result files and return the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise import schemas
from panewise.functions.times import HOUR, MINUTE
from panewise.jobs import (
    backfill,
    incremental,
    moving_average,
    repairs,
    result_runs,
    sorter,
)
from panewise.operators.inference import JSON_TO_SPARK_TYPES
from panewise.operators.windows import WindowGrid
from panewise.plans import sql_parts as sql
from panewise.plans.staging import restore_text_files
from panewise.session import new_shared_path
from panewise.sources.tables import read_table, read_raw_table
from panewise.sources.window_table import moving_average_table

_RESULTS_SQL = sql.decode_results(
    sql.lines("result_lines"), schemas.MOVING_AVERAGE_SCHEMA
)


def batch_moving_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the global moving average from the event files and write it to result files."""
    work_dir = new_shared_path(spark, "moving-average")
    input_dir = restore_text_files(
        read_table(spark, folder, "event_lines"), f"{work_dir}/events"
    )
    return moving_average.write_moving_average(
        spark, input_dir, f"{work_dir}/results", quarantine=f"{work_dir}/quarantine"
    )


BATCH_MOVING_AVERAGE_JOB_SQL = f"""
    SELECT date, average_delivery_time FROM ({sql.moving_average_query(sql.FILE_EVENTS)})"""


def batch_then_sort_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the one-hour moving average to result files, then build a report sorted by date."""
    work_dir = new_shared_path(spark, "average-and-sort")
    input_dir = restore_text_files(
        read_table(spark, folder, "event_lines"), f"{work_dir}/events"
    )
    report_path = f"{work_dir}/report"
    grid = WindowGrid(HOUR, 5 * MINUTE)
    sorter.average_and_sort(
        spark,
        input_dir,
        f"{work_dir}/results",
        report_path,
        grid,
        f"{work_dir}/quarantine",
    )
    return _select_averages(sorter.SortedReport(spark, report_path))


BATCH_THEN_SORT_JOB_SQL = f"""
    SELECT date, average_delivery_time, row_number() OVER (ORDER BY date) AS sort_position
    FROM ({sql.moving_average_query(sql.FILE_EVENTS, HOUR, 5 * MINUTE)}) ORDER BY date"""


def client_metrics_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the client metrics history table, partitioned by day, from the event files."""
    work_dir = new_shared_path(spark, "backfill")
    input_dir = restore_text_files(
        read_table(spark, folder, "event_lines"), f"{work_dir}/events"
    )
    history_path = f"{work_dir}/history"
    backfill.backfill_client_metrics(
        spark, input_dir, history_path, quarantine=f"{work_dir}/quarantine"
    )
    return backfill.get_history_table(spark, history_path).read()


CLIENT_METRICS_BACKFILL_JOB_SQL = f"""
    SELECT *, date::TIMESTAMP::DATE AS window_day FROM ({sql.delivery_metrics_query(sql.FILE_EVENTS)})"""


def incremental_moving_average_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the event files in two incremental loads and return the moving average table."""
    work_dir = new_shared_path(spark, "incremental")
    lines_df = read_table(spark, folder, "event_lines")
    table_path = f"{work_dir}/table"
    is_first_load = F.xxhash64("file_name") < 0
    for load_filter in (is_first_load, ~is_first_load):
        input_dir = restore_text_files(
            lines_df.filter(load_filter), f"{work_dir}/events"
        )
        incremental.load_new_files(
            spark, input_dir, table_path, quarantine=f"{work_dir}/quarantine"
        )
    return moving_average_table(spark, table_path).read()


INCREMENTAL_MOVING_AVERAGE_JOB_SQL = sql.window_totals_query(sql.FILE_EVENTS)


def files_and_topic_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the moving average over the union of the event files and the event topic."""
    work_dir = new_shared_path(spark, "both-intakes")
    return moving_average.write_combined_average(
        read_raw_table(spark, folder, "event_lines"),
        read_raw_table(spark, folder, "event_messages"),
        f"{work_dir}/results",
        quarantine=f"{work_dir}/quarantine",
    )


FILES_AND_TOPIC_MOVING_AVERAGE_SQL = f"""
    WITH intakes AS (
        SELECT true AS by_file, event_time, duration FROM {sql.filter_timed_events(sql.FILE_EVENTS)}
        UNION ALL SELECT false, event_time, duration FROM {sql.filter_timed_events(sql.TOPIC_EVENTS)})
    SELECT date, count(*) FILTER (by_file) AS nr_file_events,
        count(*) FILTER (NOT by_file) AS nr_topic_events, avg(duration) AS average_delivery_time
    FROM {sql.explode_windows("intakes")} GROUP BY date"""


def sort_results_job(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the result files of all runs into one report sorted by date."""
    work_dir = new_shared_path(spark, "sort-results")
    input_dir = restore_text_files(
        read_table(spark, folder, "result_lines"), f"{work_dir}/results"
    )
    sorter.sort_results(
        spark, input_dir, f"{work_dir}/report", f"{work_dir}/quarantine"
    )
    return _select_averages(sorter.SortedReport(spark, f"{work_dir}/report"))


SORT_RESULTS_JOB_SQL = f"""
    SELECT date, average_delivery_time, rank() OVER (ORDER BY date NULLS LAST) AS sort_position
    FROM {_RESULTS_SQL} WHERE document IS NOT NULL ORDER BY sort_position"""


def sort_all_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the event lines by ``timestamp`` into a typed table and unpivot to one row per value."""
    work_dir = new_shared_path(spark, "sort-all-fields")
    lines_df = read_raw_table(spark, folder, "event_lines")
    sorter.sort_lines(
        lines_df, f"{work_dir}/report", f"{work_dir}/quarantine", field="timestamp"
    )
    renames = {json_type: f"{json_type}_value" for json_type in JSON_TO_SPARK_TYPES} | {
        "nested": "nested_json"
    }
    return (
        sorter.SortedReport(spark, f"{work_dir}/report")
        .values("line_id")
        .withColumnsRenamed(renames)
    )


SORT_ALL_FIELDS_JOB_SQL = f"""
    WITH lines AS (
        SELECT line_id, document, rank() OVER (ORDER BY "timestamp" NULLS LAST) AS sort_position
        FROM {sql.FILE_EVENTS} WHERE document IS NOT NULL),
    fields AS (
        SELECT *, {sql.extract_last_value("field_name")} AS value, value ->> '$' AS text,
            CASE WHEN json_type(value) = 'VARCHAR' THEN 'text'
                WHEN json_type(value) = 'BOOLEAN' THEN 'boolean'
                WHEN json_type(value) IN ('ARRAY', 'OBJECT') THEN 'nested'
                WHEN json_type(value) <> 'DOUBLE' AND try_cast(text AS BIGINT) IS NOT NULL
                    THEN 'integer'
                WHEN json_type(value) <> 'NULL' THEN 'number' END AS kind
        FROM (SELECT *, unnest(list_distinct(json_keys(document))) AS field_name FROM lines))
    SELECT line_id, sort_position, field_name,
        if(count(DISTINCT kind) OVER (PARTITION BY field_name) = 1, kind, 'mixed') AS field_type,
        if(kind = 'text', text, NULL) AS text_value,
        if(kind = 'integer', text, NULL)::BIGINT AS integer_value,
        if(kind = 'number', text, NULL)::DOUBLE AS number_value,
        if(kind = 'boolean', text, NULL)::BOOLEAN AS boolean_value,
        if(kind = 'nested', json_normalize(value::VARIANT::JSON), NULL)::VARCHAR AS nested_json
    FROM fields WHERE kind IS NOT NULL"""


def repair_and_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the moving average table after repairing quarantined lines and merging them in."""
    average_table = repairs.RepairableAverage(spark, new_shared_path(spark, "repair"))
    average_table.load(read_raw_table(spark, folder, "event_lines"))
    average_table.reload()
    return average_table.read()


_QUOTED_DURATION_SQL = f"({sql.extract_last_value(repr('duration'))})::VARCHAR"
REPAIR_AND_RELOAD_JOB_SQL = rf"""
    WITH texts AS (
        SELECT event_time IS NULL OR duration IS NULL AS is_repaired, duration AS good_duration,
            regexp_extract({_QUOTED_DURATION_SQL}, '^"(-?[0-9]+)"$', 1) AS digits,
            regexp_replace(replace("timestamp", 'T', ' '), 'Z$', '') AS plain,
            regexp_replace(plain || if('.' IN plain, '', '.0'), '(\.\d{{6}})\d+', '\1') AS mended
        FROM {sql.FILE_EVENTS}),
    repaired AS (
        SELECT is_repaired, coalesce(good_duration, try_cast(digits AS BIGINT)) AS duration,
            {sql.event_time("mended")} AS event_time
        FROM texts)
    SELECT date, count(*) AS nr_events, count(*) FILTER (is_repaired) AS nr_repaired,
        avg(duration) AS average_delivery_time
    FROM {sql.explode_windows(sql.filter_timed_events("repaired"))} GROUP BY date"""


def merge_result_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest run's result for each feed and window."""
    work_dir = new_shared_path(spark, "result-runs")
    lines_df = read_raw_table(spark, folder, "result_lines")
    result_runs.merge_runs(lines_df, f"{work_dir}/table", f"{work_dir}/quarantine")
    return (
        result_runs.get_current_results_table(spark, f"{work_dir}/table")
        .read()
        .drop("window_day")
    )


MERGE_RESULT_RUNS_SQL = f"""
    SELECT feed_name, date,
        last(average_delivery_time ORDER BY run_id, line_id) AS average_delivery_time,
        max(run_id) AS run_id, count(DISTINCT run_id) AS nr_runs
    FROM {_RESULTS_SQL} WHERE window_end IS NOT NULL AND average_delivery_time IS NOT NULL
    GROUP BY feed_name, date"""


def _select_averages(report: sorter.SortedReport) -> DataFrame:
    return report.rows(report.text("date"), report.number("average_delivery_time"))
