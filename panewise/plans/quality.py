"""Data quality queries that decode, validate and clean the ingested data."""

from pyspark.sql import DataFrame, SparkSession

from panewise.jobs import cleaning
from panewise.operators import audits
from panewise.plans import sql_parts as sql
from panewise.session import new_shared_path
from panewise.sources.tables import read_events, read_raw_table


def decode_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the event files into a typed table."""
    lines_df = read_raw_table(spark, folder, "event_lines")
    return cleaning.write_decoded_lines(
        lines_df, new_shared_path(spark, "decoded-lines")
    )


DECODE_EVENT_LINES_SQL = f"""
    SELECT line_id, file_name, "timestamp", translation_id, source_language, target_language,
        client_name, event_name, nr_words, duration
    FROM {sql.FILE_EVENTS} WHERE document IS NOT NULL"""


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each line's timestamp at microsecond and second precision."""
    return audits.extract_event_times(read_raw_table(spark, folder, "event_lines"))


PARSE_EVENT_TIME_SQL = f"""
    SELECT line_id, "timestamp" AS timestamp_text, event_time,
        epoch_us(event_time) AS epoch_micros, date_trunc('second', event_time) AS event_second
    FROM {sql.FILE_EVENTS} WHERE document IS NOT NULL"""


def quarantine_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the lines that would fail a strict batch run, with a reason for each."""
    lines_df = read_raw_table(spark, folder, "event_lines")
    return cleaning.write_bad_lines(lines_df, new_shared_path(spark, "bad-lines"))


QUARANTINE_EVENT_LINES_SQL = f"""
    SELECT line_id, file_name, raw_line,
        CASE WHEN document IS NULL THEN 'not_json_object'
            WHEN event_time IS NULL THEN 'bad_timestamp'
            WHEN duration IS NULL THEN 'bad_duration' END AS reason
    FROM {sql.FILE_EVENTS} WHERE reason IS NOT NULL AND NOT {sql.IS_BLANK}"""


def validate_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each event file would pass a strict batch run, and its first invalid line."""
    return audits.validate_files(read_raw_table(spark, folder, "event_lines"))


VALIDATE_EVENT_FILES_SQL = f"""
    SELECT file_name, count(*) AS nr_lines, count(*) FILTER (blank) AS nr_blank,
        count(*) FILTER (NOT (blank OR counted)) AS nr_bad,
        min(place) FILTER (NOT (blank OR counted)) AS first_bad_line,
        min(event_time) FILTER (counted) AS first_event_time,
        max(event_time) FILTER (counted) AS last_event_time, nr_bad = 0 AS passes
    FROM (
        SELECT *, {sql.IS_BLANK} AS blank,
            event_time IS NOT NULL AND duration IS NOT NULL AS counted,
            row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place
        FROM {sql.FILE_EVENTS})
    GROUP BY file_name"""


def profile_event_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and JSON types observed in the event files."""
    return audits.profile_fields(read_raw_table(spark, folder, "event_lines"))


PROFILE_EVENT_FIELDS_SQL = f"""
    WITH objects AS (FROM {sql.with_document(sql.lines("event_lines"))} WHERE document IS NOT NULL)
    SELECT field_name,
        CASE kind WHEN 'varchar' THEN 'string' WHEN 'bigint' THEN 'number'
            WHEN 'ubigint' THEN 'number' WHEN 'double' THEN 'number' ELSE kind END AS json_type,
        count(*) AS nr_lines, count(DISTINCT file_name) AS nr_files, min(line_id) AS first_line_id,
        count(*) / (SELECT count(*) FROM objects) AS line_share
    FROM (
        SELECT *, lower(json_type({sql.extract_last_value("field_name")})) AS kind
        FROM (SELECT *, unnest(list_distinct(json_keys(document))) AS field_name FROM objects))
    GROUP BY 1, 2"""


def audit_event_values(spark: SparkSession, folder: str) -> DataFrame:
    """Count validation rule violations per client and rule."""
    return audits.audit_values(read_events(spark, folder))


AUDIT_EVENT_VALUES_SQL = """
    WITH checked AS (
        SELECT client_name, coalesce(translation_id, '') = '' AS missing_id,
            event_time IS NULL AS missing_time,
            coalesce(event_name, '') NOT IN (
                'translation_delivered', 'translation_failed', 'translation_canceled')
                AS unknown_event_name,
            coalesce(source_language, '') NOT IN ('en', 'pt', 'es', 'fr', 'it')
                OR coalesce(target_language, '') NOT IN ('en', 'pt', 'es', 'fr', 'it')
                AS unknown_language,
            coalesce(nr_words, 0) < 1 AS bad_nr_words, coalesce(duration, 0) < 1 AS bad_duration
        FROM translation_events)
    SELECT client_name, rule_name, count(*) FILTER (broken) AS nr_rows,
        nr_rows / count(*) AS row_share
    FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE client_name) INTO NAME rule_name VALUE broken)
    GROUP BY client_name, rule_name HAVING nr_rows > 0"""


def deduplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Remove redelivered and republished duplicates from the stored events."""
    events_df = read_events(spark, folder)
    return cleaning.write_distinct_events(
        events_df, new_shared_path(spark, "distinct-events")
    )


DEDUPLICATE_EVENTS_SQL = f"""
    SELECT translation_id, event_time, source_language, target_language, client_name, event_name,
        nr_words, duration, min(publish_time) AS first_publish_time, count(*) AS nr_copies
    FROM {sql.STORED_EVENTS} GROUP BY ALL"""


def reused_translation_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find translation IDs shared by distinct events, which are unsafe as deduplication keys."""
    return audits.find_reused_ids(read_events(spark, folder))


REUSED_TRANSLATION_IDS_SQL = f"""
    SELECT translation_id, count(*) AS nr_events, sum(nr_copies)::BIGINT AS nr_rows,
        count(*) FILTER (event_name = 'translation_delivered') AS nr_delivered,
        min(event_time) AS first_event_time, max(event_time) AS last_event_time
    FROM ({DEDUPLICATE_EVENTS_SQL}) WHERE translation_id <> ''
    GROUP BY translation_id HAVING nr_events > 1"""


def client_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-canonical spellings of client names, which split a client's metrics across keys."""
    return audits.find_name_variants(read_events(spark, folder))


CLIENT_NAME_VARIANTS_SQL = r"""
    SELECT client_name, nr_rows, first(client_name) OVER alike AS usual_name,
        first(nr_rows) OVER alike AS usual_nr_rows
    FROM (SELECT client_name, count(*) AS nr_rows FROM translation_events GROUP BY ALL)
    WINDOW alike AS (
        PARTITION BY lower(nfc_normalize(
            regexp_replace(client_name, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')))
        ORDER BY nr_rows DESC, client_name)
    QUALIFY client_name <> usual_name"""


def audit_metric_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published metric messages that fail validation, with a reason for each."""
    return audits.audit_metrics(read_raw_table(spark, folder, "metric_messages"))


AUDIT_METRIC_MESSAGES_SQL = f"""
    SELECT message_id, publish_time,
        CASE WHEN document IS NULL THEN 'not_json_object'
            WHEN window_end IS NULL THEN 'bad_date'
            WHEN second(window_end) <> 0 THEN 'off_minute'
            WHEN coalesce(nr_events, 0) < 1 THEN 'bad_count'
            WHEN total_nr_words + slowest_translation + average_delivery_time IS NULL
                THEN 'bad_metric' END AS reason,
        count(*) AS nr_deliveries
    FROM {sql.PUBLISHED_METRICS} WHERE reason IS NOT NULL GROUP BY ALL"""
