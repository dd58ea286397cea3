"""DuckDB SQL fragments shared by the reference queries.

Each function returns a subquery or an expression. Timestamps are timezone-naive and in UTC.
"""

import math

from pyspark.sql.types import StructType

from panewise import schemas

_JSON_TYPES = {
    "string": "('VARCHAR')",
    "bigint": "('BIGINT', 'UBIGINT')",
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
}


def format_date(time_expr: str) -> str:
    """Format a timestamp as the ``date`` string used in results."""
    return f"strftime({time_expr}, '%Y-%m-%d %H:%M:%S')"


def round_double(value_expr: str) -> str:
    """Round a double to two decimals, based on its exact binary value."""
    return f"printf('%.2f', {value_expr})::DOUBLE"


def explode_windows(relation: str, size: int = 600, period: int = 60) -> str:
    """Explode each row into its sliding windows, adding ``window_end`` and ``date``."""
    return f"""(
        SELECT *, {format_date("window_end")} AS date
        FROM (
            SELECT *, time_bucket(INTERVAL {period} SECOND, event_time, TIMESTAMP '1970-01-01')
                + to_seconds({size} - {period} * unnest(range({math.ceil(size / period)})))
                AS window_end
            FROM {relation})
        WHERE event_time < window_end)"""


def lines(table: str) -> str:
    """Select from a table of raw lines, exposing ``raw_line`` as ``text``."""
    return f"(SELECT *, raw_line AS text FROM {table})"


def select_messages(table: str) -> str:
    """Select a topic's messages with the payload decoded as ``text``, or null if not UTF-8."""
    return f"""(
        SELECT message_id, make_timestamp(epoch_us(publish_time)) AS publish_time, payload,
            try(decode(payload)) AS text
        FROM {table})"""


def with_document(relation: str) -> str:
    """Add ``document``, which holds ``text`` if it is a single valid JSON object, else null.

    Rejects the trailing commas, NaN and Infinity that DuckDB's lenient parser accepts.
    """
    return rf"""(
        SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^[ \t\r\n]*\{{')
            AND NOT regexp_matches(
                regexp_replace(text, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}}]|nan|inf')
            THEN text END AS document
        FROM {relation})"""


def extract_last_value(key_expr: str) -> str:
    """Extract the JSON value of a top-level key in ``document``, taking the last if duplicated."""
    key_mask = f"list_transform(json_keys(document), lambda name: name = {key_expr})"
    return f"list_last(list_where(json_extract(document, '$.*'), {key_mask}))"


def decode_fields(relation: str, schema: StructType) -> str:
    """Add ``document`` and a column per schema field, which is null on a JSON type mismatch."""
    field_exprs = []
    for field in schema:
        value_expr = extract_last_value(repr(field.name))
        data_type = field.dataType.simpleString()
        field_exprs.append(
            f"CASE WHEN json_type({value_expr}) IN {_JSON_TYPES[data_type]}"
            f" THEN try_cast({value_expr} ->> '$' AS {data_type}) END AS \"{field.name}\""
        )
    return f"(SELECT *, {', '.join(field_exprs)} FROM {with_document(relation)})"


def event_time(text_expr: str) -> str:
    """Parse an event's timestamp string, returning null if it is invalid."""
    return _try_parse_timestamp(
        text_expr, r"\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d\.\d{1,6}"
    )


def decode_events(relation: str) -> str:
    """Add the event fields and ``event_time``."""
    time_expr = event_time('"timestamp"')
    return f"(SELECT *, {time_expr} AS event_time FROM {decode_fields(relation, schemas.EVENT_SCHEMA)})"


def decode_results(relation: str, schema: StructType) -> str:
    """Add the result fields and ``window_end``."""
    time_expr = _try_parse_timestamp(
        "date", r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    )
    return (
        f"(SELECT *, {time_expr} AS window_end FROM {decode_fields(relation, schema)})"
    )


def _try_parse_timestamp(text_expr: str, pattern: str) -> str:
    return f"""CASE WHEN regexp_full_match({text_expr}, '{pattern}') AND {text_expr} NOT LIKE '0000%'
        THEN try_cast({text_expr} AS TIMESTAMP) END"""


def filter_timed_events(events: str) -> str:
    """Filter to events with an event time and a duration, as the moving average requires."""
    return f"(SELECT * FROM {events} WHERE event_time IS NOT NULL AND duration IS NOT NULL)"


def filter_deliveries(events: str) -> str:
    """Filter to the valid delivery events that the delivery metrics aggregate."""
    return f"""(
        SELECT * FROM {filter_timed_events(events)}
        WHERE event_name = 'translation_delivered' AND nr_words IS NOT NULL AND duration <> 0)"""


def delivery_metrics_query(
    events: str, keys: str = "client_name", counted: str = "true"
) -> str:
    """Build the delivery metrics query over (event, window) pairs that satisfy ``counted``."""
    return f"""
        SELECT {keys}, count(*) AS nr_events, sum(nr_words)::BIGINT AS total_nr_words,
            {round_double("min(nr_words / duration)")} AS slowest_translation,
            {round_double("sum(duration) / count(*)")} AS average_delivery_time, date
        FROM {explode_windows(filter_deliveries(events))} WHERE {counted} GROUP BY ALL"""


def moving_average_query(events: str, size: int = 600, period: int = 60) -> str:
    """Build a query for the event count and mean duration per window."""
    return f"""
        SELECT date, count(*) AS nr_events, avg(duration) AS average_delivery_time
        FROM {explode_windows(filter_timed_events(events), size, period)} GROUP BY date"""


def window_totals_query(events: str) -> str:
    """Build a query for the event count, total duration and mean duration per window."""
    return f"""
        SELECT date, count(*) AS nr_events, sum(duration)::BIGINT AS total_duration,
            avg(duration) AS average_delivery_time
        FROM {explode_windows(filter_timed_events(events))} GROUP BY date"""


STORED_EVENTS = """(
    SELECT * REPLACE (
        make_timestamp(epoch_us(event_time)) AS event_time,
        make_timestamp(epoch_us(publish_time)) AS publish_time)
    FROM translation_events)"""
FILE_EVENTS = decode_events(lines("event_lines"))
TOPIC_EVENTS = decode_events(select_messages("event_messages"))
PUBLISHED_METRICS = decode_results(
    select_messages("metric_messages"), schemas.CLIENT_METRICS_SCHEMA
)
DELIVERY_WINDOWS = explode_windows(filter_deliveries(STORED_EVENTS))

IS_ON_TIME = "publish_time < window_end"
IS_BLANK = r"regexp_full_match(raw_line, '[ \t]*')"
