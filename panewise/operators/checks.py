"""Per-job validation rules for raw records.

Every ``check_*`` function decodes the fields that its job reads and adds ``reason``: the first
failed check, or null for a valid record. Fields that a job does not read are never validated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise import schemas
from panewise.operators import decoding


def first_failure_reason(**failure_conditions: Column) -> Column:
    """Return the name of the first condition that is true, or null if none is."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in failure_conditions.items()]
    )


def is_blank(line_col: str = "raw_line") -> Column:
    """Return whether a line is empty or only spaces and tabs. These are skipped, not rejected."""
    line = F.col(line_col)
    return ~line.startswith("{") & line.rlike(r"\A[ \t]*+\z")


def check_durations(df: DataFrame, json_col: str) -> DataFrame:
    """Validate events for the moving average, which requires a timestamp and a duration."""
    reason = first_failure_reason(
        **_encoding_error_conditions(json_col),
        bad_timestamp=F.isnull("event_time"),
        bad_duration=F.isnull("duration"),
    )
    return decoding.decode_events(df, json_col, ["duration"]).withColumn(
        "reason", reason
    )


def check_deliveries(df: DataFrame, json_col: str) -> DataFrame:
    """Validate events for client metrics. Only deliveries need a timestamp and numeric fields."""
    is_delivered = F.col("event_name") == schemas.DELIVERED
    reason = first_failure_reason(
        **_encoding_error_conditions(json_col),
        no_event_name=F.isnull("event_name"),
        bad_timestamp=is_delivered & F.isnull("event_time"),
        bad_nr_words=is_delivered & F.isnull("nr_words"),
        bad_duration=is_delivered & F.isnull("duration"),
        zero_duration=is_delivered & (F.col("duration") == 0),
    )
    detail_cols = ["client_name", "event_name", "nr_words", "duration"]
    return decoding.decode_events(df, json_col, detail_cols).withColumn(
        "reason", reason
    )


def check_encoding(decoded: DataFrame, json_col: str) -> DataFrame:
    """Validate decoded records for jobs that forward any JSON object, regardless of its fields."""
    return decoded.withColumn(
        "reason", first_failure_reason(**_encoding_error_conditions(json_col))
    )


def validate_dated_metrics(messages: DataFrame) -> DataFrame:
    """Validate metric messages for jobs that store them by window."""
    reason = first_failure_reason(
        **_encoding_error_conditions("payload"), bad_date=F.isnull("window_end")
    )
    decoded = decoding.decode_results(
        messages, "payload", schemas.CLIENT_METRICS_SCHEMA
    )
    return decoded.withColumn("reason", reason)


def validate_moving_averages(lines: DataFrame) -> DataFrame:
    """Validate moving average output lines, which require both a date and an average."""
    reason = first_failure_reason(
        **_encoding_error_conditions("raw_line"),
        bad_date=F.isnull("window_end"),
        bad_average=F.isnull("average_delivery_time"),
    )
    decoded = decoding.decode_results(lines, "raw_line", schemas.MOVING_AVERAGE_SCHEMA)
    return decoded.withColumn("reason", reason)


def _encoding_error_conditions(json_col: str) -> dict[str, Column]:
    is_malformed = ~F.col("is_object")
    return {
        "bad_utf8": is_malformed & ~F.is_valid_utf8(F.col(json_col).cast("string")),
        "not_json_object": is_malformed,
    }
