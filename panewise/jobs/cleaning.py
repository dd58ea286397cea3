"""Data cleaning jobs for raw events. Each writes a new table and returns it."""

from pyspark.sql import DataFrame

from panewise import schemas
from panewise.operators import audits, checks, decoding
from panewise.sources.quarantine import rejected
from panewise.sources.tables import write_table


def write_decoded_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write the eight event fields and the source metadata of every line that is a JSON object."""
    decoded_df = decoding.decode(lines_df, "raw_line", schemas.EVENT_SCHEMA).filter(
        "is_object"
    )
    return write_table(decoded_df.drop("raw_line", "is_object"), path)


def write_bad_lines(lines_df: DataFrame, path: str) -> DataFrame:
    """Write every line that would fail a strict moving-average run, with its rejection reason."""
    validated_df = checks.check_durations(
        lines_df.filter(~checks.is_blank()), "raw_line"
    )
    return write_table(rejected(validated_df, lines_df.columns), path)


def write_distinct_events(events_df: DataFrame, path: str) -> DataFrame:
    """Deduplicate redelivered or republished events and write the result."""
    return write_table(audits.deduplicate_events(events_df), path)
