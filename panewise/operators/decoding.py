"""Conversions between JSON text and typed columns for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panewise import schemas
from panewise.functions import json_text, times


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With ``withColumns`` the optimizer would inline the expression into every filter that uses it.
    A generator acts as an optimization barrier that prevents this.
    """
    struct_col = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(struct_col)))


def filter_json_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Keep rows that contain exactly one JSON object and add ``document``, a map of its fields."""
    parsed = _parse_json_strict(df, F.col(json_col).cast("string"))
    document_array = F.when(F.isnotnull("document"), F.array("document"))
    return parsed.withColumn("document", F.explode(document_array))


def parse_json_objects(df: DataFrame, json_col: str) -> DataFrame:
    """Add ``document`` (see :func:`filter_json_objects`) and ``is_object`` to every row."""
    parsed = _parse_json_strict(df, F.col(json_col).cast("string"))
    return parsed.withColumn("is_object", F.isnotnull("document"))


def decode(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse a string or binary JSON column into the fields of ``schema`` and add ``is_object``.

    ``is_object`` is true if the value is valid UTF-8 and exactly one JSON object. A field that
    is missing, null or of the wrong JSON type becomes null without affecting the other fields.
    Rows fall back to the strict parser only when the fast parse is inconclusive.
    """
    raw_json = F.col(json_col).cast("string")
    fast_result = F.col("quick")
    is_fast_valid = F.col("certain")
    fast_parsed = df.withColumn(
        "quick", json_text.parse_json_fast(raw_json, schema)
    ).withColumn("certain", json_text.is_fast_parse_valid(fast_result, schema))
    parsed = _parse_json_strict(fast_parsed, F.when(~is_fast_valid, raw_json))
    document = F.col("document")
    fields = {
        field.name: F.when(is_fast_valid, fast_result[field.name]).otherwise(
            json_text.extract_typed_value(document[field.name], field.dataType)
        )
        for field in schema
    }
    decoded = with_columns_evaluated_once(
        parsed, is_object=is_fast_valid | document.isNotNull(), **fields
    )
    return decoded.drop("quick", "certain", "document")


def decode_events(
    df: DataFrame,
    json_col: str,
    details: Sequence[str] = tuple(schemas.EVENT_DETAILS_SCHEMA.names),
) -> DataFrame:
    """Decode ``timestamp`` and the event fields listed in ``details``, and add ``event_time``."""
    decoded = decode(
        df, json_col, schemas.select_fields(schemas.EVENT_SCHEMA, "timestamp", *details)
    )
    return with_columns_evaluated_once(
        decoded, event_time=times.parse_event_time(F.col("timestamp"))
    )


def decode_results(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Decode published results and add ``window_end``, the timestamp parsed from ``date``."""
    return with_columns_evaluated_once(
        decode(df, json_col, schema), window_end=times.parse_date(F.col("date"))
    )


def to_event_records(events: DataFrame) -> DataFrame:
    """Project typed events onto the fields used for JSON serialization."""
    timestamp = times.format_event_time(F.col("event_time")).alias("timestamp")
    return events.select(timestamp, *schemas.EVENT_DETAILS_SCHEMA.names)


def _parse_json_strict(df: DataFrame, raw_json: Column) -> DataFrame:
    # Spark rejects objects with duplicate keys by default; this setting keeps the last value.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = df.withColumn("sealed", json_text.parse_with_sentinel(raw_json))
    return parsed.withColumn(
        "document", json_text.extract_json_object(F.col("sealed"))
    ).drop("sealed")
