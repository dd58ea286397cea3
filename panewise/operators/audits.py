"""Data quality reports on event files, stored events and metric messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise import schemas
from panewise.functions import json_text
from panewise.operators import checks, decoding
from panewise.operators.joins import lookup_join
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.session import materialize


def extract_event_times(lines: DataFrame) -> DataFrame:
    """Return the raw and parsed timestamp of each JSON object line. Invalid ones parse to null."""
    decoded = decoding.decode_events(lines, "raw_line", details=())
    return decoded.filter("is_object").select(
        "line_id",
        F.col("timestamp").alias("timestamp_text"),
        "event_time",
        F.unix_micros("event_time").alias("epoch_micros"),
        F.timestamp_seconds(F.unix_seconds("event_time")).alias("event_second"),
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Count blank and invalid lines per file and find where a strict batch run would fail.

    Line IDs increase within a file but may have gaps. The first invalid line's number is therefore
    computed by counting the IDs up to it, which avoids sorting the file.
    """
    checked = checks.check_durations(lines, "raw_line").withColumn(
        "blank", checks.is_blank()
    )
    is_invalid = F.expr("reason IS NOT NULL AND NOT blank")
    valid_event_time = F.when(F.isnull("reason"), F.col("event_time"))
    file_stats = checked.groupBy("file_name").agg(
        F.count("*").alias("nr_lines"),
        F.count_if("blank").alias("nr_blank"),
        F.count_if(is_invalid).alias("nr_bad"),
        F.min(F.when(is_invalid, F.col("line_id"))).alias("first_bad_id"),
        F.min(valid_event_time).alias("first_event_time"),
        F.max(valid_event_time).alias("last_event_time"),
    )
    file_stats = materialize(file_stats, "file-checks")
    line_ids = lines.select("file_name", "line_id")
    first_bad_lines = (
        lookup_join(
            line_ids, file_stats.select("file_name", "first_bad_id"), "file_name"
        )
        .filter("line_id <= first_bad_id")
        .groupBy("file_name")
        .agg(F.count("*").alias("first_bad_line"))
    )
    return file_stats.join(first_bad_lines, "file_name", "left").select(
        "file_name",
        "nr_lines",
        "nr_blank",
        "nr_bad",
        "first_bad_line",
        "first_event_time",
        "last_event_time",
        (F.col("nr_bad") == 0).alias("passes"),
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Report how often and where each combination of top-level key and JSON type occurs."""
    entries = F.posexplode_outer("document")
    # Every object, even an empty one, explodes to exactly one row at position 0 or null. Counting
    # those rows gives the number of objects without parsing the lines a second time.
    profile = (
        decoding.filter_json_objects(lines, "raw_line")
        .select("line_id", "file_name", entries.alias("place", "field_name", "value"))
        .groupBy("field_name", json_text.json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("nr_lines"),
            F.count_distinct("file_name").alias("nr_files"),
            F.min("line_id").alias("first_line_id"),
            F.count_if(F.expr("coalesce(place, 0) = 0")).alias("nr_leading"),
        )
    )
    profile = materialize(profile, "field-profile")
    object_count = profile.agg(F.sum("nr_leading")).scalar()
    return (
        profile.filter(F.isnotnull("field_name"))
        .withColumn("line_share", F.try_divide("nr_lines", object_count))
        .drop("nr_leading")
    )


def _value_rules() -> dict[str, Column]:
    """Map each rule name to the condition that a valid event must satisfy."""
    source = F.col("source_language")
    target = F.col("target_language")
    return {
        "missing_id": F.col("translation_id") != "",
        "missing_time": F.isnotnull("event_time"),
        "unknown_event_name": F.col("event_name").isin(*schemas.EVENT_NAMES),
        "unknown_language": source.isin(*schemas.LANGUAGES)
        & target.isin(*schemas.LANGUAGES),
        "bad_nr_words": F.col("nr_words") >= 1,
        "bad_duration": F.col("duration") >= 1,
    }


def audit_values(events: DataFrame) -> DataFrame:
    """Return the count and share of events that violate each value rule, per client."""
    rules = _value_rules()
    violation_counts = [
        (F.count("*") - F.count_if(is_valid)).alias(name)
        for name, is_valid in rules.items()
    ]
    return (
        events.groupBy("client_name")
        .agg(F.count("*").alias("all_rows"), *violation_counts)
        .unpivot(["client_name", "all_rows"], list(rules), "rule_name", "nr_rows")
        .filter("nr_rows > 0")
        .selectExpr(
            "client_name", "rule_name", "nr_rows", "nr_rows / all_rows AS row_share"
        )
    )


def audit_metrics(messages: DataFrame, grid: WindowGrid = DEFAULT_GRID) -> DataFrame:
    """Return distinct metric messages that violate the output schema, with the first failure."""
    seconds_past_window_end = F.pmod(
        F.unix_seconds("window_end") - grid.size, F.lit(grid.period)
    )
    reason = checks.first_failure_reason(
        not_json_object=~F.col("is_object"),
        bad_date=F.isnull("window_end"),
        off_minute=seconds_past_window_end != 0,
        bad_count=F.expr("coalesce(nr_events, 0) < 1"),
        bad_metric=(
            F.isnull("total_nr_words")
            | F.isnull("slowest_translation")
            | F.isnull("average_delivery_time")
        ),
    )
    return (
        decoding.decode_results(messages, "payload", schemas.CLIENT_METRICS_SCHEMA)
        .withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .groupBy("message_id", "publish_time", "reason")
        .agg(F.count("*").alias("nr_deliveries"))
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events on all event fields except ``publish_time`` and count the copies."""
    detail_cols = [
        name for name in schemas.EVENT_DETAILS_SCHEMA.names if name != "translation_id"
    ]
    return events.groupBy("translation_id", "event_time", *detail_cols).agg(
        F.min("publish_time").alias("first_publish_time"),
        F.count("*").alias("nr_copies"),
    )


def find_reused_ids(events: DataFrame) -> DataFrame:
    """Return translation IDs that are shared by multiple events after deduplication."""
    return (
        deduplicate_events(events.filter(F.col("translation_id") != ""))
        .groupBy("translation_id")
        .agg(
            F.count("*").alias("nr_events"),
            F.sum("nr_copies").alias("nr_rows"),
            F.count_if(F.col("event_name") == schemas.DELIVERED).alias("nr_delivered"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
        .filter("nr_events > 1")
    )


def find_name_variants(events: DataFrame) -> DataFrame:
    """Find client names that differ from a more common one only by case, padding or Unicode form.

    ``usual_name`` is the most frequent spelling; ties are broken by ascending code point order.
    """
    name_counts = events.dropna(subset="client_name").groupBy("client_name").count()
    trimmed_name = F.regexp_replace("client_name", r"(?U)\A\s+|\s+\z", "")
    name_window = Window.partitionBy(F.collate(trimmed_name, "UNICODE_CI"))
    frequency_window = name_window.orderBy(F.desc("count"), "client_name")
    return name_counts.select(
        "client_name",
        F.col("count").alias("nr_rows"),
        F.first("client_name").over(frequency_window).alias("usual_name"),
        F.first("count").over(frequency_window).alias("usual_nr_rows"),
    ).filter("client_name <> usual_name")
