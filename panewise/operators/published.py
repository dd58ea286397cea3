"""Reports built from published metric messages, for when the source events are unavailable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise import schemas
from panewise.functions import times
from panewise.operators import decoding
from panewise.operators.ordering import get_latest_records

# Sort columns that determine the latest result for each client and window.
MESSAGE_ORDER_COLUMNS = ("publish_time", "message_id")

_METRIC_COLUMNS = [
    "nr_events",
    "total_nr_words",
    "slowest_translation",
    "average_delivery_time",
]


def compute_hourly_rollup(messages: DataFrame, window_size: int = 600) -> DataFrame:
    """Roll up published metrics per client and hour.

    Sliding windows overlap, so only the non-overlapping (tumbling) subset is aggregated, using
    the latest complete result for each window.
    """
    if window_size < 1 or times.HOUR % window_size:
        raise ValueError(f"windows of {window_size} seconds do not tile an hour")
    end_seconds = F.unix_seconds("window_end")
    tumbling_results = (
        decoding.decode_results(messages, "payload", schemas.CLIENT_METRICS_SCHEMA)
        .dropna(subset=_METRIC_COLUMNS)
        .filter(
            (F.col("nr_events") >= 1) & (F.pmod(end_seconds, F.lit(window_size)) == 0)
        )
        .select("client_name", "window_end", *MESSAGE_ORDER_COLUMNS, *_METRIC_COLUMNS)
    )
    return (
        get_latest_records(
            tumbling_results, ["window_end", "client_name"], MESSAGE_ORDER_COLUMNS
        )
        .groupBy("client_name", _ceil_to_hour())
        .agg(
            F.count("*").alias("nr_windows"),
            F.sum("nr_events").alias("nr_events"),
            F.sum("total_nr_words").alias("total_nr_words"),
            F.min("slowest_translation").alias("slowest_translation"),
            F.expr("sum(average_delivery_time * nr_events) / sum(nr_events)").alias(
                "average_delivery_time"
            ),
        )
    )


def compute_publish_delays(
    messages: DataFrame, deadline_seconds: int = 60
) -> DataFrame:
    """Summarize the delay in seconds from window end to first publish, by hour of window end.

    Windows with a delay above ``deadline_seconds`` are counted as overdue.
    """
    key_schema = schemas.select_fields(
        schemas.CLIENT_METRICS_SCHEMA, "client_name", "date"
    )
    delay = (F.unix_micros(F.min("publish_time")) - F.unix_micros("window_end")) / 1e6
    return (
        decoding.decode_results(messages, "payload", key_schema)
        .dropna(subset="window_end")
        .groupBy("window_end", "client_name")
        .agg(delay.alias("delay"))
        .groupBy(_ceil_to_hour())
        .agg(
            F.count("*").alias("nr_windows"),
            F.count_if(F.col("delay") > deadline_seconds).alias("nr_overdue"),
            F.avg("delay").alias("mean_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def _ceil_to_hour() -> Column:
    """Round ``window_end`` up to a whole hour and format it as a date string."""
    hours = F.ceil(F.unix_seconds("window_end") / times.HOUR)
    return times.format_date(hours * times.HOUR).alias("hour_end")
