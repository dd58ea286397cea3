"""The two published outputs: the moving average over all events and the delivery metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from panewise import schemas
from panewise.functions.rounding import round_hundredths
from panewise.operators import measures
from panewise.operators.measures import Measure
from panewise.operators.windows import DEFAULT_GRID, WindowGrid, aggregate_windows

CLIENT_KEYS = ("client_name",)
LANGUAGE_PAIR_KEYS = ("source_language", "target_language")
# Event columns required to compute the delivery metrics.
DELIVERY_COLUMNS = ("client_name", "event_name", "event_time", "nr_words", "duration")


def is_delivered() -> Column:
    """Match delivered translation events by exact event name."""
    return F.col("event_name") == schemas.DELIVERED


def is_measurable() -> Column:
    """Match events that have an event time, a word count and a non-zero duration."""
    return (
        F.isnotnull("event_time") & F.isnotnull("nr_words") & (F.col("duration") != 0)
    )


def is_measurable_delivery() -> Column:
    """Match events that are included in the delivery metrics."""
    return is_delivered() & is_measurable()


def words_per_second() -> Column:
    """Return the translation speed, or null if an input is null or the duration is zero."""
    return F.try_divide("nr_words", "duration")


def duration_measures(total_type: DataType | str = "double") -> list[Measure]:
    """Return the count and sum measures required by :func:`mean_duration`.

    A double sum is exact up to 2**53 seconds and cannot overflow on extreme durations. Use
    ``bigint`` when the sum itself is published.
    """
    return [
        measures.count(),
        measures.total("total_duration", F.col("duration").cast(total_type)),
    ]


def mean_duration(total_col: str = "total_duration") -> Column:
    """Compute the unrounded ``average_delivery_time`` from :func:`duration_measures`."""
    return F.try_divide(F.col(total_col).cast("double"), "nr_events").alias(
        "average_delivery_time"
    )


def delivery_measures() -> list[Measure]:
    """Return the measures required by :func:`delivery_metric_columns`."""
    return [
        *duration_measures(),
        measures.total("total_nr_words", "nr_words"),
        measures.min_measure("least_speed", words_per_second()),
    ]


def rounded_metric_columns() -> dict[str, Column]:
    """Return the two rounded metrics derived from :func:`delivery_measures`, keyed by name."""
    return {
        "slowest_translation": round_hundredths(F.col("least_speed")),
        "average_delivery_time": round_hundredths(mean_duration()),
    }


def delivery_metric_columns() -> list[Column]:
    """Return the four metric columns published for a window of delivered translations."""
    rounded_cols = [
        metric.alias(name) for name, metric in rounded_metric_columns().items()
    ]
    return [F.col("nr_events"), F.col("total_nr_words"), *rounded_cols]


def compute_moving_average(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute the event count and mean duration per window, regardless of event outcome."""
    window_aggs = aggregate_windows(
        events.dropna(subset="duration"), grid, (), duration_measures()
    )
    return window_aggs.select(grid.date(), "nr_events", mean_duration())


def compute_window_totals(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute the moving average and the exact total duration per window."""
    valid_events = events.dropna(subset="duration")
    window_aggs = aggregate_windows(valid_events, grid, (), duration_measures("bigint"))
    return window_aggs.select(
        grid.date(), "nr_events", "total_duration", mean_duration()
    )


def compute_delivery_metrics(
    events: DataFrame,
    grid: WindowGrid = DEFAULT_GRID,
    keys: Sequence[str] = CLIENT_KEYS,
    extra: Sequence[Measure] = (),
    selected: Column | None = None,
) -> DataFrame:
    """Compute delivery count, total words, minimum speed and mean duration per key and window.

    ``extra`` measures are appended as additional columns. ``selected`` is a predicate that
    replaces the default filter on delivered events.
    """
    deliveries = events.filter(is_delivered() if selected is None else selected)
    deliveries = deliveries.filter(is_measurable())
    window_aggs = aggregate_windows(
        deliveries, grid, keys, [*delivery_measures(), *extra]
    )
    extra_names = [measure.name for measure in extra]
    return window_aggs.select(
        *keys, *delivery_metric_columns(), grid.date(), *extra_names
    )


def compute_translation_speeds(events: DataFrame) -> DataFrame:
    """Compute each delivered translation's speed, both exact and rounded like the metrics."""
    return events.filter(is_delivered()).select(
        "translation_id",
        "client_name",
        "event_time",
        "nr_words",
        "duration",
        words_per_second().alias("words_per_second"),
        round_hundredths(words_per_second()).alias("rounded_speed"),
    )
