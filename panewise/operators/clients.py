"""Reports that break down and compare per-client delivery metrics.

Client names are matched exactly, and null is treated as a single client. All reports except the
outcome rates use the same events as the delivery metrics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise import schemas
from panewise.functions import times
from panewise.operators import measures, metrics, windows
from panewise.operators.joins import lookup_join
from panewise.operators.measures import Measure
from panewise.operators.metrics import CLIENT_KEYS
from panewise.operators.windows import WINDOWS_PER_BLOCK, DEFAULT_GRID, WindowGrid
from panewise.session import materialize


def _aggregate_delivery_windows(
    events: DataFrame,
    grid: WindowGrid,
    aggregates: Sequence[Measure],
    keys: Sequence[str] = CLIENT_KEYS,
) -> DataFrame:
    deliveries = events.filter(metrics.is_measurable_delivery())
    return windows.aggregate_windows(deliveries, grid, keys, aggregates)


def compute_outcome_rates(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Compute event counts by outcome, failure rate and cancel rate per client and window."""
    event_name = F.col("event_name")
    counts = [
        measures.count(),
        measures.count("nr_delivered", event_name == schemas.DELIVERED),
        measures.count("nr_failed", event_name == schemas.FAILED),
        measures.count("nr_canceled", event_name == schemas.CANCELED),
    ]
    return windows.aggregate_windows(events, grid, CLIENT_KEYS, counts).select(
        *CLIENT_KEYS,
        grid.date(),
        *[count.name for count in counts],
        F.expr("nr_events - nr_delivered - nr_failed - nr_canceled").alias("nr_other"),
        F.try_divide("nr_failed", "nr_events").alias("failure_rate"),
        F.try_divide("nr_canceled", "nr_events").alias("cancel_rate"),
    )


def compute_daily_usage(events: DataFrame) -> DataFrame:
    """Count deliveries, distinct translations, words and cumulative words per client and day."""
    running_window = Window.partitionBy(*CLIENT_KEYS).orderBy("event_day")
    return (
        events.filter(metrics.is_measurable_delivery())
        .groupBy(*CLIENT_KEYS, times.utc_day(F.col("event_time")).alias("event_day"))
        .agg(
            F.count("*").alias("nr_events"),
            F.count_distinct("translation_id").alias("nr_translations"),
            F.sum("nr_words").alias("total_nr_words"),
            F.avg("duration").alias("average_delivery_time"),
        )
        .withColumn("words_to_date", F.sum("total_nr_words").over(running_window))
    )


def compare_to_other_clients(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Compare each client's mean duration with that of all other clients' events in the window.

    The client's own totals are subtracted from the window totals, avoiding a pairwise self-join.
    """
    exact_measures = metrics.duration_measures(schemas.EXACT_DECIMAL)
    window_totals = _aggregate_delivery_windows(
        events, grid, exact_measures, keys=()
    ).withColumnsRenamed({"nr_events": "all_events", "total_duration": "all_duration"})
    joined = lookup_join(
        _aggregate_delivery_windows(events, grid, exact_measures),
        materialize(window_totals, "totals"),
        "window",
    )
    others_count = F.expr("all_events - nr_events")
    others_average = F.try_divide(
        F.expr("double(all_duration - total_duration)"), others_count
    )
    return joined.select(
        *CLIENT_KEYS,
        grid.date(),
        "nr_events",
        metrics.mean_duration(),
        others_count.alias("others_nr_events"),
        others_average.alias("others_average"),
        F.try_divide(metrics.mean_duration(), others_average).alias("delivery_ratio"),
    )


def rank_slowest_clients(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID, top: int = 5
) -> DataFrame:
    """Return the ``top`` clients by mean duration per window, breaking ties by name, nulls last.

    Spark applies the limit in each task before the shuffle, so a window's full set of clients is
    never shuffled to one partition.
    """
    rank_window = Window.partitionBy("window").orderBy(
        F.desc("average_delivery_time"), F.asc_nulls_last("client_name")
    )
    return (
        _aggregate_delivery_windows(events, grid, metrics.duration_measures())
        .select("window", *CLIENT_KEYS, "nr_events", metrics.mean_duration())
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(
            grid.date(), "place", *CLIENT_KEYS, "nr_events", "average_delivery_time"
        )
    )


def find_slowest_translations(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Return the event that determines ``slowest_translation`` for each client and window.

    Ties are broken by event time, ID (nulls last), duration and word count, all ascending.
    """
    sort_key = F.struct(
        metrics.words_per_second().alias("words_per_second"),
        "event_time",
        F.isnull("translation_id").alias("lacks_id"),
        "translation_id",
        "duration",
        "nr_words",
    )
    output_cols = [
        "translation_id",
        "event_time",
        "nr_words",
        "duration",
        "words_per_second",
    ]
    return _aggregate_delivery_windows(
        events, grid, [measures.min_measure("slowest", sort_key)]
    ).select(*CLIENT_KEYS, grid.date(), *[f"slowest.{name}" for name in output_cols])


def find_slow_episodes(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID, threshold: float = 60
) -> DataFrame:
    """Find runs of consecutive windows in which a client's mean duration exceeds ``threshold``.

    Runs are first found within each block of windows. Only those that touch a block boundary are
    then grouped per client and merged across blocks.
    """
    slow_windows = (
        _aggregate_delivery_windows(events, grid, metrics.duration_measures())
        .withColumn("peak_average", metrics.mean_duration())
        .filter(F.col("peak_average") > threshold)
        .selectExpr(
            *CLIENT_KEYS,
            "window AS first_window",
            "window AS last_window",
            "peak_average",
        )
    )
    first_window = F.col("first_window")
    last_window = F.col("last_window")
    block_spans = _merge_adjacent_spans(
        slow_windows, F.floor(first_window / WINDOWS_PER_BLOCK)
    )
    is_interior = (first_window % WINDOWS_PER_BLOCK != 0) & (
        (last_window + 1) % WINDOWS_PER_BLOCK != 0
    )
    return _merge_adjacent_spans(block_spans, F.when(is_interior, first_window)).select(
        *CLIENT_KEYS,
        grid.date("first_window").alias("first_date"),
        grid.date("last_window").alias("last_date"),
        (last_window - first_window + 1).alias("nr_windows"),
        "peak_average",
    )


def _merge_adjacent_spans(spans: DataFrame, partition_key: Column) -> DataFrame:
    """Merge contiguous spans per client and ``partition_key`` (gaps and islands)."""
    running_window = Window.partitionBy(*CLIENT_KEYS, "scope").orderBy("first_window")
    cumulative_length = F.sum(F.expr("last_window - first_window + 1")).over(
        running_window
    )
    return (
        spans.withColumn("scope", partition_key)
        .withColumn("skipped", F.col("last_window") - cumulative_length)
        .groupBy(*CLIENT_KEYS, "scope", "skipped")
        .agg(
            F.min("first_window").alias("first_window"),
            F.max("last_window").alias("last_window"),
            F.max("peak_average").alias("peak_average"),
        )
    )


def find_peak_windows(events: DataFrame, grid: WindowGrid = DEFAULT_GRID) -> DataFrame:
    """Return each client's window with the most delivered words, choosing the earliest on ties."""
    volume_measures = [measures.count(), measures.total("total_nr_words", "nr_words")]
    sort_key = F.expr("struct(total_nr_words, -window AS earliness, window, nr_events)")
    return (
        _aggregate_delivery_windows(events, grid, volume_measures)
        .groupBy(*CLIENT_KEYS)
        .agg(F.max(sort_key).alias("peak"), F.count("*").alias("nr_active_windows"))
        .select(*CLIENT_KEYS, "peak.*", "nr_active_windows")
        .select(
            *CLIENT_KEYS,
            grid.date(),
            "nr_events",
            "total_nr_words",
            "nr_active_windows",
        )
    )
