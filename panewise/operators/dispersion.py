"""Exact median and dispersion of durations per client and window.

Events are aggregated into a duration histogram per pane, and the median is derived from the
cumulative count of each window's sorted histogram. Durations are never collected into a list.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.operators import measures, metrics, windows
from panewise.operators.joins import lookup_join
from panewise.operators.metrics import CLIENT_KEYS
from panewise.operators.windows import DEFAULT_GRID, WindowGrid
from panewise.session import materialize

# Maximum number of histogram bins per client and block of windows to process in a single task.
MAX_VALUES_PER_TASK = 100_000
# Histograms have many rows per window, so use smaller blocks to limit task size.
_WINDOWS_PER_BLOCK = 32


def compute_duration_stats(
    events: DataFrame,
    grid: WindowGrid = DEFAULT_GRID,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Compute the min, median, max and population standard deviation of delivery durations."""
    windowed = windows.assign_window_range(
        events.filter(metrics.is_measurable_delivery()), grid
    )
    panes = windows.aggregate_panes(
        windowed, [*CLIENT_KEYS, "duration"], [measures.count("n")]
    )
    bins = windows.split_at_block_boundaries(
        materialize(panes, "duration-panes"), _WINDOWS_PER_BLOCK
    )
    bins = bins.withColumn("place", F.struct(*CLIENT_KEYS, "block"))
    skewed_keys = materialize(
        bins.groupBy("place").count().filter(F.col("count") > max_values_per_task),
        "wide",
    )
    if skewed_keys.isEmpty():
        ranked = _rank_within_partitions(bins)
    else:
        bins = lookup_join(bins, skewed_keys, "place")
        ranked = _rank_within_partitions(bins.filter("count IS NULL")).unionByName(
            _rank_across_ranges(bins.filter("count IS NOT NULL")),
            allowMissingColumns=True,
        )
    # Shift by the window minimum to keep the variance numerically stable for large durations.
    return (
        ranked.withColumn("above", F.expr("double(duration) - lowest"))
        .groupBy("window", *CLIENT_KEYS, "block")
        .agg(
            F.sum("n").alias("nr_events"),
            F.min("duration").alias("min_duration"),
            F.max("duration").alias("max_duration"),
            F.expr("min(if(2 * n_so_far >= n_all, duration, null))").alias(
                "lower_middle"
            ),
            F.expr("min(if(2 * n_so_far > n_all, duration, null))").alias(
                "upper_middle"
            ),
            F.expr("sum(n) * sum(n * above * above) - pow(sum(n * above), 2)").alias(
                "scatter"
            ),
        )
        .select(
            *CLIENT_KEYS,
            grid.date(),
            "nr_events",
            "min_duration",
            F.expr("lower_middle / 2 + upper_middle / 2").alias("median_duration"),
            "max_duration",
            F.expr("sqrt(greatest(scatter, 0)) / nr_events").alias("stddev_duration"),
        )
    )


def _rank_within_partitions(panes: DataFrame) -> DataFrame:
    """Build histograms with running count ``n_so_far``, total ``n_all`` and minimum ``lowest``."""
    histograms = windows.explode_windows(
        windows.partition_by_block(panes, CLIENT_KEYS, _WINDOWS_PER_BLOCK)
    )
    histogram_window = Window.partitionBy("window", *CLIENT_KEYS, "block")
    running_window = histogram_window.orderBy("duration").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histograms.withColumns(
        {
            "n_so_far": F.sum("n").over(running_window),
            "n_all": F.sum("n").over(unbounded_window),
            "lowest": F.first("duration").over(unbounded_window),
        }
    )


def _rank_across_ranges(panes: DataFrame) -> DataFrame:
    """Like :func:`_rank_within_partitions`, but over range partitions that exchange only totals."""
    partitioned = windows.explode_windows(panes).repartitionByRange(
        "window", *CLIENT_KEYS, "duration"
    )
    # Range boundaries are sampled, so materialize to give both reads below the same partitions.
    bins = materialize(
        partitioned.withColumn("part", F.spark_partition_id()), "histograms"
    )
    bins = bins.withColumn("histogram", F.struct("window", *CLIENT_KEYS))

    histogram_window = Window.partitionBy("histogram")
    partition_stats = (
        bins.groupBy("histogram", "part")
        .agg(F.sum("n").alias("n"), F.min("duration").alias("duration"))
        .select(
            "histogram",
            "part",
            (F.sum("n").over(histogram_window.orderBy("part")) - F.col("n")).alias(
                "n_before"
            ),
            F.sum("n").over(histogram_window).alias("n_all"),
            F.min("duration").over(histogram_window).alias("lowest"),
        )
    )
    partition_window = Window.partitionBy("histogram", "part").orderBy("duration")
    local_running_count = F.sum("n").over(
        partition_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return bins.join(partition_stats, ["histogram", "part"]).withColumn(
        "n_so_far", F.col("n_before") + local_running_count
    )
