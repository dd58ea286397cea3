"""Compute each client's baseline delivery time by iterative sigma clipping.

Events are aggregated into a duration histogram per client. Small histograms are clipped to
convergence within a single task. Larger ones stay distributed and are clipped one iteration at
a time from their sums. Both paths detect outliers with exact integer arithmetic, so a duration
that lies exactly on a bound is kept.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.operators import metrics
from panewise.operators.joins import lookup_join
from panewise.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from panewise.session import materialize, new_shared_path

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of distinct durations per client that a single task holds in memory.
MAX_TASK_HISTOGRAM_WIDTH = 100_000

_MEAN_STDDEV_SCHEMA = build_schema(baseline_mean=DOUBLE, baseline_stddev=DOUBLE)
_CLIP_PASS_SCHEMA = build_schema(
    build_schema(low=BIGINT, high=BIGINT), _MEAN_STDDEV_SCHEMA
)
_STATS_SCHEMA = build_schema(
    build_schema(nr_events=BIGINT, nr_kept=BIGINT, nr_rounds=INT),
    _MEAN_STDDEV_SCHEMA,
    max_kept=BIGINT,
)
BASELINE_SCHEMA = build_schema(build_schema(client_name=STRING), _STATS_SCHEMA)


def compute_clipped_baselines(
    events: DataFrame, deviations: int = 3, task_width: int = MAX_TASK_HISTOGRAM_WIDTH
) -> DataFrame:
    """Return per-client delivery duration statistics after iterative sigma clipping.

    Each iteration removes durations more than ``deviations`` standard deviations from the mean of
    the remaining ones. ``nr_rounds`` counts the iterations that removed at least one duration.
    """
    if not isinstance(deviations, int) or deviations < 1:
        raise ValueError(
            f"deviations must be a whole number above 0, not {deviations!r}"
        )
    deliveries = events.where(metrics.is_delivered() & (F.col("duration") >= 1))
    histograms = materialize(
        deliveries.groupBy("client_name", "duration").count(), "durations"
    )
    wide_clients = (
        histograms.groupBy("client_name")
        .agg(
            F.count("*").alias("width"),
            F.sum("count").alias("nr_events"),
            F.min("duration").alias("low"),
            F.max("duration").alias("high"),
            F.lit(0).alias("nr_rounds"),
        )
        .where(F.col("width") > task_width)
    )
    if wide_clients.isEmpty():
        return _sigma_clip_local(histograms, deviations)
    wide_clients = materialize(wide_clients, "wide-clients")
    with_width = lookup_join(
        histograms, wide_clients.select("client_name", "width"), "client_name"
    )
    wide_histograms = materialize(
        with_width.where("width IS NOT NULL").drop("width"), "wide-durations"
    )
    return _sigma_clip_local(with_width.where("width IS NULL"), deviations).unionByName(
        _sigma_clip_distributed(wide_histograms, wide_clients, deviations)
    )


def _sigma_clip_local(histograms: DataFrame, deviations: int) -> DataFrame:
    @F.pandas_udf(_STATS_SCHEMA)
    def clip(durations: pd.Series, counts: pd.Series) -> pd.DataFrame:
        rows = [
            _sigma_clip_histogram(d.tolist(), n.tolist(), deviations)
            for d, n in zip(durations, counts)
        ]
        return pd.DataFrame(rows, columns=_STATS_SCHEMA.names)

    bins = F.sort_array(F.collect_list(F.struct("duration", "count"))).alias("bars")
    return (
        histograms.groupBy("client_name")
        .agg(bins)
        .select("client_name", clip("bars.duration", "bars.count").alias("figures"))
        .select("client_name", "figures.*")
    )


def _sigma_clip_distributed(
    histograms: DataFrame, pending: DataFrame, deviations: int
) -> DataFrame:
    """Clip histograms across the cluster, materializing each iteration to truncate lineage."""

    @F.pandas_udf(_CLIP_PASS_SCHEMA)
    def compute_bounds(sums: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for values in sums.itertuples(index=False):
            min_kept, max_kept, count, total, upper, cross, lower = map(int, values)
            sum_squares = (upper << 64) + (cross << 33) + lower
            low, high, mean, stddev = _compute_clip_bounds(
                count, total, sum_squares, deviations
            )
            rows.append((max(low, min_kept), min(high, max_kept), mean, stddev))
        return pd.DataFrame(rows, columns=_CLIP_PASS_SCHEMA.names)

    # Squares of 64-bit integers can overflow a decimal, so sum products of their 32-bit halves.
    count = F.col("count").cast("decimal(38, 0)")
    upper = F.shiftright("duration", 32)
    lower = F.col("duration").bitwiseAND(2**32 - 1)
    sums = {
        "min_kept": F.min("duration"),
        "max_kept": F.max("duration"),
        "nr_kept": F.sum("count"),
        "total": F.sum(count * F.col("duration")),
        "upper": F.sum(count * upper * upper),
        "mixed": F.sum(count * upper * lower),
        "lower": F.sum(count * lower * lower),
    }
    has_converged = F.expr("low = min_kept AND high = max_kept")
    spark = histograms.sparkSession
    output_path = new_shared_path(spark, "baselines")
    while not pending.isEmpty():
        stats = (
            lookup_join(histograms, pending, "client_name")
            .where("duration BETWEEN low AND high")
            .groupBy("client_name", "nr_events", "nr_rounds")
            .agg(*[value.alias(name) for name, value in sums.items()])
            .withColumn("outcome", compute_bounds(F.struct(*sums)))
        )
        stats = materialize(stats.select("*", "outcome.*").drop("outcome"), "clipping")
        stats.where(has_converged).select(BASELINE_SCHEMA.names).write.mode(
            "append"
        ).parquet(output_path)
        pending = stats.where(~has_converged).selectExpr(
            "client_name", "nr_events", "low", "high", "nr_rounds + 1 AS nr_rounds"
        )
    return spark.read.schema(BASELINE_SCHEMA).parquet(output_path)


def _sigma_clip_histogram(
    durations: list[int], counts: list[int], deviations: int
) -> tuple:
    """Clip one sorted histogram and return its statistics. Retained bins are always contiguous."""
    prefix_sums = [
        list(accumulate((n * d**power for d, n in zip(durations, counts)), initial=0))
        for power in range(3)
    ]
    start, end, nr_rounds = 0, len(durations), 0
    while True:
        count, total, sum_squares = (sums[end] - sums[start] for sums in prefix_sums)
        low, high, mean, stddev = _compute_clip_bounds(
            count, total, sum_squares, deviations
        )
        new_range = bisect_left(durations, low, start, end), bisect_right(
            durations, high, start, end
        )
        if new_range == (start, end):
            return (
                prefix_sums[0][-1],
                count,
                nr_rounds,
                mean,
                stddev,
                durations[end - 1],
            )
        (start, end), nr_rounds = new_range, nr_rounds + 1


def _compute_clip_bounds(
    count: int, total: int, sum_squares: int, deviations: int
) -> tuple:
    """Return the inclusive lower and upper clip bounds, the mean and the standard deviation."""
    scaled_variance = count * sum_squares - total**2
    scaled_margin = math.isqrt(deviations**2 * scaled_variance)
    low = -((scaled_margin - total) // count)
    high = (total + scaled_margin) // count
    return low, high, total / count, math.sqrt(scaled_variance / count**2)
