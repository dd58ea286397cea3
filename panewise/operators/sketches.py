"""Approximate quantiles and distinct counts per window, using bounded-size mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.operators import measures
from panewise.operators.measures import Measure
from panewise.operators.windows import DEFAULT_GRID, WindowGrid, aggregate_windows

# KLL sketches are exact up to this many values. Above that, the rank error is about 0.25% at
# 99% confidence, well within the 1% error bound documented for the reports.
_KLL_SIZE = 1024
# Theta sketches are exact up to 2**14 distinct values, with a 0.8% standard error above that.
_THETA_LG_NOM_ENTRIES = 14


def integer_quantile_sketch(name: str, column: Column | str) -> Measure:
    """Build a KLL sketch measure for use with ``kll_sketch_get_quantile_bigint``."""
    return Measure(
        name,
        F.kll_sketch_agg_bigint(column, _KLL_SIZE),
        lambda sketch: F.kll_merge_agg_bigint(sketch, _KLL_SIZE),
    )


def double_quantile_sketch(name: str, column: Column | str) -> Measure:
    """Build a KLL sketch measure for use with ``kll_sketch_get_quantile_double``."""
    return Measure(
        name,
        F.kll_sketch_agg_double(column, _KLL_SIZE),
        lambda sketch: F.kll_merge_agg_double(sketch, _KLL_SIZE),
    )


def distinct_count_sketch(name: str, column: Column | str) -> Measure:
    """Build a Theta sketch measure of non-null values for use with ``theta_sketch_estimate``."""
    return Measure(
        name,
        F.theta_sketch_agg(column, _THETA_LG_NOM_ENTRIES),
        lambda sketch: F.theta_union_agg(sketch, _THETA_LG_NOM_ENTRIES),
    )


def estimate_duration_percentiles(
    events: DataFrame, ranks: Mapping[str, float], grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Estimate duration percentiles per window, with one column for each entry in ``ranks``.

    Each estimate is an observed duration within 1% of the requested rank.
    """
    aggs = [measures.count(), integer_quantile_sketch("durations", "duration")]
    quantiles = [
        F.kll_sketch_get_quantile_bigint("durations", F.lit(rank)).alias(name)
        for name, rank in ranks.items()
    ]
    window_aggs = aggregate_windows(events.dropna(subset="duration"), grid, (), aggs)
    return window_aggs.select(grid.date(), "nr_events", *quantiles)


def estimate_distinct_counts(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID
) -> DataFrame:
    """Count events and estimate the number of distinct clients and translations per window.

    The estimates depend only on the set of values, not on row order or duplicates.
    """
    source_cols = {"nr_clients": "client_name", "nr_translations": "translation_id"}
    # Hash the values first, because the sketch ignores empty strings.
    hashes = {
        name: F.when(F.isnotnull(name), F.xxhash64(name))
        for name in source_cols.values()
    }
    sketches = [
        distinct_count_sketch(name, column) for name, column in source_cols.items()
    ]
    window_aggs = aggregate_windows(
        events.withColumns(hashes), grid, (), [measures.count(), *sketches]
    )
    estimates = [F.theta_sketch_estimate(name).alias(name) for name in source_cols]
    return window_aggs.select(grid.date(), "nr_events", *estimates)
