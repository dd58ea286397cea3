"""Detect windows in which a client deviates from its baseline volume, speed or failure rate.

Deviations are scored in standard deviations. Counts are modelled as negative binomial because
client traffic is bursty. Speeds are compared on a log scale, and failure rates after the
variance-stabilizing arcsine transform. Each client's baseline is shrunk towards a global prior
whose weight falls as the client's history grows, so every client can be scored.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.times import DAY, HOUR
from panewise.models.predictions import has_failed, is_timed_delivery
from panewise.operators import measures, metrics
from panewise.operators.joins import lookup_join
from panewise.operators.metrics import CLIENT_KEYS
from panewise.operators.windows import DEFAULT_GRID, WindowGrid, aggregate_windows
from panewise.session import materialize

# Weight of the global prior, as an equivalent number of the client's own events.
_PRIOR_EVENTS = 20
# Lower bounds on dispersion, so that a very stable client is not flagged for a minor fluctuation.
_MIN_VOLUME_SPREAD = 0.3
_MIN_SPEED_SPREAD = 0.1
# Events in a window are correlated, so the effective sample size is capped at this value.
# Otherwise every small fluctuation of a high-volume client would be significant.
_MAX_INDEPENDENT_EVENTS = 50
_SUM_COLUMNS = ("nr_events", "nr_failed", "nr_timed", "speed_sum", "speed_squares")


def flag_anomalies(
    events: DataFrame, grid: WindowGrid = DEFAULT_GRID, threshold: float = 3.5
) -> DataFrame:
    """Return windows with a score beyond ``threshold``, with observed and baseline values.

    ``anomalies`` lists which of surge, lull, slow, fast and failures apply. Baseline volume is
    estimated per hour of day. Empty windows are included on the client's active days, between its
    first and last event. An empty window alone is weak evidence for a bursty client, so it is also
    flagged as a lull if events were expected and there is a service-wide lull (``service_score``).
    """
    activity = materialize(_aggregate_activity(events, grid), "activity")
    outages = materialize(
        _find_service_lulls(activity, grid, threshold), "service-lulls"
    )
    hours = materialize(_aggregate_active_hours(activity, grid), "watched-hours")
    volume_baseline = materialize(_compute_volume_baseline(hours, grid), "usual-volume")
    outcome_baseline = materialize(
        _compute_outcome_baseline(hours, grid), "usual-outcome"
    )

    # Generate empty windows only for the hours in which one could be flagged.
    outage_hours = outages.groupBy("hour").agg(F.count("*").alias("nr_outages"))
    enriched_hours = lookup_join(
        lookup_join(hours, volume_baseline, "client_hour"), outage_hours, "hour"
    )
    in_outage = F.expr("usual_events >= 1 AND nr_outages > 0")
    is_candidate = in_outage | (_volume_score(F.lit(0)) < -threshold)
    windows = _add_empty_windows(activity, enriched_hours.filter(is_candidate))
    windows = lookup_join(
        lookup_join(windows, volume_baseline, "client_hour"),
        outcome_baseline,
        "client_name",
    )
    scored = _score_windows(lookup_join(windows, outages.drop("hour"), "window"), grid)

    service_lull_score = F.expr(
        "if(nr_events = 0 AND usual_events >= 1, service_score, NULL)"
    )
    anomaly_scores = {
        "surge": F.col("volume_score"),
        "lull": -F.least("volume_score", service_lull_score),
        "slow": -F.col("speed_score"),
        "fast": F.col("speed_score"),
        "failures": F.col("failure_score"),
    }
    labels = [F.when(score > threshold, name) for name, score in anomaly_scores.items()]
    max_score = F.greatest(*anomaly_scores.values())
    return scored.filter(max_score > threshold).withColumn(
        "anomalies", F.concat_ws(",", *labels)
    )


def _aggregate_activity(events: DataFrame, grid: WindowGrid) -> DataFrame:
    log_speed = F.when(is_timed_delivery(), F.log(metrics.words_per_second()))
    aggregations = [
        measures.count(),
        measures.count("nr_failed", has_failed()),
        measures.count("nr_timed", is_timed_delivery()),
        measures.total("speed_sum", log_speed),
        measures.total("speed_squares", log_speed * log_speed),
    ]
    hour = F.floor(grid.end_seconds(F.col("window")) / HOUR)
    windows = aggregate_windows(events, grid, CLIENT_KEYS, aggregations).withColumn(
        "hour", hour
    )
    return windows.withColumn("client_hour", _client_hour_key())


def _find_service_lulls(
    activity: DataFrame, grid: WindowGrid, threshold: float
) -> DataFrame:
    """Return windows in which the total volume across all clients is anomalously low."""
    service = activity.groupBy("window", "hour", F.lit("").alias("client_name")).agg(
        *_sum_aggregations()
    )
    service = service.withColumn("client_hour", _client_hour_key())
    hours = materialize(_aggregate_active_hours(service, grid), "service-hours")
    windows = lookup_join(
        _add_empty_windows(service, hours),
        _compute_volume_baseline(hours, grid),
        "client_hour",
    )
    score = _volume_score(F.col("nr_events"))
    return windows.filter(score < -threshold).select(
        "window", "hour", score.alias("service_score")
    )


def _add_empty_windows(activity: DataFrame, hours: DataFrame) -> DataFrame:
    missing_windows = F.array_except(
        F.sequence("first_window", "last_window"), "filled"
    )
    empty = hours.select(
        *CLIENT_KEYS, "hour", "client_hour", F.explode(missing_windows).alias("window")
    )
    return activity.unionByName(empty, allowMissingColumns=True).fillna(0, _SUM_COLUMNS)


def _sum_aggregations() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _client_hour_key() -> Column:
    return F.struct("client_name", F.pmod("hour", F.lit(DAY // HOUR)).alias("of_day"))


def _aggregate_active_hours(activity: DataFrame, grid: WindowGrid) -> DataFrame:
    """Return the window range, ``filled`` windows and sums per hour of a client's active days."""
    nonempty_hours = activity.groupBy(*CLIENT_KEYS, "hour").agg(
        F.collect_list("window").alias("filled"),
        F.sum(F.pow("nr_events", 2)).alias("squares"),
        *_sum_aggregations(),
    )
    midnight = F.col("hour") - F.pmod("hour", F.lit(DAY // HOUR))
    days = nonempty_hours.select(
        *CLIENT_KEYS, F.sequence(midnight, midnight + 23).alias("hour")
    ).distinct()
    hours = (
        nonempty_hours.unionByName(
            days.withColumn("hour", F.explode("hour")), allowMissingColumns=True
        )
        .repartition(*CLIENT_KEYS)
        .groupBy(*CLIENT_KEYS, "hour")
        .agg(
            F.flatten(F.collect_list("filled")).alias("filled"),
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("squares", *_SUM_COLUMNS)
            ),
        )
    )

    def first_window_ending_in(hour: Column) -> Column:
        return F.ceil((hour * HOUR - grid.size) / grid.period)

    by_client = Window.partitionBy(*CLIENT_KEYS)
    hour = F.col("hour")
    first = F.greatest(
        first_window_ending_in(hour), F.min(F.array_min("filled")).over(by_client)
    )
    last = F.least(
        first_window_ending_in(hour + 1) - 1,
        F.max(F.array_max("filled")).over(by_client),
    )
    return (
        hours.withColumns({"first_window": first, "last_window": last})
        .withColumn("client_hour", _client_hour_key())
        .withColumn("nr_windows", F.expr("last_window - first_window + 1"))
        .filter("nr_windows > 0")
    )


def _compute_volume_baseline(hours: DataFrame, grid: WindowGrid) -> DataFrame:
    """Estimate the mean event count per window and its ``burstiness`` for each ``client_hour``.

    Empty windows are included. The prior is the client's overall rate scaled by the global daily
    seasonality. Burstiness is the overdispersion: variance in excess of Poisson, divided by the
    squared mean.
    """

    def client_sum(expr: str) -> Column:
        return F.sum(F.expr(expr)).over(Window.partitionBy("client_hour.client_name"))

    hour_of_day = F.col("client_hour.of_day")
    hourly_rates = dict(
        hours.groupBy(hour_of_day)
        .agg(F.sum("nr_events") / F.sum("nr_windows"))
        .collect()
    )
    seasonality = F.lit([hourly_rates.get(hour, 0.0) for hour in range(DAY // HOUR)])[
        hour_of_day.cast("int")
    ]
    totals = (
        F.sum(name).alias(name) for name in ("nr_events", "squares", "nr_windows")
    )
    stats = hours.groupBy("client_hour").agg(*totals).withColumn("shape", seasonality)

    prior = F.col("shape") * client_sum("nr_events") / client_sum("shape * nr_windows")
    sample_size = client_sum("nr_events") / _window_overlap_factor(grid) / (DAY // HOUR)
    client_weight = sample_size / (sample_size + _PRIOR_EVENTS)
    stats = stats.withColumn(
        "rate", prior + client_weight * (F.expr("nr_events / nr_windows") - prior)
    )
    excess_variance = client_sum(
        "squares - 2 * rate * nr_events + (rate - 1) * rate * nr_windows"
    )
    overdispersion = excess_variance / client_sum("rate * rate * nr_windows")
    return stats.select(
        "client_hour",
        F.col("rate").alias("usual_events"),
        F.greatest(overdispersion, F.lit(_MIN_VOLUME_SPREAD**2)).alias("burstiness"),
    )


def _compute_outcome_baseline(hours: DataFrame, grid: WindowGrid) -> DataFrame:
    """Estimate each client's mean and standard deviation of log speed, and its failure rate."""
    overlap_adjusted_sums = (
        (F.sum(name) / _window_overlap_factor(grid)).alias(name)
        for name in _SUM_COLUMNS
    )
    client_totals = hours.groupBy(*CLIENT_KEYS).agg(*overlap_adjusted_sums)
    ratios = {
        "speed_sum": "nr_timed",
        "speed_squares": "nr_timed",
        "nr_failed": "nr_events",
    }
    global_means = hours.agg(
        *(F.try_divide(F.sum(a), F.sum(b)).alias(a) for a, b in ratios.items())
    )
    mean, mean_square, failure_rate = (
        (F.col(total) + _PRIOR_EVENTS * (prior or 0)) / (F.col(count) + _PRIOR_EVENTS)
        for (total, count), prior in zip(ratios.items(), global_means.first())
    )
    variance = F.greatest(mean_square - mean * mean, F.lit(_MIN_SPEED_SPREAD**2))
    return client_totals.select(
        *CLIENT_KEYS,
        mean.alias("speed_level"),
        F.sqrt(variance).alias("speed_spread"),
        failure_rate.alias("usual_failure_rate"),
    )


def _window_overlap_factor(grid: WindowGrid) -> float:
    return max(1, grid.size / grid.period)


def _volume_score(count: Column) -> Column:
    """Return the deviance residual of a count under the negative binomial distribution."""
    expected = F.col("usual_events")
    shape = 1 / F.col("burstiness")
    log_ratio_term = F.zeroifnull(count * F.log(F.try_divide(count, expected)))
    deviance = 2 * (
        log_ratio_term - (count + shape) * F.log((count + shape) / (expected + shape))
    )
    return F.signum(count - expected) * F.sqrt(F.greatest(deviance, F.lit(0)))


def _score_windows(windows: DataFrame, grid: WindowGrid) -> DataFrame:
    def sqrt_effective_n(count_col: str) -> Column:
        return F.sqrt(
            F.col(count_col) / (1 + F.col(count_col) / _MAX_INDEPENDENT_EVENTS)
        )

    observed = {
        "speed": F.try_divide("speed_sum", "nr_timed"),
        "failure_rate": F.try_divide("nr_failed", "nr_events"),
    }
    speed_change = F.expr("(speed - speed_level) / speed_spread")
    failure_change = F.expr(
        "2 * (asin(sqrt(failure_rate)) - asin(sqrt(usual_failure_rate)))"
    )
    return windows.withColumns(observed).select(
        *CLIENT_KEYS,
        grid.date(),
        "nr_events",
        "usual_events",
        F.exp("speed").alias("words_per_second"),
        F.exp("speed_level").alias("usual_words_per_second"),
        "failure_rate",
        "usual_failure_rate",
        _volume_score(F.col("nr_events")).alias("volume_score"),
        (speed_change * sqrt_effective_n("nr_timed")).alias("speed_score"),
        (failure_change * sqrt_effective_n("nr_events")).alias("failure_score"),
        "service_score",
    )
