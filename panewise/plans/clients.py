"""Delivery metrics over stored events, and related drill-down reports."""

from pyspark.sql import DataFrame, SparkSession

from panewise.functions.times import HOUR, MINUTE
from panewise.operators import clients, dispersion, metrics, series
from panewise.plans import sql_parts as sql
from panewise.sources.tables import read_events

_CLIENT_AVERAGES_SQL = f"""(
    SELECT client_name, date, window_end, count(*) AS nr_events, sum(duration) AS total,
        sum(duration) / count(*) AS average_delivery_time
    FROM {sql.DELIVERY_WINDOWS} GROUP BY ALL)"""


def client_sliding_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delivery metrics per client over ten-minute sliding windows.

    The metrics are delivery count, total words, minimum speed and mean duration.
    """
    return metrics.compute_delivery_metrics(read_events(spark, folder))


CLIENT_SLIDING_METRICS_SQL = sql.delivery_metrics_query(sql.STORED_EVENTS)


def language_pair_sliding_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the delivery metrics per source and target language, to identify slow pairs."""
    return metrics.compute_delivery_metrics(
        read_events(spark, folder), keys=metrics.LANGUAGE_PAIR_KEYS
    )


LANGUAGE_PAIR_SLIDING_METRICS_SQL = sql.delivery_metrics_query(
    sql.STORED_EVENTS, "source_language, target_language"
)


def translation_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact and rounded words per second of each delivery."""
    return metrics.compute_translation_speeds(read_events(spark, folder))


TRANSLATION_SPEED_SQL = f"""
    SELECT translation_id, client_name, event_time, nr_words, duration,
        nr_words / nullif(duration, 0) AS words_per_second,
        {sql.round_double("words_per_second")} AS rounded_speed
    FROM {sql.STORED_EVENTS} WHERE event_name = 'translation_delivered'"""


def client_outcome_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute outcome counts and rates per client and window, which the delivery metrics omit."""
    return clients.compute_outcome_rates(read_events(spark, folder))


CLIENT_OUTCOME_RATES_SQL = f"""
    SELECT client_name, date, count(*) AS nr_events,
        count(*) FILTER (event_name = 'translation_delivered') AS nr_delivered,
        count(*) FILTER (event_name = 'translation_failed') AS nr_failed,
        count(*) FILTER (event_name = 'translation_canceled') AS nr_canceled,
        nr_events - nr_delivered - nr_failed - nr_canceled AS nr_other,
        nr_failed / nr_events AS failure_rate, nr_canceled / nr_events AS cancel_rate
    FROM {sql.explode_windows(sql.STORED_EVENTS)} GROUP BY client_name, date"""


def client_duration_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Compute min, max, exact median and standard deviation of duration per client and window."""
    return dispersion.compute_duration_stats(read_events(spark, folder))


CLIENT_DURATION_SPREAD_SQL = f"""
    SELECT client_name, date, count(*) AS nr_events, min(duration) AS min_duration,
        median(duration::DOUBLE) AS median_duration, max(duration) AS max_duration,
        stddev_pop(duration) AS stddev_duration
    FROM {sql.DELIVERY_WINDOWS} GROUP BY ALL"""


def client_daily_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's daily usage and cumulative word count."""
    return clients.compute_daily_usage(read_events(spark, folder))


CLIENT_DAILY_USAGE_SQL = f"""
    SELECT client_name, event_time::DATE AS event_day, count(*) AS nr_events,
        count(DISTINCT translation_id) AS nr_translations,
        sum(nr_words)::BIGINT AS total_nr_words, avg(duration) AS average_delivery_time,
        sum(sum(nr_words)) OVER (PARTITION BY client_name ORDER BY event_day)::BIGINT
            AS words_to_date
    FROM {sql.filter_deliveries(sql.STORED_EVENTS)} GROUP BY client_name, event_day"""


def client_vs_others_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each client's moving average with that of all other clients combined.

    This shows whether a slowdown is client-specific or service-wide.
    """
    return clients.compare_to_other_clients(read_events(spark, folder))


CLIENT_VS_OTHERS_DELIVERY_SQL = f"""
    SELECT client_name, date, nr_events, average_delivery_time,
        (sum(nr_events) OVER everyone - nr_events)::BIGINT AS others_nr_events,
        (sum(total) OVER everyone - total) / nullif(others_nr_events, 0) AS others_average,
        average_delivery_time / nullif(others_average, 0) AS delivery_ratio
    FROM {_CLIENT_AVERAGES_SQL} WINDOW everyone AS (PARTITION BY date)"""


def slowest_clients_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five clients with the highest mean delivery time in each window."""
    return clients.rank_slowest_clients(read_events(spark, folder))


SLOWEST_CLIENTS_PER_WINDOW_SQL = f"""
    SELECT date, row_number() OVER ranking AS place, client_name, nr_events, average_delivery_time
    FROM {_CLIENT_AVERAGES_SQL}
    WINDOW ranking AS (
        PARTITION BY date ORDER BY average_delivery_time DESC, client_name NULLS LAST)
    QUALIFY place <= 5"""


def slowest_translation_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Find the translation that produced each ``slowest_translation`` value."""
    return clients.find_slowest_translations(read_events(spark, folder))


SLOWEST_TRANSLATION_LOOKUP_SQL = f"""
    SELECT client_name, date, translation_id, event_time, nr_words, duration,
        nr_words / duration AS words_per_second
    FROM {sql.DELIVERY_WINDOWS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY client_name, date
        ORDER BY words_per_second, event_time, translation_id NULLS LAST, duration, nr_words)"""


def slow_delivery_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of consecutive windows in which a client's moving average exceeded one minute."""
    return clients.find_slow_episodes(read_events(spark, folder))


SLOW_DELIVERY_EPISODES_SQL = f"""
    SELECT client_name, min(date) AS first_date, max(date) AS last_date, count(*) AS nr_windows,
        max(average_delivery_time) AS peak_average
    FROM (
        SELECT *, window_end - to_minutes(
            row_number() OVER (PARTITION BY client_name ORDER BY window_end)) AS episode
        FROM {_CLIENT_AVERAGES_SQL} WHERE average_delivery_time > 60)
    GROUP BY client_name, episode"""


def client_peak_window(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten-minute window with the most delivered words for each client."""
    return clients.find_peak_windows(read_events(spark, folder))


CLIENT_PEAK_WINDOW_SQL = f"""
    SELECT client_name, date, count(*) AS nr_events, sum(nr_words)::BIGINT AS total_nr_words,
        count(*) OVER (PARTITION BY client_name) AS nr_active_windows
    FROM {sql.DELIVERY_WINDOWS} GROUP BY client_name, date
    QUALIFY 1 = row_number() OVER (PARTITION BY client_name ORDER BY total_nr_words DESC, date)"""


def multi_horizon_client_average(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's mean duration over the last 1, 10 and 60 minutes."""
    horizons = {"1m": MINUTE, "10m": 10 * MINUTE, "60m": HOUR}
    return series.compute_horizon_averages(read_events(spark, folder), horizons)


MULTI_HORIZON_CLIENT_AVERAGE_SQL = f"""
    SELECT client_name, date, count(last_minute) AS nr_events_1m,
        count(last_ten) AS nr_events_10m, count(*) AS nr_events_60m,
        avg(last_minute) AS average_1m, avg(last_ten) AS average_10m, avg(duration) AS average_60m
    FROM (
        SELECT *, if(window_end - event_time <= INTERVAL 1 MINUTE, duration, NULL) AS last_minute,
            if(window_end - event_time <= INTERVAL 10 MINUTE, duration, NULL) AS last_ten
        FROM {sql.explode_windows(sql.filter_deliveries(sql.STORED_EVENTS), HOUR, MINUTE)})
    GROUP BY ALL HAVING nr_events_10m > 0"""


def smoothed_client_delivery_time(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially smooth each client's per-minute mean duration to avoid window-edge jumps."""
    return series.compute_smoothed_durations(read_events(spark, folder))


SMOOTHED_CLIENT_DELIVERY_TIME_SQL = f"""
    SELECT client_name, date, count(*) AS nr_events, avg(duration) AS minute_average,
        list_reduce(
            list(avg(duration)) OVER (PARTITION BY client_name ORDER BY date),
            lambda earlier, mean: 0.2 * mean + 0.8 * earlier) AS smoothed_delivery_time
    FROM {sql.explode_windows(sql.STORED_EVENTS, MINUTE, MINUTE)}
    WHERE event_name = 'translation_delivered' AND duration >= 1 GROUP BY client_name, date"""
