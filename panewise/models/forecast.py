"""Forecast hourly event volume as a daily level multiplied by hour-of-day seasonality."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.functions import times

_HOURS_PER_DAY = times.DAY // times.HOUR
# Fourier order of the daily seasonality. Bursts have higher frequencies and are smoothed out.
_HARMONICS = 3
# Half-life of the exponential decay used to weight historical days.
_HALF_LIFE_DAYS = 14


def forecast_volume(events: DataFrame, start: datetime, hours: int = 48) -> DataFrame:
    """Return the forecast and actual event counts for each hour from ``start``.

    ``start`` must be timezone-aware and on the hour. Only earlier events are used for fitting.
    Working days and weekends have separate levels.
    """
    if start.tzinfo is None or start.timestamp() % times.HOUR or hours < 1:
        raise ValueError(
            "forecast at least one hour, from a whole hour that has a time zone"
        )
    first_hour = int(start.timestamp()) // times.HOUR
    last_hour = first_hour + hours - 1
    hour = F.col("hour")
    event_hour = times.units_since_epoch(F.col("event_time"), times.HOUR)
    hourly = events.groupBy(event_hour.alias("hour")).count()

    hourly_share = (
        1 + 2 * sum(F.col(name) * term for name, term in _fourier_terms().items())
    ) / _HOURS_PER_DAY
    day_type_level = F.when(_is_weekend(_epoch_day()), F.col("weekend")).otherwise(
        F.col("working_day")
    )
    forecast = F.greatest(
        F.coalesce(day_type_level, "any_day") * hourly_share, F.lit(0.0)
    )
    return (
        _fit_seasonality(hourly.filter(hour < first_hour), first_hour // _HOURS_PER_DAY)
        .withColumn(
            "hour",
            F.explode(F.sequence(F.lit(first_hour).cast("bigint"), F.lit(last_hour))),
        )
        .join(hourly.filter(hour.between(first_hour, last_hour)), "hour", "left")
        .select(
            times.format_date((hour + 1) * times.HOUR).alias("hour_end"),
            F.coalesce("count", F.lit(0)).alias("actual_events"),
            forecast.alias("forecast_events"),
        )
    )


def _fit_seasonality(history: DataFrame, start_day: int) -> DataFrame:
    """Return one row with the daily level for each day type and the Fourier coefficients."""
    terms = _fourier_terms()
    daily = history.groupBy(_epoch_day().alias("day")).agg(
        F.sum("count").alias("count"),
        *[F.sum(F.col("count") * term).alias(name) for name, term in terms.items()],
    )
    count = F.col("count")
    is_weekend = _is_weekend(F.col("day"))
    decay = F.pow(F.lit(0.5), (start_day - F.col("day")) / _HALF_LIFE_DAYS)

    def daily_level(day_filter: Column) -> Column:
        # Weight by volume so that days with only a few mis-timestamped events have little effect.
        weight = F.when(day_filter, decay * count)
        return F.try_divide(F.sum(weight * count), F.sum(weight))

    return daily.agg(
        daily_level(F.lit(True)).alias("any_day"),
        daily_level(~is_weekend).alias("working_day"),
        daily_level(is_weekend).alias("weekend"),
        *[
            F.try_divide(F.sum(decay * F.col(name)), F.sum(decay * count)).alias(name)
            for name in terms
        ],
    )


def _fourier_terms() -> dict[str, Column]:
    angle = F.pmod("hour", F.lit(_HOURS_PER_DAY)) * (math.tau / _HOURS_PER_DAY)
    return {
        f"{name}_{harmonic}": trig_fn(angle * harmonic)
        for harmonic in range(1, _HARMONICS + 1)
        for name, trig_fn in (("cos", F.cos), ("sin", F.sin))
    }


def _epoch_day() -> Column:
    return F.floor(F.col("hour") / _HOURS_PER_DAY)


def _is_weekend(day: Column) -> Column:
    return F.weekday(F.date_from_unix_date(day.cast("int"))) >= 5
