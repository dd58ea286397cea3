"""Baseline, prediction and anomaly detection queries over the stored events."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.models import anomalies, baselines, forecast, predictions
from panewise.session import new_shared_path
from panewise.sources.tables import read_events

# Default train/test split: models train on events before this timestamp and predict the rest.
CUTOFF = datetime(2025, 4, 1, tzinfo=UTC)

_ORDER_COLUMNS = (
    "translation_id",
    "event_time",
    "client_name",
    "source_language",
    "target_language",
    "nr_words",
)


def robust_client_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each client's baseline delivery time, excluding outliers, for alert thresholds."""
    return baselines.compute_clipped_baselines(read_events(spark, folder))


def detect_delivery_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the windows in which a client's volume, speed or failure rate is anomalous."""
    return anomalies.flag_anomalies(read_events(spark, folder))


def forecast_hourly_volume(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the forecast and actual event counts for each of the 48 hours after the cutoff."""
    return forecast.forecast_volume(read_events(spark, folder), cutoff)


def predict_delivery_time(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the actual and predicted duration of each delivery after the cutoff."""
    train_df, test_df = _train_test_split(read_events(spark, folder), cutoff)
    model = predictions.fit_duration_model(
        train_df, new_shared_path(spark, "duration-model")
    )
    deliveries_df = test_df.filter(predictions.is_timed_delivery()).select(
        *_ORDER_COLUMNS, "duration"
    )
    return predictions.predict_durations(deliveries_df, model)


def predict_translation_failure(
    spark: SparkSession, folder: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return the outcome and predicted failure risk of each translation after the cutoff."""
    train_df, test_df = _train_test_split(read_events(spark, folder), cutoff)
    model = predictions.fit_failure_model(
        train_df, new_shared_path(spark, "failure-model")
    )
    label_col = predictions.has_failed().alias("failed")
    outcomes_df = test_df.filter(predictions.has_outcome()).select(
        *_ORDER_COLUMNS, label_col
    )
    return predictions.predict_failures(outcomes_df, model)


def _train_test_split(
    events_df: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = F.col("event_time") < cutoff
    return events_df.filter(is_before_cutoff), events_df.filter(~is_before_cutoff)
