"""Models that predict translation duration and failure risk.

Both use only features known at order time: translation size, languages and client.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise import schemas
from panewise.models.effects import GaussianFamily, EffectsModel, PoissonFamily
from panewise.operators import metrics

# The last digits of a floating-point sum depend on row order, so scores are rounded to this step.
_SCORE_STEP = 2.0**-20


def is_timed_delivery() -> Column:
    """Return whether an event is a delivery whose word count and duration are at least 1."""
    return metrics.is_delivered() & (F.col("nr_words") >= 1) & (F.col("duration") >= 1)


def has_outcome() -> Column:
    """Return whether an event reports a known translation outcome."""
    return F.col("event_name").isin(*schemas.EVENT_NAMES)


def has_failed() -> Column:
    """Return whether an event reports a failed translation."""
    return F.col("event_name") == schemas.FAILED


def fit_duration_model(events: DataFrame, path: str) -> EffectsModel:
    """Fit and save a model of log duration. The log transform limits the influence of outliers."""
    training_df = events.filter(is_timed_delivery())
    return EffectsModel.fit(
        training_df, F.log("duration"), GaussianFamily(prior=3), path
    )


def predict_durations(events: DataFrame, model: EffectsModel) -> DataFrame:
    """Add ``predicted_duration`` in seconds; null if the model had no training data."""
    return (
        model.with_score(events)
        .withColumn("predicted_duration", _exp_score())
        .drop("score")
    )


def fit_failure_model(events: DataFrame, path: str) -> EffectsModel:
    """Fit and save a model of the failure rate."""
    return EffectsModel.fit(
        events.filter(has_outcome()), has_failed(), PoissonFamily(prior=4), path
    )


def predict_failures(events: DataFrame, model: EffectsModel) -> DataFrame:
    """Add ``failure_risk`` between 0 and 1; null if the model had no training data."""
    risk = F.when(F.col("score") >= 0, 1.0).otherwise(_exp_score())
    return model.with_score(events).withColumn("failure_risk", risk).drop("score")


def _exp_score() -> Column:
    return F.exp(F.rint(F.col("score") / _SCORE_STEP) * _SCORE_STEP)
