"""Test baselines against a brute-force reference and trained models against held-out events."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from panewise import schemas
from panewise.models import anomalies, baselines, forecast, predictions
from panewise.models.effects import EffectsModel
from panewise.plans import learning
from panewise.plans import sql_parts as sql
from panewise.sources.tables import read_events
from tests.odd_data import generate_edge_case_events
from tests.support import (
    SECOND,
    assert_same_rows,
    parse_utc,
    format_date,
    make_event,
    make_df,
    collect_rows,
    run_sql,
)


def reference_baseline(durations):
    inliers, clip_rounds = durations, 0
    while True:
        mean = Fraction(sum(inliers), len(inliers))
        variance = sum((value - mean) ** 2 for value in inliers) / len(inliers)
        remaining = [value for value in inliers if (value - mean) ** 2 <= 9 * variance]
        if remaining == inliers:
            return (
                len(durations),
                len(inliers),
                clip_rounds,
                float(mean),
                math.sqrt(variance),
                max(inliers),
            )
        inliers, clip_rounds = remaining, clip_rounds + 1


@pytest.mark.parametrize(
    "task_width", [baselines.MAX_TASK_HISTOGRAM_WIDTH, 1], ids=["in-task", "spread-out"]
)
def test_baselines_match_exact_sigma_clipping(spark, task_width):
    edge_cases = {
        "exactly three deviations": [1] * 9 + [11],
        "just beyond": [1] * 10 + [11],
        "low outlier": [1, *range(1000, 1030)],
        "peeled": [*range(1, 30), 10**3, 10**6, 2**63 - 1],
        "huge and on the limit": [2**63 - 11] * 9 + [2**63 - 1],
        "single": [5],
    }
    events = generate_edge_case_events() + [
        make_event("10:00:00", client_name=client, duration=value)
        for client, values in edge_cases.items()
        for value in values
    ]
    durations = defaultdict(list)
    for row in events:
        if row["event_name"] == schemas.DELIVERED and (row["duration"] or 0) >= 1:
            durations[row["client_name"]].append(row["duration"])
    assert_same_rows(
        baselines.compute_clipped_baselines(
            make_df(spark, events), task_width=task_width
        ),
        [(client, *reference_baseline(values)) for client, values in durations.items()],
    )


def read_training_events(spark, data_dir):
    return read_events(spark, data_dir).where(F.col("event_time") < learning.CUTOFF)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_model_beats_median_baseline(spark, samples, scale):
    data_dir = str(samples / scale)
    result = learning.predict_delivery_time(spark, data_dir).toArrow().to_pandas()
    training_df = read_training_events(spark, data_dir).where(
        predictions.is_timed_delivery()
    )
    median = training_df.agg(F.median("duration")).first()[0]
    error = np.log(result.predicted_duration / result.duration).abs().mean(skipna=False)
    assert error <= 0.7 * np.log(median / result.duration).abs().mean()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_failure_model_meets_auc_threshold_and_is_calibrated(spark, samples, scale):
    data_dir = str(samples / scale)
    result = learning.predict_translation_failure(spark, data_dir).toArrow().to_pandas()
    nr_positives = result.failed.sum()
    nr_negatives = (~result.failed).sum()
    rank_sum = result.failure_risk.rank()[result.failed].sum()
    assert (rank_sum - nr_positives * (nr_positives + 1) / 2) / (
        nr_positives * nr_negatives
    ) >= 0.65
    training_df = read_training_events(spark, data_dir).where(predictions.has_outcome())
    failure_rate = training_df.agg(F.avg(predictions.has_failed().cast("int"))).first()[
        0
    ]
    assert failure_rate / 2 <= result.failure_risk.mean() <= failure_rate * 2


def test_saved_model_recovers_known_factors(spark, tmp_path):
    events = [
        make_event(
            "10:00:00", client_name=client, target_language=target, nr_words=words
        )
        | {"duration": words * client_factor * pair_factor}
        for client, client_factor in [("A", 1), (None, 3)]
        for target, pair_factor in [("fr", 1), ("pt", 2)]
        for words in (8, 32, 128)
    ]
    path = str(tmp_path / "model")
    predictions.fit_duration_model(make_df(spark, events * 200), path)
    result = predictions.predict_durations(
        make_df(spark, events), EffectsModel.load(spark, path)
    )
    for duration, predicted in collect_rows(
        result.select("duration", "predicted_duration")
    ):
        assert predicted == pytest.approx(duration, rel=0.02)


@pytest.mark.parametrize(
    "training",
    [generate_edge_case_events(), [make_event("10:00:00", duration=2**62)], []],
    ids=["odd rows", "one row", "no rows"],
)
def test_edge_case_and_unseen_inputs_get_predictions_unless_training_set_is_empty(
    spark, tmp_path, training
):
    unseen_event = make_event(
        "10:00:00", client_name="new", source_language="xx", nr_words=2**63 - 1
    )
    test_events = [*generate_edge_case_events(seed=5), unseen_event]
    duration_model = predictions.fit_duration_model(
        make_df(spark, training), str(tmp_path / "durations")
    )
    failure_model = predictions.fit_failure_model(
        make_df(spark, training), str(tmp_path / "failures")
    )
    result = predictions.predict_durations(make_df(spark, test_events), duration_model)
    result = predictions.predict_failures(result, failure_model)
    rows = collect_rows(result.select("predicted_duration", "failure_risk"))
    assert len(rows) == len(test_events)
    if training:
        assert all(
            0 < duration < math.inf and 0 <= risk <= 1 for duration, risk in rows
        )
    else:
        assert set(rows) == {(None, None)}


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 0.9), ("sf0.1", 0.6)])
def test_forecast_beats_mean_baseline_without_data_leakage(
    spark, samples, scale, bound
):
    data_dir = str(samples / scale)
    training_df = read_training_events(spark, data_dir)
    hourly_mean = (
        training_df.where(
            F.col("event_time") >= learning.CUTOFF - timedelta(days=5)
        ).count()
        / 120
    )
    result = collect_rows(learning.forecast_hourly_volume(spark, data_dir))
    error = sum(abs(actual - expected) for _, actual, expected in result)
    assert error <= bound * sum(abs(actual - hourly_mean) for _, actual, _ in result)
    training_only_forecast = forecast.forecast_volume(training_df, learning.CUTOFF)
    assert_same_rows(
        training_only_forecast,
        [(hour_end, 0, expected) for hour_end, _, expected in result],
    )


def test_forecast_distinguishes_weekends_and_ignores_null_or_outlier_timestamps(spark):
    monday = parse_utc("2025-03-17 00:00:00")
    hour = 3600 * SECOND
    starts = [monday + offset * hour for offset in range(13 * 24)]
    volume = {start: 2 if start.weekday() >= 5 else 6 for start in starts}
    events = [make_event(start) for start in starts for _ in range(volume[start])]
    events += [make_event("1970-01-01 05:00:00"), make_event(monday, event_time=None)]
    result = forecast.forecast_volume(make_df(spark, events), starts[-48])
    expected = [
        (format_date(s + hour), volume[s], float(volume[s])) for s in starts[-48:]
    ]
    assert_same_rows(result, expected)


def test_flags_injected_anomalies_with_few_false_positives(spark):
    rng = random.Random(0)

    def make_normal_event(client, event_time):
        event_name = schemas.FAILED if rng.random() < 0.05 else schemas.DELIVERED
        seconds_per_word = (1 if client else 5) * rng.lognormvariate(0, 0.2)
        return make_event(
            event_time,
            client_name=client,
            event_name=event_name,
            duration=round(30 * seconds_per_word),
        )

    events = []
    for client in ("A", None):
        for step in range(2 * 86400 // 20):
            row = make_normal_event(client, parse_utc("00:00:00") + step * 20 * SECOND)
            time_bucket = (
                row["event_time"].strftime("%d %H:%M")[:-1] if client is None else ""
            )
            if time_bucket == "30 05:0":
                row["duration"] *= 3
            elif time_bucket == "30 11:0":
                row["event_name"] = schemas.FAILED
            elif time_bucket == "30 17:0":
                events += [
                    make_normal_event(client, row["event_time"]) for _ in range(9)
                ]
            elif time_bucket in ("31 08:0", "31 08:1"):
                continue
            events.append(row)
    events.append(make_event("10:00:00", client_name="rare", duration=10**9))
    events += [
        make_event("10:00:00", **{column: None})
        for column in ("event_time", "nr_words", "duration")
    ]

    result = anomalies.flag_anomalies(make_df(spark, events))
    flagged = {(row.client_name, row.date): row.anomalies for row in result.collect()}
    assert flagged[None, "2025-03-30 05:10:00"] == "slow"
    assert flagged[None, "2025-03-30 11:10:00"] == "failures"
    assert flagged[None, "2025-03-30 17:10:00"] == "surge"
    assert len(flagged) < 0.02 * 2 * 2880
    assert flagged[None, "2025-03-31 08:15:00"] == "lull"
    assert "slow" in flagged["rare", "2025-03-30 10:10:00"]


def test_flags_outage_for_high_volume_clients(spark, samples):
    events = spark.read.parquet(str(samples / "sf0.1/translation_events.parquet"))
    top_clients = (
        events.groupBy("client_name").count().orderBy("count", ascending=False).take(5)
    )
    lulls = anomalies.flag_anomalies(events).where("anomalies LIKE '%lull%'").collect()
    flagged_clients = {
        row.client_name for row in lulls if row.date == "2025-03-29 13:30:00"
    }
    assert flagged_clients >= {row.client_name for row in top_clients}

    # Other dips exist, but none is flagged unless total traffic was far below that hour's mean.
    normal_windows_sql = f"""
        SELECT date FROM {sql.explode_windows(sql.STORED_EVENTS)} GROUP BY date, window_end
        QUALIFY 4 * count(*) > avg(count(*)) OVER (PARTITION BY hour(window_end))"""
    assert not {(row.date,) for row in lulls} & set(
        collect_rows(run_sql(samples / "sf0.1", normal_windows_sql))
    )
