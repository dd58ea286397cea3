"""An additive regression model with size, language pair and client effects.

Events are aggregated once by client, size class and language pair. Fitting then alternates
between two steps. Client effects have a closed form and stay in a Spark table, so they scale to
any number of clients. Shared effects are solved from totals per size class and language pair, of
which there are at most a few thousand by construction.
"""

import json
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.operators.joins import lookup_join
from panewise.schemas import DOUBLE, LANGUAGES, STRING, build_schema
from panewise.session import cached
from panewise.sources import filesystem

# Word counts are bucketed on a log scale. Class 0 holds counts that are null or below 1.
_CLASSES_PER_DOUBLING = 3
_N_SIZE_CLASSES = 63 * _CLASSES_PER_DOUBLING + 2
# The size effect is piecewise linear in log word count, with knots at these word counts.
_SPLINE_KNOTS = (16, 64, 256)
# Source and target each have one level per supported language, plus one for anything else.
_N_LANGUAGE_LEVELS = len(LANGUAGES) + 1

_NEWTON_STEPS = 25
_CLIENT_EFFECTS_SCHEMA = build_schema(client_name=STRING, client_effect=DOUBLE)


@dataclass(frozen=True)
class GaussianFamily:
    """Identity link. Client effects are shrunk towards zero by ``prior`` pseudo-observations."""

    prior: float

    def mean(self, score: Column) -> Column:
        """Return the expected label for a score."""
        return score

    def client_effect(
        self, observed: Column, expected: Column, count: Column
    ) -> Column:
        """Estimate a client's effect from its event totals."""
        return (observed - expected) / (count + self.prior)

    def shifted(
        self, totals: pd.DataFrame, shift: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected totals and their derivatives after adding ``shift`` to the scores."""
        count = totals["count"].to_numpy()
        return totals["expected"].to_numpy() + count * shift, count


@dataclass(frozen=True)
class PoissonFamily:
    """Log link for a 0/1 label. Client effects are shrunk by ``prior`` positive pseudo-counts."""

    prior: float

    def mean(self, score: Column) -> Column:
        """Return the expected label for a score."""
        return F.exp(score)

    def client_effect(
        self, observed: Column, expected: Column, count: Column
    ) -> Column:
        """Estimate a client's effect from its event totals."""
        return F.log((observed + self.prior) / (expected + self.prior))

    def shifted(
        self, totals: pd.DataFrame, shift: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the expected totals and their derivatives after adding ``shift`` to the scores."""
        expected = totals["expected"].to_numpy() * np.exp(shift)
        return expected, expected


Family = GaussianFamily | PoissonFamily


@dataclass(frozen=True)
class SharedEffects:
    """Effects per size class and language pair. Both are empty if there was no training data."""

    sizes: list[float]
    pairs: list[float]

    def score(self, size: Column, pair: Column) -> Column:
        """Return the sum of the size and language pair effects."""
        return F.get(_array_literal(self.sizes), size) + F.get(
            _array_literal(self.pairs), pair
        )


@dataclass(frozen=True)
class EffectsModel:
    """A fitted model, persisted in a directory."""

    shared: SharedEffects
    clients: DataFrame

    @classmethod
    def fit(cls, events: DataFrame, label: Column, family: Family, path: str) -> Self:
        """Fit a model of ``label`` on the events and save it to the new directory ``path``."""
        aggregates = (
            events.groupBy(
                "client_name",
                _size_class().alias("size"),
                _language_pair_index().alias("pair"),
            )
            .agg(
                F.count("*").alias("count"),
                F.sum(label.cast("double")).alias("observed"),
            )
            .repartition("client_name")
        )
        with cached(aggregates):
            shared = _fit_shared_effects(aggregates, family)
            totals = _total_aggregations(
                family, shared.score(F.col("size"), F.col("pair"))
            )
            effect = family.client_effect(**totals).alias("client_effect")
            aggregates.groupBy("client_name").agg(effect).write.parquet(
                f"{path}/clients"
            )
        filesystem.write_file_atomically(
            events.sparkSession, path, "shared.json", json.dumps(asdict(shared))
        )
        return cls.load(events.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model saved at ``path``."""
        text = filesystem.read_text(spark, f"{path}/shared.json")
        if not text:
            raise FileNotFoundError(f"there is no model at {path}")
        clients = spark.read.schema(_CLIENT_EFFECTS_SCHEMA).parquet(f"{path}/clients")
        return cls(SharedEffects(**json.loads(text)), clients)

    def with_score(self, events: DataFrame) -> DataFrame:
        """Add ``score``, null if there was no training data. Unseen clients get a zero effect."""
        client_effect = F.coalesce("client_effect", F.lit(0.0))
        score = self.shared.score(_size_class(), _language_pair_index()) + client_effect
        scored = lookup_join(events, self.clients, "client_name").withColumn(
            "score", score
        )
        return scored.drop("client_effect")


def _size_class() -> Column:
    rounded = F.rint(F.log2("nr_words") * _CLASSES_PER_DOUBLING).cast("int")
    return F.coalesce(rounded + 1, F.lit(0))


def _language_pair_index() -> Column:
    source, target = (
        F.coalesce(F.array_position(F.lit(list(LANGUAGES)), F.col(name)), F.lit(0))
        for name in ("source_language", "target_language")
    )
    return (source * _N_LANGUAGE_LEVELS + target).cast("int")


def _array_literal(values: list[float]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<double>")


def _total_aggregations(family: Family, score: Column) -> dict[str, Column]:
    return {
        "observed": F.sum("observed"),
        "expected": F.sum(F.col("count") * family.mean(score)),
        "count": F.sum("count"),
    }


def _fit_shared_effects(aggregates: DataFrame, family: Family) -> SharedEffects:
    """Fit without client effects, then refit with the resulting client effects as offsets."""
    totals = _collect_class_totals(aggregates, family, F.lit(0.0))
    if totals.empty:
        return SharedEffects([], [])
    weights = _solve_ridge(
        totals, family, np.zeros(_size_features().shape[1] + _N_LANGUAGE_LEVELS**2)
    )

    score = _weights_to_effects(weights).score(F.col("size"), F.col("pair"))
    by_client = Window.partitionBy("client_name")
    client_totals = {
        name: total.over(by_client)
        for name, total in _total_aggregations(family, score).items()
    }
    totals = _collect_class_totals(
        aggregates, family, score + family.client_effect(**client_totals)
    )
    return _weights_to_effects(_solve_ridge(totals, family, weights))


def _collect_class_totals(
    aggregates: DataFrame, family: Family, score: Column
) -> pd.DataFrame:
    totals = [
        total.alias(name)
        for name, total in _total_aggregations(family, F.col("score")).items()
    ]
    class_totals = (
        aggregates.withColumn("score", score).groupBy("size", "pair").agg(*totals)
    )
    return class_totals.toArrow().to_pandas().sort_values(["size", "pair"])


def _solve_ridge(
    totals: pd.DataFrame, family: Family, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit ridge regression by Newton's method, given ``totals`` computed at ``initial_weights``."""
    design = np.hstack(
        [
            _size_features()[totals["size"]],
            np.eye(_N_LANGUAGE_LEVELS**2)[totals["pair"]],
        ]
    )
    penalty = np.ones(len(initial_weights))
    penalty[0] = 1e-6
    weights = initial_weights
    for _ in range(_NEWTON_STEPS):
        expected, derivative = family.shifted(
            totals, design @ (weights - initial_weights)
        )
        gradient = (
            design.T @ (totals["observed"].to_numpy() - expected) - penalty * weights
        )
        step = np.linalg.solve(
            (design.T * derivative) @ design + np.diag(penalty), gradient
        )
        weights = weights + step / max(1.0, np.abs(design @ step).max() / 4)
    return weights


def _size_features() -> np.ndarray:
    """Build features per size class: intercept, missing indicator, log size and hinge terms."""
    classes = np.arange(_N_SIZE_CLASSES)
    is_known = classes > 0
    log_size = (classes - 1) / _CLASSES_PER_DOUBLING
    knots = np.log2(_SPLINE_KNOTS)
    basis = [
        log_size - knots.mean(),
        *[np.maximum(log_size - knot, 0) for knot in knots],
    ]
    return np.column_stack(
        [np.ones(_N_SIZE_CLASSES), ~is_known, *[is_known * term for term in basis]]
    )


def _weights_to_effects(weights: np.ndarray) -> SharedEffects:
    size_weights, pair_weights = np.split(weights, [-(_N_LANGUAGE_LEVELS**2)])
    return SharedEffects(
        (_size_features() @ size_weights).tolist(), pair_weights.tolist()
    )
