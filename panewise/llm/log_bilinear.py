"""A NumPy log-bilinear model that predicts the next unit from the previous two.

Each context embedding is projected by a per-position matrix, and the projections are summed. A unit
is scored by the dot product of that prediction with its output embedding (Mnih and Hinton, 2007).
Training uses noise-contrastive estimation (NCE) to avoid a full softmax (Mnih and Teh, 2012).
"""

from collections.abc import Iterable

import numpy as np

CONTEXT = 2
NOISE_SAMPLES = 16
LEARNING_RATE = 0.15
# The number of examples that share noise samples, and the initial and maximum mini-batch sizes.
_GROUP, _FIRST_STEP, _LAST_STEP = 32, 256, 4096


class LogBilinear:
    """Model parameters, stored as views of one flat vector so they can be averaged across tasks.

    Unit ids start at 0. In a context, the id ``n_units`` is the start-of-text padding.
    """

    def __init__(self, vector: np.ndarray, n_units: int, embedding_dim: int) -> None:
        self.vector = vector.astype(np.float32)
        self.n_units = n_units
        self.width = embedding_dim

    @classmethod
    def initial(cls, prior: np.ndarray, embedding_dim: int) -> "LogBilinear":
        """Create a model with small random embeddings, whose predictions approximate ``prior``."""
        rng = np.random.default_rng(0)
        n_units = len(prior)
        embeddings = rng.normal(0, 0.1, (2 * n_units + 1) * embedding_dim)
        projections = np.tile(np.eye(embedding_dim).ravel(), CONTEXT)
        return cls(
            np.concatenate([embeddings, projections, np.log(prior)]),
            n_units,
            embedding_dim,
        )

    def parts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the input embeddings, output embeddings, context projections and biases."""
        n, dim = self.n_units, self.width
        offsets = np.cumsum([(n + 1) * dim, n * dim, CONTEXT * dim * dim])
        inputs, outputs, projections, biases = np.split(self.vector, offsets)
        shape = (-1, dim)
        return (
            inputs.reshape(shape),
            outputs.reshape(shape),
            projections.reshape(CONTEXT, *shape),
            biases,
        )

    def log_normalisers(self) -> np.ndarray:
        """Return the log-sum-exp of the scores over all units, for every context.

        A score is a sum of one term per context position, so its exponential factorises, and a
        single matrix multiplication computes the sums for all pairs of context units.
        """
        inputs, outputs, projections, biases = self.parts()
        terms = inputs @ projections @ outputs.T + biases / CONTEXT
        maxima = terms.max(axis=2, keepdims=True)
        prev2_exp, prev1_exp = np.exp(np.subtract(terms, maxima, out=terms), out=terms)
        return np.log(prev2_exp @ prev1_exp.T) + maxima[0] + maxima[1].T

    def scores(self, examples: np.ndarray) -> np.ndarray:
        """Return the unnormalised log-probability of each row of two context units and a target."""
        inputs, outputs, projections, biases = self.parts()
        prev2_table, prev1_table = inputs @ projections
        logits = biases[examples[:, CONTEXT]]
        for start in range(0, len(examples), _LAST_STEP):
            prev2, prev1, target = examples[start : start + _LAST_STEP].T
            predicted = prev2_table.take(prev2, axis=0) + prev1_table.take(
                prev1, axis=0
            )
            target_emb = outputs.take(target, axis=0)
            logits[start : start + _LAST_STEP] += np.einsum(
                "ij,ij->i", predicted, target_emb
            )
        return logits

    def train(self, blocks: Iterable[np.ndarray], prior: np.ndarray, seed: int) -> int:
        """Run one Adagrad epoch with noise sampled from ``prior``, and return the example count."""
        rng = np.random.default_rng(seed)
        grad_sq_sum = np.ones_like(self.vector)
        noise_cdf = np.cumsum(prior)[:-1]
        log_noise = np.log(NOISE_SAMPLES * prior).astype(np.float32)
        batch_size, n_examples = _FIRST_STEP, 0
        for examples in blocks:
            examples, n_examples = examples[
                rng.permutation(len(examples))
            ], n_examples + len(examples)
            while len(examples):
                batch = examples[:batch_size]
                examples = examples[batch_size:]
                groups = np.resize(
                    batch, (-(-len(batch) // _GROUP), _GROUP, CONTEXT + 1)
                )
                noise = np.searchsorted(
                    noise_cdf, rng.random((len(groups), NOISE_SAMPLES))
                )
                gradient = self.contrast_gradient(groups, noise, log_noise)
                grad_sq_sum += gradient * gradient
                self.vector -= LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
                batch_size = min(batch_size + _GROUP, _LAST_STEP)
        return n_examples

    def contrast_gradient(
        self, groups: np.ndarray, noise: np.ndarray, log_noise: np.ndarray
    ) -> np.ndarray:
        """Return the gradient of the NCE logistic loss for targets against their group's noise."""
        inputs, outputs, projections, biases = self.parts()
        contexts = np.moveaxis(groups[..., :CONTEXT], -1, 0)
        target = groups[..., CONTEXT]
        prev2_emb, prev1_emb = (
            table.take(units, axis=0)
            for table, units in zip(inputs @ projections, contexts)
        )
        predicted = prev2_emb + prev1_emb
        logit_bias = biases - log_noise
        target_emb = outputs.take(target, axis=0)
        noise_emb = outputs.take(noise, axis=0)
        target_error = (
            _sigmoid(
                np.einsum("gij,gij->gi", predicted, target_emb) + logit_bias[target]
            )
            - 1
        )
        noise_error = _sigmoid(predicted @ noise_emb.mT + logit_bias[noise][:, None])

        grad_predicted = target_error[..., None] * target_emb + noise_error @ noise_emb
        grad_tables = np.stack(
            [
                _sum_rows_by_unit(grad_predicted, units, len(inputs))
                for units in contexts
            ]
        )
        scored_units = np.hstack([target, noise])
        grad_outputs = np.hstack(
            [target_error[..., None] * predicted, noise_error.mT @ predicted]
        )
        grad_biases = np.hstack([target_error, noise_error.sum(axis=1)])
        gradients = (
            (grad_tables @ projections.mT).sum(axis=0),
            _sum_rows_by_unit(grad_outputs, scored_units, self.n_units),
            inputs.T @ grad_tables,
            _sum_rows_by_unit(grad_biases[..., None], scored_units, self.n_units),
        )
        return np.concatenate([gradient.ravel() for gradient in gradients])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _sum_rows_by_unit(rows: np.ndarray, units: np.ndarray, n_units: int) -> np.ndarray:
    """Scatter-add ``rows`` into a table with one row per unit."""
    dim = rows.shape[-1]
    flat_idx = units[..., None] * dim + np.arange(dim)
    sums = np.bincount(flat_idx.ravel(), rows.ravel(), n_units * dim)
    return sums.astype(np.float32).reshape(n_units, dim)
