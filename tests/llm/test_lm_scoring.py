"""Tests for language model scoring: token counts, gradients, normalisation and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from panewise.llm import lm_scoring, queries
from panewise.llm.log_bilinear import LogBilinear
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    split_words,
)


def reference_base_score(text, counts):
    tokens = [*split_words(text), ""]
    total = counts.total() + len(counts) + 1
    score = sum(math.log10((counts[token] + 1) / total) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def count_tokens(texts):
    return Counter(token for text in texts for token in [*split_words(text), ""])


@pytest.fixture
def network():
    initial_network = LogBilinear.initial(np.full(6, 1 / 6), 4)
    return LogBilinear(
        np.random.default_rng(1).normal(0, 0.6, len(initial_network.vector)), 6, 4
    )


def test_unit_probabilities_sum_to_one_in_every_context(network):
    scores = network.scores(np.array(list(np.ndindex(7, 7, 6)))).reshape(7, 7, 6)
    assert np.allclose(
        np.exp(scores - network.log_normalisers()[..., None]).sum(axis=2), 1
    )


def test_contrastive_loss_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    log_noise = np.log(np.full(6, 0.5, np.float32))
    groups = rng.integers(0, 6, (3, 5, 3))
    noise = rng.integers(0, 6, (3, 4))

    def compute_loss(params):
        model, total = LogBilinear(params, 6, 4), 0.0
        for group, negatives in zip(groups, noise):
            for prev2, prev1, target in group:
                trigrams = np.array(
                    [[prev2, prev1, unit] for unit in (target, *negatives)]
                )
                logits = model.scores(trigrams).astype(float) - log_noise[0]
                total += np.logaddexp(0, -logits[0]) + np.logaddexp(0, logits[1:]).sum()
        return total

    steps = 0.01 * np.eye(len(network.vector))
    numerical_gradient = [
        (compute_loss(network.vector + step) - compute_loss(network.vector - step))
        / 0.02
        for step in steps
    ]
    assert np.allclose(
        network.contrast_gradient(groups, noise, log_noise),
        numerical_gradient,
        atol=0.01,
    )


def test_model_learns_word_order(spark):
    rng = random.Random(3)
    cycle = [f"w{i}" for i in range(40)] * 6
    rows = [(i, " ".join(cycle[i % 40 : 100 + i // 3])) for i in range(400)]
    model = lm_scoring.train_language_model(make_documents_df(spark, rows))
    texts = [" ".join(cycle[:80]), " ".join(rng.sample(cycle[:80], 80))]
    scores_df = lm_scoring.score_documents(
        make_documents_df(spark, enumerate(texts)), model
    )
    ordered, shuffled = sorted(scores_df.collect())
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 3 and shuffled.score < shuffled.base_score


def test_vocabulary_grows_with_corpus_up_to_memory_limit(spark):
    words = [f"w{i:04}ing" for i in range(1300)]
    train_texts = [" ".join(words[i % 50 :]) for i in range(300)]
    docs_df = make_documents_df(spark, enumerate(train_texts))
    model = lm_scoring.train_language_model(docs_df)
    texts = [" ".join(words[-100:]), " ".join(reversed(words[-100:]))]
    scores_df = lm_scoring.score_documents(
        make_documents_df(spark, enumerate(texts)), model
    )
    ordered, backwards = sorted(scores_df.collect())
    assert ordered.perplexity < backwards.perplexity / 2
    assert model.lexicon.n_words == sum(
        n >= 100 for n in count_tokens(train_texts).values()
    )

    capped_model = lm_scoring.train_language_model(docs_df, normaliser_bytes=18 * 2**20)
    assert 1024 < capped_model.lexicon.n_words < 1301
    assert capped_model.network.log_normalisers().nbytes <= 18 * 2**20


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    train_rows = EDGE_CASE_ROWS[1:] + [
        (1, "x" * 5000),
        (2, generate_text(2, 5000, "bb")),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "x" * 5000),
        (3, generate_text(3, 500, "bb") + " unseen"),
    ]
    counts = count_tokens(text for _, text in train_rows)
    texts = dict(rows)
    scores = []
    for max_broadcast_tokens in (2**18, 0):
        model = lm_scoring.train_language_model(
            make_documents_df(spark, train_rows), 16, max_broadcast_tokens
        )
        results = lm_scoring.score_documents(
            make_documents_df(spark, rows), model
        ).collect()
        assert Counter(row.doc_id for row in results) == Counter(
            doc_id for doc_id, _ in rows
        )
        assert all(
            row[1:4] == reference_base_score(texts[row.doc_id], counts)
            for row in results
        )
        assert (
            model.unit_masses.sum()
            == counts.total() + len(counts) + lm_scoring.SHARED_UNITS
        )
        scores.append({row.doc_id: row.score for row in results})
    assert scores[0] == pytest.approx(scores[1]) and max(scores[0].values()) < 0


def test_skewed_long_and_unseen_tokens_are_counted_exactly(spark, many_tasks):
    long_token = "=" * 80
    train_rows = [
        (i, f"{long_token} {generate_text(i, 5)} {long_token}") for i in range(200)
    ]
    rows = [(i, f"{text} unseen " * (1 + i % 3)) for i, text in train_rows]
    model = lm_scoring.train_language_model(make_documents_df(spark, train_rows))
    assert long_token not in model.lexicon.tokens.to_pylist()
    counts = count_tokens(text for _, text in train_rows)
    results = sorted(
        lm_scoring.score_documents(make_documents_df(spark, rows), model).collect()
    )
    assert [row[:4] for row in results] == [
        (i, *reference_base_score(text, counts)) for i, text in rows
    ]


def test_handles_empty_training_set(spark):
    model = lm_scoring.train_language_model(make_documents_df(spark, []))
    [row] = lm_scoring.score_documents(
        make_documents_df(spark, [(1, "a b")]), model
    ).collect()
    assert row[:4] == (1, 3, 0, 0.0) and -12 < row.score < 0
    assert (
        lm_scoring.score_documents(make_documents_df(spark, []), model).collect() == []
    )


def test_outperforms_unigram_baseline_on_held_out_samples(spark, samples):
    texts = dict(read_sample_rows(samples / "sf0.01", "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = count_tokens(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    results = queries.language_model_scores(spark, str(samples / "sf0.01")).collect()
    assert len(results) == len(texts) and {row.train_tokens for row in results} == {
        counts.total()
    }
    for row in results:
        assert row.held_out == (row.doc_id in held_out_ids)
        assert (row.n_tokens, row.n_known, row.base_score) == reference_base_score(
            texts[row.doc_id], counts
        )
    assert (
        np.mean([row.score > row.base_score for row in results if row.held_out]) > 0.9
    )
