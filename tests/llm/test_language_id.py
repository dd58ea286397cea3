"""Tests for language identification, using held-out accuracy and reference TF-IDF vectors."""

import random
import re
import zlib
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from panewise.llm import language_id, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents_df,
    generate_text,
    read_sample_rows,
)

# Synthetic sentences in languages that the model is not trained on.
FOREIGN_TEXTS = [
    "Это предложение написано на другом языке. " * 9,
    "这句话是用另一种语言写的。" * 20,
]
CLEAN_TEXTS = [generate_text(i, 20 + 2 * i) for i in range(300)]


def generate_gibberish(seed, n_words):
    """Generate synthetic text made of random six-letter words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(n_words))


def get_rejected_texts(spark, texts):
    """Fit a model on all texts labelled as one language and return the texts it rejects."""
    docs_df = make_documents_df(
        spark, [(i, text, "aa") for i, text in enumerate(texts)]
    )
    predictions_df = language_id.identify_languages(
        docs_df, language_id.fit_centroids(docs_df)
    )
    return {texts[row.doc_id] for row in predictions_df.collect() if row.rejected}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 3 + i % 150, lang), lang)
        for i in range(300)
        for lang in SYLLABLES
    ]
    noise_rows = [
        (1, None, "aa"),
        (2, "123", "zz"),
        (3, FOREIGN_TEXTS[0], None),
        *[rows[0]] * 300,
    ]
    return language_id.fit_centroids(
        make_documents_df(spark, rows + noise_rows), sample_per_language=100
    )


def test_vectors_match_reference_tfidf():
    texts = [
        "A",
        "Über-all,  the THE the!",
        "",
        *(generate_text(i, i) for i in range(1, 70)),
    ]
    idf = (
        np.random.default_rng(0)
        .uniform(1, 5, language_id.N_FEATURES)
        .astype(np.float32)
    )
    for text, vector in zip(
        texts, np.vstack([*language_id.iter_tfidf_vectors(pa.array(texts), idf)])
    ):
        normalised = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
        ngrams = [
            normalised[i : i + n]
            for n in (3, 4)
            for i in range(len(normalised) - n + 1)
        ]
        feature_indices = [
            int.from_bytes(ngram, "little") * 0x9E3779B1 % 2**32 >> 19
            for ngram in ngrams
        ]
        expected = (
            np.sqrt(np.bincount(np.array(feature_indices, int), minlength=len(idf)))
            * idf
        )
        assert np.allclose(
            vector, expected / (np.linalg.norm(expected) or 1), atol=1e-6
        )


def test_spherical_kmeans_separates_two_clusters():
    vectors = np.float32([[1, 0, 0], [0.8, 0.6, 0], [0, 0, 1], [0, 0.6, 0.8]])
    assignments = (vectors @ language_id.spherical_kmeans(vectors, 2).T).argmax(axis=1)
    assert (
        len(set(assignments)) == 2
        and len(language_id.spherical_kmeans(vectors[[0, 0]], 4)) == 1
    )


def test_accepts_known_languages_and_rejects_unknown_ones(spark, model):
    assert (
        model.languages == ["aa", "bb", "cc"]
        and min(Counter(model.owners).values()) > 1
    )
    labelled_texts = [
        (generate_text(1000 + i, 8 + 9 * i, lang), lang)
        for i in range(40)
        for lang in SYLLABLES
    ]
    texts = [text for text, _ in labelled_texts] + FOREIGN_TEXTS
    docs_df = make_documents_df(spark, enumerate(texts))
    predictions = sorted(language_id.identify_languages(docs_df, model).collect())
    assert [(row.lang_pred, row.rejected) for row in predictions[:-2]] == [
        (lang, False) for _, lang in labelled_texts
    ]
    assert all(row.rejected and row.lang_pred in SYLLABLES for row in predictions[-2:])


@pytest.mark.parametrize(
    "skew",
    [[generate_gibberish(100, 20_000)], [generate_gibberish(101, 400)] * 152],
    ids=["one long text", "a third copies"],
)
def test_rejects_outliers_despite_noisy_training_data(spark, skew):
    outliers = [
        generate_gibberish(i, n_words) for i, n_words in enumerate([50, 100, 200, 400])
    ]
    assert get_rejected_texts(spark, CLEAN_TEXTS + outliers + skew) == {
        *outliers,
        *skew,
    }


@pytest.mark.parametrize("score", [0.1, 1.0])
@pytest.mark.parametrize("band", range(7, 15))
def test_thresholds_are_robust_to_one_skewed_band(band, score):
    bands = np.arange(8, 14)
    typical_scores = np.array([0.42, 0.48, 0.6, 0.7, 0.8, 0.9])
    histogram = (
        np.append(bands, band),
        np.append(typical_scores, score),
        np.array([50] * 6 + [5000]),
    )
    thresholds = language_id._compute_band_thresholds(*histogram, 0.5, 3.0)[bands]
    assert all(thresholds < typical_scores) and all(thresholds >= typical_scores / 4)


def test_handles_edge_case_rows(spark, model):
    predictions = language_id.identify_languages(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    for row in predictions:
        if row.doc_id in (9001, 9002, 9003, 9006):
            assert row[1:] == ("und", 0.0, True)
        else:
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1


def test_predicts_undetermined_without_training_labels(spark):
    empty_model = language_id.fit_centroids(make_documents_df(spark, []))
    predictions_df = language_id.identify_languages(
        make_documents_df(spark, [(1, "words"), (2, "3")]), empty_model
    )
    assert sorted(predictions_df.collect()) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]
    assert (
        language_id.identify_languages(
            make_documents_df(spark, []), empty_model
        ).collect()
        == []
    )


def test_held_out_accuracy_on_sample_data(spark, samples):
    labels = dict(read_sample_rows(samples / "sf0.01", "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, str(samples / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in predictions
    )
    held_out = [row for row in predictions if row.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95
    assert np.mean([row.rejected for row in held_out]) < 0.05
