"""Identify languages by nearest-centroid classification, rejecting texts far from all centroids.

Each text is represented as an L2-normalised TF-IDF vector of hashed byte n-grams. Spherical k-means
fits several centroids per language, so different writing styles are not averaged together. Short
texts are far from every centroid, so rejection thresholds are learned per language and length.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise.llm import arrays
from panewise.llm.frames import (
    sum_vectors,
    iter_text_blocks,
    make_text_udf,
    to_vector_batch,
)

UNDETERMINED = "und"
NGRAM_BYTES = (3, 4)
FEATURE_BITS = 13
N_FEATURES = 2**FEATURE_BITS
# Limits the size of the broadcast model: each centroid takes 32 KB.
MAX_LANGUAGES = 500
# A text's length band is the bit length of its size in bytes.
_N_LENGTH_BANDS = 33
# Bands with fewer distinct texts than this are pooled with adjacent bands.
_MIN_POOL_TEXTS = 20
# A cluster is considered small if its sampled texts fall below both this count and this fraction.
_MIN_CLUSTER_TEXTS, _MIN_CLUSTER_SHARE = 20, 0.05
# Scores are quantised to this many steps, so the histogram does not grow with the corpus.
_SCORE_STEPS = 512
# Converts a median absolute deviation (MAD) to a standard deviation, assuming normality.
_MAD_TO_STDDEV = 1.4826
_VECTOR_BATCH_SIZE = 32
# Keeps the bytes of lower-case letters and of all non-ASCII characters; others become spaces.
_LETTER_LOOKUP = np.uint8(
    [b if b >= 0x80 or bytes([b]).islower() else 0x20 for b in range(256)]
)
_PREDICTION_SCHEMA = (
    "struct<lang_pred: string, score: double, rejected: boolean, length_band: int>"
)


@dataclass(frozen=True)
class LanguageCentroids:
    """The fitted model returned by ``fit_centroids``.

    ``owners`` holds the language index of each row of ``centroids``. ``min_scores[language, band]``
    is the minimum cosine similarity required to accept a text in that length band.
    """

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owners: np.ndarray
    min_scores: np.ndarray

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, its cosine ``score``, ``rejected`` and ``length_band``.

        Rejected texts still report their nearest language, with ties going to the first in order.
        A text that is null or has no letters is ``und``, scores 0 and is rejected. If the model has
        no languages, all other texts are also ``und``, but are not rejected as no threshold applies.
        """
        return make_text_udf(self.classify, _PREDICTION_SCHEMA)(F.make_valid_utf8(text))

    def classify(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text in a block. Runs on the executors."""
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        rejected = ~has_letter.to_numpy(zero_copy_only=False)
        scorable = ~rejected & bool(self.languages)
        band = np.frexp(sizes)[1]
        lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if scorable.any():
            vectors = iter_tfidf_vectors(texts.filter(scorable), self.idf)
            similarities = np.concatenate(
                [batch @ self.centroids.T for batch in vectors]
            )
            lang_idx[scorable] = self.owners[similarities.argmax(axis=1)]
            score[scorable] = similarities.max(axis=1).clip(0, 1)
            rejected[scorable] = (
                score[scorable] < self.min_scores[lang_idx[scorable], band[scorable]]
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_idx)
        return arrays.to_struct_array(
            lang_pred=labels, score=score, rejected=rejected, length_band=band
        )


def identify_languages(docs: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Classify each row's text, returning ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    See ``LanguageCentroids.verdict`` for edge cases. Null and duplicate ids pass through, and
    other columns are ignored.
    """
    predictions = docs.select("doc_id", model.verdict("text").alias("verdict"))
    return predictions.select(
        "doc_id", "verdict.lang_pred", "verdict.score", "verdict.rejected"
    )


def fit_centroids(
    labelled_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    min_median_ratio: float = 0.5,
    min_deviations: float = 3.0,
) -> LanguageCentroids:
    """Fit a model on the rows of ``labelled_df`` with a ``lang`` and a ``text`` containing a letter.

    Only clustering uses a sample, of at most ``sample_per_language`` distinct texts. Document
    frequencies use all rows, and rejection thresholds use all distinct texts. A text is rejected if
    its cosine similarity is both under ``min_median_ratio`` times the median for its language and
    length, and ``min_deviations`` standard deviations below it, estimated from the median absolute
    deviation. Sparse or anomalous length bands take their threshold from adjacent bands.
    """
    train_df = (
        labelled_df.select("lang", "text")
        .dropna()
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    train_df = train_df.withColumn("text", F.make_valid_utf8("text"))
    lang_counts = (
        train_df.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(MAX_LANGUAGES + 1)
    )
    lang_counts = dict(lang_counts.collect())
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    idf = _compute_idf(train_df)

    def cluster_sample(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("lot")["text"].combine_chunks()[:sample_per_language]
        vectors = np.concatenate([*iter_tfidf_vectors(texts, idf)])
        centroids = spherical_kmeans(vectors, centroids_per_language)
        centroids = _drop_outlier_clusters(centroids, vectors, min_median_ratio)
        return pa.table(
            {"lang": sample["lang"][:1], "centroids": [centroids.tobytes()]}
        )

    n_texts = F.create_map(
        *(F.lit(item) for entry in lang_counts.items() for item in entry)
    )
    hashed_df = train_df.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5)
    in_sample = (
        F.col("lot") * n_texts.cast("map<string, long>")[F.col("lang")]
        <= sample_per_language
    )
    fitted = hashed_df.filter(in_sample).distinct().groupBy("lang")
    fitted = dict(
        fitted.applyInArrow(cluster_sample, "lang string, centroids binary").collect()
    )
    languages = sorted(fitted)
    lang_centroids = [
        np.frombuffer(fitted[lang], (np.float32, N_FEATURES)) for lang in languages
    ]
    model = LanguageCentroids(
        languages,
        idf,
        np.concatenate([np.zeros((0, N_FEATURES), np.float32), *lang_centroids]),
        arrays.owners(np.array([len(centroids) for centroids in lang_centroids], int)),
        np.zeros((len(languages), _N_LENGTH_BANDS)),
    )
    return replace(
        model,
        min_scores=_fit_rejection_thresholds(
            train_df, model, min_median_ratio, min_deviations
        ),
    )


def iter_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> Iterator[np.ndarray]:
    """Yield normalised TF-IDF vectors in small batches, using square-root term frequencies."""
    for counts in _count_ngrams(texts):
        vectors = np.sqrt(counts, dtype=np.float32)
        vectors *= idf
        yield _l2_normalise(vectors)


def spherical_kmeans(vectors: np.ndarray, k: int, max_iter: int = 20) -> np.ndarray:
    """Cluster unit vectors into at most ``k`` unit centroids, initialised from the first ``k``."""
    centroids, assignments = vectors[:k], None
    for _ in range(max_iter):
        previous = assignments
        assignments = (vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(previous, assignments):
            break
        membership = np.unique(assignments)[:, None] == assignments
        centroids = _l2_normalise(membership.astype(np.float32) @ vectors)
    return centroids


def _drop_outlier_clusters(
    centroids: np.ndarray, vectors: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Drop small clusters far from all large ones, so noise cannot match its own centroid."""
    sizes = np.bincount(
        (vectors @ centroids.T).argmax(axis=1), minlength=len(centroids)
    )
    is_large = sizes >= min(
        _MIN_CLUSTER_TEXTS, _MIN_CLUSTER_SHARE * len(vectors), sizes.max()
    )
    return centroids[
        is_large | ((centroids @ centroids[is_large].T).max(axis=1) >= min_cosine)
    ]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return np.divide(vectors, np.maximum(norms, 1e-12)[:, None], out=vectors)


def _count_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield hashed n-gram counts per text, after normalising to letters and single spaces."""
    for start in range(0, len(texts), _VECTOR_BATCH_SIZE):
        lowered = pc.utf8_lower(
            texts[start : start + _VECTOR_BATCH_SIZE].cast(pa.string())
        )
        data, offsets = arrays.to_byte_buffer(
            pc.binary_join_element_wise("", lowered, "", " ")
        )
        data = _LETTER_LOOKUP.take(data)
        is_extra_space = (data[1:] == 0x20) & (data[:-1] == 0x20)
        is_extra_space[offsets[1:-1] - 1] = False
        sizes = np.diff(
            offsets - np.searchsorted(np.flatnonzero(is_extra_space) + 1, offsets)
        )
        data = np.concatenate(
            [data[:1], data[1:][~is_extra_space], np.zeros(3, np.uint8)]
        )
        windows = np.ndarray(sizes.sum(), "<u4", data, strides=1).copy()
        row_offsets = arrays.owners(sizes) * N_FEATURES
        n_bins = len(sizes) * N_FEATURES
        bins = np.empty((len(NGRAM_BYTES), len(windows)), np.int64)
        for ngram_bins, n in zip(bins, NGRAM_BYTES):
            hashes = (windows & np.uint32(256**n - 1)) * np.uint32(0x9E3779B1)
            np.add(row_offsets, hashes >> (32 - FEATURE_BITS), out=ngram_bins)
            # N-grams that cross a text boundary go to an overflow bin, which is discarded.
            ngram_bins[(np.cumsum(sizes)[:, None] - np.arange(1, n)).clip(0)] = n_bins
        yield np.bincount(bins.ravel(), minlength=n_bins + 1)[:-1].reshape(
            -1, N_FEATURES
        )


def _compute_idf(train_df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs, n_texts = np.zeros(N_FEATURES), 0
        for block in iter_text_blocks(batches):
            n_texts += len(block)
            for counts in _count_ngrams(block["text"]):
                doc_freqs += (counts > 0).sum(axis=0, dtype=np.uint8)
        yield to_vector_batch(np.append(doc_freqs, n_texts))

    partial_counts = train_df.select("text").mapInArrow(
        count_doc_freqs, "vector array<double>"
    )
    totals = sum_vectors(partial_counts, N_FEATURES + 1)
    return (np.log((1 + totals[-1]) / (1 + totals[:-1])) + 1).astype(np.float32)


def _fit_rejection_thresholds(
    train_df: DataFrame,
    model: LanguageCentroids,
    min_median_ratio: float,
    min_deviations: float,
) -> np.ndarray:
    """Compute the minimum accepted score per language and band, over deduplicated texts."""
    predictions = train_df.select(
        F.xxhash64("text").alias("text_hash"), model.verdict("text").alias("v")
    )
    texts = predictions.select("text_hash", "v.*").groupBy(
        "text_hash", "lang_pred", "length_band"
    )
    texts = texts.agg(
        (F.round(F.max("score") * _SCORE_STEPS) / _SCORE_STEPS).alias("score")
    )
    histogram = texts.groupBy("lang_pred", "length_band", "score").count().toArrow()
    thresholds = np.zeros(model.min_scores.shape)
    for lang_idx, language in enumerate(model.languages):
        if lang_histogram := histogram.filter(pc.field("lang_pred") == language):
            columns = (
                lang_histogram[name].to_numpy()
                for name in ("length_band", "score", "count")
            )
            thresholds[lang_idx] = _compute_band_thresholds(
                *columns, min_median_ratio, min_deviations
            )
    return thresholds


def _compute_band_thresholds(
    bands: np.ndarray,
    scores: np.ndarray,
    counts: np.ndarray,
    min_median_ratio: float,
    min_deviations: float,
) -> np.ndarray:
    """Compute one language's rejection thresholds from its histogram of bands and scores.

    Each pool's threshold is anchored at its median band and clamped between those of the adjacent
    pools, so one pool of noise or near-duplicates cannot skew all the others. Thresholds are
    non-decreasing in text length, and each is at least half of the next, because halving a text
    reduces its cosine similarity by less than half.
    """
    pool_ids = _pool_bands(np.bincount(bands, counts))[bands]
    median_bands = []
    pool_thresholds = []
    for in_pool in np.unique(pool_ids)[:, None] == pool_ids:
        median = _weighted_median(scores[in_pool], counts[in_pool])
        stddev = _MAD_TO_STDDEV * _weighted_median(
            np.abs(scores[in_pool] - median), counts[in_pool]
        )
        pool_thresholds.append(
            min(min_median_ratio * median, median - min_deviations * stddev)
        )
        median_bands.append(_weighted_median(bands[in_pool], counts[in_pool]))
    if len(pool_thresholds) > 2:
        pool_thresholds[1:-1] = np.median(
            [pool_thresholds[:-2], pool_thresholds[1:-1], pool_thresholds[2:]], axis=0
        )
        pool_thresholds[0] = min(pool_thresholds[:2])
    thresholds = np.zeros(_N_LENGTH_BANDS)
    thresholds[median_bands] = pool_thresholds
    for band in reversed(range(_N_LENGTH_BANDS - 1)):
        thresholds[band] = max(thresholds[band], thresholds[band + 1] / 2)
    return np.maximum.accumulate(thresholds)


def _pool_bands(sizes: np.ndarray) -> np.ndarray:
    """Assign pool ids to consecutive bands. Each pool has enough texts, unless there is only one."""
    pool_ids, pool_size = np.zeros(len(sizes), int), 0
    for band, size in enumerate(sizes):
        if min(pool_size, sizes[band:].sum()) >= _MIN_POOL_TEXTS:
            pool_ids[band:] += 1
            pool_size = 0
        pool_size += size
    return pool_ids


def _weighted_median(values: np.ndarray, counts: np.ndarray) -> np.number:
    return np.quantile(values, 0.5, weights=counts, method="inverted_cdf")
