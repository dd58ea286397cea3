"""Score texts with a log-bilinear language model trained on the corpus itself.

Texts are tokenised into ASCII-lower-cased words followed by an end token. The network predicts
units (token classes): each frequent token has its own word unit, and the rest are hashed into
shared units by their last three bytes. Within a shared unit, token probabilities use add-one
smoothing, with one extra pseudo-count for unseen tokens. Probabilities therefore sum to one over a
vocabulary of any size, while the network stays small.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm import arrays
from panewise.llm.frames import (
    BLOCK_BYTES,
    salted_lookup_join,
    materialise,
    sum_vectors,
    iter_text_blocks,
    to_vector_batch,
)
from panewise.llm.log_bilinear import CONTEXT, LogBilinear

# Words are never empty, so the empty string is safe to use as the end token.
END_TOKEN = ""
MIN_WORD_UNITS, SHARED_UNITS = 1024, 1021
# Tokens with at least this count have enough training examples for a dedicated unit.
_WORD_UNIT_COUNT = 100
# Only tokens up to this many bytes are broadcast, which bounds the size of the lexicon.
_COMMON_TOKEN_BYTES = 32
# Cumulative fraction of texts at the end of each training phase. Task models are averaged per phase.
_PHASE_ENDS = (0.125, 0.5, 1.0)


@dataclass(frozen=True)
class Lexicon:
    """The most frequent tokens, by descending count. The first ``n_words`` have dedicated units."""

    tokens: pa.Array
    counts: np.ndarray
    n_words: int

    def examples(
        self, tokens: pa.Array, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context and target units, and its lexicon index (-1 if absent)."""
        lexicon_idx = pc.index_in(tokens, self.tokens).fill_null(-1).to_numpy()
        shared_units = self.n_words + _assign_shared_units(tokens)
        units = np.where(
            (lexicon_idx >= 0) & (lexicon_idx < self.n_words), lexicon_idx, shared_units
        )
        position = arrays.concat_ranges(np.zeros_like(sizes), sizes)
        columns = [
            np.where(position >= lag, np.roll(units, lag), self.n_words + SHARED_UNITS)
            for lag in range(CONTEXT, -1, -1)
        ]
        return np.column_stack(columns), lexicon_idx


@dataclass(frozen=True)
class LanguageModel:
    """The trained model returned by ``train_language_model``.

    ``vocabulary`` is a materialised table of every ``token`` and its ``count``. ``unit_masses``
    holds the total smoothed token count of each unit.
    """

    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    lexicon: Lexicon
    unit_masses: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    embedding_dim: int = 16,
    lexicon_size: int = 2**18,
    normaliser_bytes: int = 2**26,
) -> LanguageModel:
    """Count all tokens in the ``text`` column of ``docs`` and train the network for one epoch.

    ``embedding_dim`` is the embedding size. Counts for the ``lexicon_size`` most frequent tokens
    are broadcast for scoring and the rest are joined, so that setting does not affect results. Null
    texts are treated as empty and duplicate rows are counted again. With no input rows, the
    distribution over units is roughly uniform.

    The number of word units grows with the corpus, as long as the table of per-context normalisers
    fits ``normaliser_bytes``. Every scoring task holds that table; the default allows 3,074 words.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(
        _count_tokens, "token string, unit int, count long"
    )
    vocabulary = partial_counts.groupBy("token", "unit").agg(
        F.sum("count").alias("count")
    )
    vocabulary = materialise(vocabulary, "vocabulary")
    lexicon = _build_lexicon(
        vocabulary, lexicon_size, isqrt(normaliser_bytes // 4) - 1 - SHARED_UNITS
    )
    n_words = lexicon.n_words
    word_lexicon = Lexicon(
        pa.concat_arrays([lexicon.tokens[:n_words]]), lexicon.counts[:n_words], n_words
    )

    masses = np.ones(n_words + SHARED_UNITS)
    n_tokens = 0
    n_types = 0
    unit_totals = vocabulary.groupBy("unit").agg(F.sum("count"), F.count("*"))
    for unit, token_count, type_count in unit_totals.collect():
        masses[n_words + unit] += token_count + type_count
        n_tokens = n_tokens + token_count
        n_types = n_types + type_count
    np.subtract.at(
        masses,
        n_words + _assign_shared_units(word_lexicon.tokens),
        word_lexicon.counts + 1,
    )
    masses[: len(word_lexicon.counts)] += word_lexicon.counts
    network = _fit_network(texts, word_lexicon, masses / masses.sum(), embedding_dim)
    return LanguageModel(
        vocabulary.drop("unit"), n_tokens, n_types, lexicon, masses, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and likelihood scores for the full ``text`` of each row in ``docs``.

    ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``score`` is the text's
    log10 probability under the model, ``base_score`` is the same under an add-one unigram baseline,
    and ``perplexity`` is derived from ``score``. A null or empty text is just the end token. Null
    and duplicate ids pass through, and other columns are ignored.
    """
    model_state = (
        model.lexicon,
        model.unit_masses,
        model.network,
        model.network.log_normalisers(),
    )
    # Broadcast, since a closure would make workers hold the normalisers both pickled and unpickled.
    state_bc = docs.sparkSession.sparkContext.broadcast(model_state)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_block(block, *state_bc.value)
            for block in iter_text_blocks(batches, 2 * BLOCK_BYTES)
        )

    scored_df = docs.select("doc_id", "text").mapInArrow(
        score_partition,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, "
        "log_counts double, log_units double, rare array<string>",
    )
    scored_df = materialise(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "scored"
    )
    # Salt against skew: a token too long to broadcast, or rare in training, may be in most texts.
    rare_df = scored_df.select("row", F.explode("rare").alias("token"))
    rare_df = salted_lookup_join(rare_df, model.vocabulary, "token").dropna(
        subset="count"
    )
    rare_df = rare_df.groupBy("row").agg(
        F.count("*").alias("rare_known"),
        F.sum(F.log10(F.col("count") + 1)).alias("rare_counts"),
    )
    joined_df = scored_df.withColumn("rare", F.size("rare")).join(
        rare_df, "row", "left"
    )
    log_counts = F.col("log_counts") + F.zeroifnull("rare_counts")
    log_probability = log_counts + F.col("log_units")
    log_total = float(np.log10(model.n_tokens + model.n_types + 1))
    return joined_df.select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.col("rare") + F.zeroifnull("rare_known")).alias(
            "n_known"
        ),
        (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
        log_probability.alias("score"),
        F.pow(10.0, -log_probability / F.col("n_tokens")).alias("perplexity"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and the token count of each text."""
    words, offsets = arrays.split_words(texts)
    data, word_offsets = arrays.to_byte_buffer(words)
    token_offsets = np.insert(word_offsets, offsets[1:], word_offsets[offsets[1:]])
    return (
        arrays.from_bytes(data, token_offsets).view(pa.string()),
        np.diff(offsets) + 1,
    )


def _assign_shared_units(tokens: pa.Array) -> np.ndarray:
    data, offsets = arrays.to_byte_buffer(tokens)
    padded = np.concatenate([np.zeros(4, np.uint8), data])
    last_bytes = np.ndarray(len(data) + 1, ">u4", padded, strides=1)[offsets[1:]]
    suffix = last_bytes & ((1 << 8 * np.minimum(np.diff(offsets), 3)) - 1)
    return suffix.astype(np.int32) % SHARED_UNITS


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, 4 * BLOCK_BYTES):
        tokens, counts = _tokenize(block["text"])[0].value_counts().flatten()
        yield pa.record_batch(
            {"token": tokens, "unit": _assign_shared_units(tokens), "count": counts}
        )


def _build_lexicon(vocabulary: DataFrame, limit: int, max_words: int) -> Lexicon:
    """Select the word-unit tokens, plus the next most frequent if all ties fit within ``limit``."""
    short_df = vocabulary.filter(F.octet_length("token") <= _COMMON_TOKEN_BYTES)
    histogram = short_df.groupBy("count").agg(F.count("*").alias("types"))
    histogram = (
        histogram.orderBy(F.desc("count"))
        .limit(max(limit, max_words, MIN_WORD_UNITS))
        .toArrow()
    )
    counts = histogram["count"].to_numpy()
    type_counts = histogram["types"].to_numpy()
    n_words = max(
        MIN_WORD_UNITS,
        min(int(type_counts[counts >= _WORD_UNIT_COUNT].sum()), max_words),
    )
    top_counts = counts[np.cumsum(type_counts) <= max(limit, n_words)]
    if type_counts[: len(top_counts)].sum() >= n_words:
        selected_df = short_df.filter(F.col("count") >= int(top_counts[-1]))
    else:
        selected_df = short_df.orderBy(F.desc("count"), "token").limit(n_words)
    top_tokens = selected_df.select("token", "count").toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = top_tokens["token"].combine_chunks().cast(pa.string())
    return Lexicon(tokens, top_tokens["count"].to_numpy(), n_words)


def _fit_network(
    texts: DataFrame, lexicon: Lexicon, prior: np.ndarray, embedding_dim: int
) -> LogBilinear:
    """Train in phases. Tasks start each from one model and are averaged, weighted by example count."""
    network = LogBilinear.initial(prior, embedding_dim)
    hash_fraction = F.pmod(F.xxhash64("text"), F.lit(2**20)) / 2**20
    for phase, (low, high) in enumerate(zip((0.0, *_PHASE_ENDS), _PHASE_ENDS)):
        phase_df = texts.filter((hash_fraction >= low) & (hash_fraction < high))
        network = _train_phase(phase_df, network, lexicon, prior, phase)
    return network


def _train_phase(
    texts: DataFrame,
    network: LogBilinear,
    lexicon: Lexicon,
    prior: np.ndarray,
    seed: int,
) -> LogBilinear:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_network = LogBilinear(network.vector, network.n_units, network.width)
        blocks = (
            lexicon.examples(*_tokenize(block["text"]))[0]
            for block in iter_text_blocks(batches)
        )
        if n_examples := local_network.train(blocks, prior, seed):
            yield to_vector_batch(np.append(local_network.vector, 1.0) * n_examples)

    total = sum_vectors(
        texts.mapInArrow(train_partition, "vector array<double>"),
        len(network.vector) + 1,
    )
    return (
        LogBilinear(total[:-1] / total[-1], network.n_units, network.width)
        if total[-1]
        else network
    )


def _score_block(
    block: pa.RecordBatch,
    lexicon: Lexicon,
    unit_masses: np.ndarray,
    network: LogBilinear,
    log_normalisers: np.ndarray,
) -> pa.RecordBatch:
    """Compute partial scores per text, listing rare tokens so their counts can be joined later."""
    tokens, sizes = _tokenize(block["text"])
    examples, lexicon_idx = lexicon.examples(tokens, sizes)
    prev2, prev1, target = examples.T
    log_units = (
        network.scores(examples)
        - log_normalisers[prev2, prev1]
        - np.log(unit_masses)[target]
    )
    log_counts = np.log10(np.append(lexicon.counts, 0) + 1)[lexicon_idx]
    starts = arrays.sizes_to_offsets(sizes)[:-1]
    is_rare = lexicon_idx < 0
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "n_tokens": sizes,
            "log_counts": np.add.reduceat(log_counts, starts),
            "log_units": np.add.reduceat(log_units, starts) / np.log(10),
            "rare": arrays.to_list_array(
                tokens.filter(is_rare), arrays.owners(sizes)[is_rare], len(sizes)
            ),
        }
    )
