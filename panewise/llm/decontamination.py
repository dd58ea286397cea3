"""Detect benchmark contamination in documents using SimHash over sliding windows.

For each distinct item length, a window of that many word shingles slides over every text. A
multi-index over Hamming blocks returns all items of that length whose SimHash is within a given
radius of the window's. Candidates are then verified by the exact weighted Jaccard similarity of
their shingles, each weighted by the total length of its words. A window is pruned only when too
little of its weight occurs anywhere in the benchmark to pass verification, so pruning does not
affect the results.

Items shorter than a shingle are matched exactly against all windows with the same word count.

Word comparison ignores case and punctuation. In scripts written without spaces, each character is
treated as a word. The search does not shuffle document text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panewise.llm import arrays
from panewise.llm.frames import BLOCK_BYTES, row_key, materialise, iter_text_blocks
from panewise.llm.hamming_index import HammingIndex, SortedKeyIndex, hamming_distance

_LEAK_SCHEMA = "similarity double, distance int, first_word long, n_words long"
# Per-task batch sizes for window start positions and for candidate shingles.
_STARTS_AT_ONCE, _SHINGLES_AT_ONCE = 2**14, 2**20
# Matches one character, with its combining marks, from an unspaced script or their shared symbols.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
    r"\p{Tibetan}\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}"
    r"\x{3000}-\x{30FF}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF1F}\x{FF61}-\x{FF9F}]\pM*"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds and benchmark shard size for contamination detection.

    An exact copy of an item has Hamming distance 0. A window with similarity 0.8 differs in about
    10 bits and falls within the default radius 97% of the time. A benchmark with more than
    ``shard_bytes`` of text is indexed and broadcast in shards, each requiring a separate pass over
    the documents.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15
    shard_bytes: int = 8 * 2**20


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, the highest ``similarity`` and ``leaks`` for each row.

    ``benchmark_df`` has ``item_id`` and ``text``. Each leak holds the item id and the similarity,
    Hamming distance, first word position and word count of its best window; ties go to the
    earliest window. A text shorter than a window is treated as one window. An item shorter than a
    shingle must match exactly. Texts and items that are null or have no words never match, and
    uncontaminated rows have similarity 0. Null and duplicate ids are preserved, and other columns
    are ignored.
    """
    leak_struct = F.struct("item_id", "similarity", "distance", "first_word", "n_words")
    leaks_by_doc = _find_leaks(docs_df, benchmark_df, config).groupBy("row_key")
    leaks_by_doc = leaks_by_doc.agg(
        F.sort_array(F.collect_set(leak_struct)).alias("leaks")
    )
    joined_df = docs_df.select("doc_id", row_key(docs_df).alias("row_key")).join(
        leaks_by_doc, "row_key", "left"
    )
    return joined_df.select(
        "doc_id",
        F.isnotnull("leaks").alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.coalesce("leaks", F.array()).alias("leaks"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag, keeping all columns."""
    contaminated_df = _find_leaks(docs_df, benchmark_df, config).select("row_key")
    return docs_df.join(
        contaminated_df, row_key(docs_df) == contaminated_df["row_key"], "left_anti"
    )


def _find_leaks(
    docs_df: DataFrame, benchmark_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    texts_df = docs_df.select(
        row_key(docs_df).alias("row_key"), F.make_valid_utf8("text").alias("text")
    )
    key_type = dict(texts_df.dtypes)["row_key"]
    id_type = dict(benchmark_df.dtypes)["item_id"]
    schema = f"row_key {key_type}, item_id {id_type}, {_LEAK_SCHEMA}"

    def match_shard(shard: pa.Table) -> DataFrame:
        item_ids = shard["item_id"].combine_chunks()
        index = BenchmarkIndex(shard["text"].combine_chunks(), config)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches, 2 * BLOCK_BYTES):
                matches = index.best_windows(block["text"])
                matched_keys = block["row_key"].take(matches.pop("text"))
                matched_ids = item_ids.take(matches.pop("item"))
                yield pa.record_batch(
                    {"row_key": matched_keys, "item_id": matched_ids, **matches}
                )

        return materialise(texts_df.mapInArrow(scan_partition, schema), "leaks")

    shards = _shard_items(benchmark_df.select("item_id", "text"), config.shard_bytes)
    return reduce(DataFrame.unionByName, map(match_shard, shards))


def _shard_items(
    items_df: DataFrame, shard_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Deduplicate items and bisect by hash until each shard fits ``shard_bytes`` or has one item."""
    items_df = items_df if depth else items_df.distinct()
    n_items, text_bytes = items_df.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    if n_items <= 1 or 8 * n_items + (text_bytes or 0) <= shard_bytes:
        yield items_df.toArrow()
        return
    in_lower_half = F.xxhash64(F.lit(depth), "item_id", "text") < 0
    for predicate in (in_lower_half, ~in_lower_half):
        yield from _shard_items(items_df.filter(predicate), shard_bytes, depth + 1)


@dataclass(frozen=True)
class Words:
    """Word hashes and byte lengths for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenise, normalise and hash ``texts``, preserving word order."""
        spaced_texts = pc.replace_substring_regex(
            texts.cast(pa.string()), _UNSPACED_SCRIPT_PATTERN, r" \0 "
        )
        words, offsets = arrays.split_words(spaced_texts)
        words = words.dictionary_encode()
        vocab = pc.utf8_lower(words.dictionary)
        non_alnum = pc.invert(pc.utf8_is_alnum(vocab))
        stripped = pc.replace_substring_regex(
            vocab.filter(non_alnum), r"[^\pL\pN\pM]+", ""
        )
        vocab = pc.replace_with_mask(vocab, non_alnum, stripped).cast(pa.binary())
        digests = map(xxhash.xxh64_intdigest, vocab.to_numpy(zero_copy_only=False))
        sizes = pc.binary_length(vocab).to_numpy()
        codes = words.indices.to_numpy()
        is_word = sizes[codes] > 0
        codes = codes[is_word]
        offsets = arrays.sizes_to_offsets(is_word)[offsets]
        return cls(np.fromiter(digests, np.uint64)[codes], sizes[codes], offsets)


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes and weights for a batch of texts, with per-text shingle and word counts."""

    hashes: np.ndarray
    weights: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> "Shingles":
        """Build the shingles of ``texts``, preserving order."""
        return cls.of_words(Words.of(texts), shingle_words)

    @classmethod
    def of_words(cls, words: Words, shingle_words: int) -> "Shingles":
        """Build shingles from already tokenised texts."""
        # Pad texts that are shorter than a shingle with empty words.
        n_words = np.diff(words.offsets)
        padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
        pad_positions = np.repeat(words.offsets[1:], padding)
        counts = np.maximum(n_words + padding - shingle_words + 1, 0)
        starts = arrays.concat_ranges(
            arrays.sizes_to_offsets(n_words + padding)[:-1], counts
        )
        hashes = word_hashes = np.insert(words.hashes, pad_positions, 0)
        for shift in range(1, shingle_words):
            hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hashes[shift:]
        byte_offsets = arrays.sizes_to_offsets(np.insert(words.sizes, pad_positions, 0))
        weights = byte_offsets[starts + shingle_words] - byte_offsets[starts]
        return cls(
            arrays.splitmix64(hashes[starts]).view(np.int64), weights, counts, n_words
        )

    def simhash(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Compute each window's SimHash by a weighted majority vote on its shingles' hash bits."""
        fingerprints = np.zeros(len(starts), np.int64)
        if len(starts):
            span = slice(starts.min(), stops.max())
            hashes = self.hashes[span]
            weights = self.weights[span]
            starts = starts - span.start
            stops = stops - span.start
            for bit in range(64):
                cum_votes = arrays.sizes_to_offsets(
                    ((hashes >> bit & 1) * 2 - 1) * weights
                )
                fingerprints |= (cum_votes[stops] > cum_votes[starts]).astype(
                    np.int64
                ) << bit
        return fingerprints


class ShortItemIndex:
    """Exact-match index of the items with ``n_words`` words, which are shorter than a shingle."""

    def __init__(self, words: Words, n_words: int) -> None:
        shingles = Shingles.of_words(words, n_words)
        item_idx = np.flatnonzero(shingles.n_words == n_words)
        hashes = shingles.hashes[arrays.sizes_to_offsets(shingles.counts)[item_idx]]
        terms, self._counts = np.unique(hashes, return_counts=True)
        self._n_words = n_words
        self._terms = SortedKeyIndex(terms)
        self._items, self._offsets = item_idx[
            np.argsort(hashes)
        ], arrays.sizes_to_offsets(self._counts)

    def first_copies(self, words: Words) -> dict[str, np.ndarray]:
        """Return each item's first match per text, in ``BenchmarkIndex.best_windows`` format."""
        windows = Shingles.of_words(words, self._n_words)
        offsets = arrays.sizes_to_offsets(windows.counts)
        starts, term_ids = self._terms.find(windows.hashes)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        first_idx = np.unique(
            text_idx * len(self._counts) + term_ids, return_index=True
        )[1]
        n_items = self._counts[term_ids[first_idx]]
        match_idx = np.repeat(first_idx, n_items)
        return {
            "text": text_idx[match_idx],
            "item": self._items[
                arrays.concat_ranges(self._offsets[term_ids[first_idx]], n_items)
            ],
            "similarity": np.ones(len(match_idx)),
            "distance": np.zeros(len(match_idx), np.int32),
            "first_word": starts[match_idx] - offsets[text_idx[match_idx]],
            "n_words": np.full(len(match_idx), self._n_words),
        }


class BenchmarkIndex:
    """In-memory index of benchmark item fingerprints and shingles, queried within each task."""

    def __init__(self, texts: pa.Array, config: ContaminationConfig) -> None:
        words = Words.of(texts)
        n_words = np.diff(words.offsets)
        is_short = n_words < config.shingle_words
        self._short = [
            ShortItemIndex(words, size) for size in np.unique(n_words[is_short]) if size
        ]
        shingles = Shingles.of(pc.if_else(is_short, "", texts), config.shingle_words)
        offsets = arrays.sizes_to_offsets(shingles.counts)
        self._search = config
        self._sizes = np.unique(shingles.counts[shingles.counts > 0])
        self._prints = shingles.simhash(offsets[:-1], offsets[1:])
        self._nearby = HammingIndex(self._prints, shingles.counts, config.radius)
        self._item_weights = np.diff(arrays.sizes_to_offsets(shingles.weights)[offsets])
        # A term is a distinct benchmark shingle; a posting is an (item, term) pair.
        terms, first_idx, term_ids = np.unique(
            shingles.hashes, return_index=True, return_inverse=True
        )
        self._terms = SortedKeyIndex(terms)
        self._term_weights = shingles.weights[first_idx]
        postings = arrays.owners(shingles.counts) * len(terms) + term_ids
        postings, self._posting_counts = np.unique(postings, return_counts=True)
        self._postings = SortedKeyIndex(postings)

    def best_windows(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the best window for each matching pair of ``text`` and ``item`` indices."""
        words = Words.of(texts)
        shingles = Shingles.of_words(words, self._search.shingle_words)
        offsets = arrays.sizes_to_offsets(shingles.counts)
        matches = [
            np.zeros((5, 0)),
            *map(np.array, self._similar_windows(shingles, offsets)),
        ]
        *int_columns, similarity = np.concatenate(matches, axis=1)
        starts, stops, item_idx, distance = np.array(int_columns, np.int64)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        order = np.lexsort((starts, -similarity, item_idx, text_idx))
        best_idx = order[arrays.find_run_starts(text_idx[order], item_idx[order])]
        columns = {
            "text": text_idx,
            "item": item_idx,
            "similarity": similarity,
            "distance": distance.astype(np.int32),
            "first_word": starts - offsets[text_idx],
            "n_words": stops - starts + (shingles.n_words - shingles.counts)[text_idx],
        }
        exact_matches = [index.first_copies(words) for index in self._short]
        return {
            name: np.concatenate(
                [values[best_idx], *(result[name] for result in exact_matches)]
            )
            for name, values in columns.items()
        }

    def _similar_windows(
        self, shingles: Shingles, offsets: np.ndarray
    ) -> Iterator[list]:
        term_ids = np.full(len(shingles.hashes), -1)
        known_idx, term_ids[known_idx] = self._terms.find(shingles.hashes)
        cum_weight = arrays.sizes_to_offsets(shingles.weights)
        for starts, stops, sizes in self._windows(
            shingles, offsets, cum_weight, term_ids >= 0
        ):
            fingerprints = shingles.simhash(starts, stops)
            candidate_windows, candidate_items = self._nearby.search(
                fingerprints, sizes
            )
            for chunk in arrays.bounded_slices(
                sizes[candidate_windows], _SHINGLES_AT_ONCE
            ):
                window_idx, item_idx = candidate_windows[chunk], candidate_items[chunk]
                start, stop = starts[window_idx], stops[window_idx]
                intersection = self._common_weight(term_ids, start, stop, item_idx)
                total_weight = (
                    cum_weight[stop] - cum_weight[start] + self._item_weights[item_idx]
                )
                similarity = intersection / (total_weight - intersection)
                distance = hamming_distance(
                    fingerprints[window_idx], self._prints[item_idx]
                )
                is_match = similarity >= self._search.min_similarity
                yield [
                    column[is_match]
                    for column in (start, stop, item_idx, distance, similarity)
                ]

    def _windows(
        self,
        shingles: Shingles,
        offsets: np.ndarray,
        cum_weight: np.ndarray,
        is_known: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Yield the starts, stops and item sizes of windows that could reach ``min_similarity``."""
        cum_known_weight = arrays.sizes_to_offsets(shingles.weights * is_known)
        candidate_texts = np.flatnonzero(np.diff(cum_known_weight[offsets]))
        all_starts = arrays.concat_ranges(
            offsets[candidate_texts], shingles.counts[candidate_texts]
        )
        for batch_start in range(0, len(all_starts), _STARTS_AT_ONCE):
            starts = all_starts[batch_start : batch_start + _STARTS_AT_ONCE]
            text_idx = np.searchsorted(offsets, starts, "right") - 1
            is_text_start = starts == offsets[text_idx]
            text_ends = offsets[text_idx + 1]
            windows = []
            known_before = cum_known_weight[starts]
            weight_before = cum_weight[starts]
            for size in self._sizes:
                stops = np.minimum(starts + size, text_ends)
                upper_bound = (cum_known_weight[stops] - known_before) / (
                    cum_weight[stops] - weight_before
                )
                is_complete = is_text_start | (stops - starts == size)
                candidates = np.flatnonzero(
                    is_complete & (upper_bound >= self._search.min_similarity)
                )
                windows.append(
                    [
                        starts[candidates],
                        stops[candidates],
                        np.full(len(candidates), size),
                    ]
                )
            yield np.concatenate(windows, axis=1)

    def _common_weight(
        self,
        term_ids: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        item_idx: np.ndarray,
    ) -> np.ndarray:
        """Return the weight of the multiset intersection of each window's and item's shingles."""
        n_terms = len(self._term_weights)
        window_terms = term_ids[arrays.concat_ranges(starts, stops - starts)]
        keys = (arrays.owners(stops - starts) * n_terms + window_terms)[
            window_terms >= 0
        ]
        keys, counts = np.unique(keys, return_counts=True)
        pair_idx, window_terms = np.divmod(keys, n_terms)
        shared_idx, posting_idx = self._postings.find(
            item_idx[pair_idx] * n_terms + window_terms
        )
        min_counts = np.minimum(counts[shared_idx], self._posting_counts[posting_idx])
        return np.bincount(
            pair_idx[shared_idx],
            min_counts * self._term_weights[window_terms[shared_idx]],
            len(item_idx),
        )
