"""Deduplicate long byte substrings across a corpus using suffix arrays.

A suffix array of a whole corpus would be many times its size, so suffixes are first bucketed by an
anchor q-gram (a minimizer) within their first ``length`` bytes. Suffixes that agree on those bytes
share a bucket. Adjacent suffixes usually do too, so they are shuffled as a single text segment.

1. Shuffle only the anchor hashes. An anchor that occurs once needs no further processing.
2. Extract the remaining segments from the texts and deduplicate them, keeping the earliest.
3. Split any bucket that is still oversized, using longer anchors.
4. In each task, sort the suffixes by bucket-pointer refinement and emit those that start the first
   occurrence of a substring. All other suffixes from step 2 are duplicates.

Hashes are used only for partitioning. Equality is always checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm import arrays
from panewise.llm.frames import BLOCK_BYTES, map_groups, materialise, iter_text_blocks
from panewise.llm.suffix_sort import (
    GRAM_BYTES,
    find_anchor_runs,
    find_first_occurrences,
)
from panewise.operators.joins import lookup_join

# Composite join and sort key of a document: its id, then a hash of its text.
_DOCUMENT_KEYS = ["rank", "variant"]
_RUN_SCHEMA = "rank long, variant long, start long, stop long"
_SEGMENT_SCHEMA = "bucket long, text binary, rank long, variant long, start long"


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 100, max_bucket: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Substrings never cross documents. For each row, returns ``doc_id``, ``n_bytes`` (UTF-8), the
    maximal ``removed`` spans (``start``, exclusive ``end``) and the ``kept`` bytes, which may
    contain partial characters.

    Null text is treated as empty. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    Other columns are ignored. ``max_bucket`` limits how many segments must be processed together
    in one task, and does not affect the result.
    """
    if length < GRAM_BYTES:
        raise ValueError(f"length must be at least {GRAM_BYTES}")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    texts = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("rank"),
        F.xxhash64(text_bytes).alias("variant"),
        text_bytes.alias("text"),
    )
    anchor_sizes = [
        max(GRAM_BYTES, size) for size in (length // 3, length * 5 // 6, length)
    ]
    candidates_df = materialise(
        _runs_to_edges(_find_candidate_runs(texts, length, anchor_sizes[0])),
        "suspect-runs",
    )
    candidate_texts_df = (
        texts.drop("doc_id")
        .join(candidates_df, _DOCUMENT_KEYS)
        .withColumn("start", F.lit(0))
    )
    segments_df = _bucket_segments(candidate_texts_df, length, anchor_sizes, max_bucket)
    first_runs_df = map_groups(
        segments_df,
        ["bucket"],
        partial(_find_first_occurrence_runs, length=length),
        _RUN_SCHEMA,
    )
    first_runs_df = _runs_to_edges(first_runs_df).withColumnRenamed(
        "edges", "first_edges"
    )
    duplicate_edges = _symmetric_difference(
        F.col("edges"), F.coalesce("first_edges", F.array())
    )
    duplicates_df = candidates_df.join(first_runs_df, _DOCUMENT_KEYS, "left").select(
        *_DOCUMENT_KEYS, duplicate_edges.alias("edges")
    )
    annotated_df = texts.join(
        materialise(duplicates_df, "repeated-runs"), _DOCUMENT_KEYS, "left"
    )
    return annotated_df.select("doc_id", "text", "edges").mapInArrow(
        partial(_remove_spans, length=length),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
        "removed array<struct<start: long, end: long>>, kept binary",
    )


def _find_candidate_runs(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return the runs of suffixes whose anchor occurs more than once in the corpus."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            data, offsets = arrays.to_byte_buffer(block["text"])
            text_idx, start, stop, anchor_hash = find_anchor_runs(
                data, offsets, length, anchor_bytes
            )
            rank, variant = (
                block[name].to_numpy()[text_idx] for name in _DOCUMENT_KEYS
            )
            _, first_idx, inverse_idx, counts = np.unique_all(anchor_hash)
            # An anchor that repeats within the block needs only one run partitioned by its hash.
            # Its other runs are known candidates, so merge adjacent ones and salt them to avoid skew.
            is_repeat = first_idx[inverse_idx] != np.arange(len(anchor_hash))
            salted_key = (
                arrays.splitmix64((rank ^ variant).view(np.uint64)).view(np.int64)
                + start
            )
            is_run_start = np.ones(len(anchor_hash), bool)
            is_run_start[1:] = ~(is_repeat[1:] & is_repeat[:-1]) | (
                text_idx[1:] != text_idx[:-1]
            )
            yield pa.record_batch(
                {
                    "rank": rank[is_run_start],
                    "variant": variant[is_run_start],
                    "start": start[is_run_start],
                    "stop": stop[np.roll(is_run_start, -1)],
                    "route": np.where(is_repeat, salted_key, anchor_hash)[is_run_start],
                    "repeats": counts[inverse_idx[is_run_start]] > 1,
                }
            )

    runs_df = texts.drop("doc_id").mapInArrow(
        extract_runs, f"{_RUN_SCHEMA}, route long, repeats boolean"
    )
    counted_df = runs_df.withColumn("n", F.count("*").over(Window.partitionBy("route")))
    return counted_df.filter("repeats OR n > 1")


def _runs_to_edges(runs_df: DataFrame) -> DataFrame:
    """Collect each document's disjoint runs into sorted boundary ``edges``, merging adjacent runs."""
    edges = _symmetric_difference(F.collect_set("start"), F.collect_set("stop"))
    return runs_df.groupBy(*_DOCUMENT_KEYS).agg(edges.alias("edges"))


def _symmetric_difference(left: Column, right: Column) -> Column:
    """Return the sorted edges found in exactly one array, which bound the XOR of their runs."""
    return F.sort_array(
        F.concat(F.array_except(left, right), F.array_except(right, left))
    )


def _edges_to_runs(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each run in a block's ``edges`` column."""
    start, stop = block["edges"].flatten().to_numpy().reshape(-1, 2).T
    return (
        arrays.owners(block["edges"].value_lengths().fill_null(0).to_numpy() // 2),
        start,
        stop,
    )


def _bucket_segments(
    texts: DataFrame, length: int, anchor_sizes: list[int], max_bucket: int
) -> DataFrame:
    """Split texts into bucketed segments and keep the earliest occurrence of each.

    Oversized buckets are split again with the next anchor size. The last size covers the whole
    window, so its buckets are never oversized.
    """
    bucketed_dfs = []
    for anchor_bytes in anchor_sizes:
        split_fn = partial(
            _split_into_segments, length=length, anchor_bytes=anchor_bytes
        )
        grouped = texts.mapInArrow(split_fn, _SEGMENT_SCHEMA).groupBy("bucket", "text")
        earliest_df = grouped.agg(F.min(F.struct(*_DOCUMENT_KEYS, "start")).alias("at"))
        segments_df = materialise(
            earliest_df.select("bucket", "text", "at.*"), "pieces"
        )
        if anchor_bytes == length:
            bucketed_dfs.append(segments_df)
            break
        bucket_sizes_df = segments_df.groupBy("bucket").count()
        oversized_df = materialise(
            bucket_sizes_df.filter(F.col("count") > max_bucket), "crowded-buckets"
        )
        segments_df = lookup_join(segments_df, oversized_df, "bucket")
        bucketed_dfs.append(segments_df.filter("count IS NULL").drop("count"))
        if oversized_df.isEmpty():
            break
        all_windows = F.array(F.lit(0), F.length("text") - length + 1)
        texts = segments_df.filter("count IS NOT NULL").withColumn("edges", all_windows)
    return reduce(DataFrame.unionByName, bucketed_dfs)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split the windows between each text's ``edges`` into segments with one anchor each."""
    for block in iter_text_blocks(batches):
        data, offsets = arrays.to_byte_buffer(block["text"])
        row_idx, run_starts, run_stops = _edges_to_runs(block)
        run_sizes = run_stops - run_starts + length - 1
        data = data[arrays.concat_ranges(offsets[row_idx] + run_starts, run_sizes)]
        offsets = arrays.sizes_to_offsets(run_sizes)
        run_idx, start, stop, anchor_hash = find_anchor_runs(
            data, offsets, length, anchor_bytes
        )
        sizes = stop - start + length - 1
        positions = offsets[run_idx] + start
        columns = {
            name: block[name].to_numpy()[row_idx[run_idx]]
            for name in (*_DOCUMENT_KEYS, "start")
        }
        columns["start"] = columns["start"] + run_starts[run_idx] + start
        for chunk in arrays.bounded_slices(sizes, BLOCK_BYTES):
            chunk_data = data[arrays.concat_ranges(positions[chunk], sizes[chunk])]
            segments = arrays.from_bytes(
                chunk_data, arrays.sizes_to_offsets(sizes[chunk])
            )
            chunk_columns = {name: values[chunk] for name, values in columns.items()}
            # Periodic text yields the same segment every period, so keep only the first per row.
            codes = segments.dictionary_encode().indices.to_numpy()
            first_idx = np.unique(
                row_idx[run_idx[chunk]] * len(segments) + codes, return_index=True
            )[1]
            yield pa.record_batch(
                {"bucket": anchor_hash[chunk], "text": segments, **chunk_columns}
            ).take(first_idx)


def _find_first_occurrence_runs(
    pieces: pa.RecordBatch, buckets: np.ndarray, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of suffixes whose first ``length`` bytes have no earlier occurrence."""

    def make_run_batch(
        rows: pa.RecordBatch, offset: np.ndarray, count: np.ndarray
    ) -> pa.RecordBatch:
        start = rows["start"].to_numpy() + offset
        key_columns = {name: rows[name] for name in _DOCUMENT_KEYS}
        return pa.record_batch({**key_columns, "start": start, "stop": start + count})

    # Each window of a segment has the anchor at a different offset, so they are all distinct.
    is_singleton = np.repeat(np.diff(buckets) == 1, np.diff(buckets))
    singletons = pieces.filter(is_singleton)
    yield make_run_batch(
        singletons,
        0,
        np.diff(arrays.to_byte_buffer(singletons["text"])[1]) - length + 1,
    )

    sort_keys = [(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")]
    candidates = pieces.filter(~is_singleton).sort_by(sort_keys)
    data, offsets = arrays.to_byte_buffer(candidates["text"])
    window_starts = arrays.concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    first_positions = find_first_occurrences(data, window_starts, length)
    run_starts = arrays.find_run_starts(
        first_positions - np.arange(len(first_positions))
    )
    segment_idx = np.searchsorted(offsets, first_positions[run_starts], "right") - 1
    counts = np.diff(run_starts, append=len(first_positions))
    yield make_run_batch(
        candidates.take(segment_idx),
        first_positions[run_starts] - offsets[segment_idx],
        counts,
    )


def _remove_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        data, offsets = arrays.to_byte_buffer(block["text"])
        row_idx, start, stop = _edges_to_runs(block)
        end = stop + length - 1
        is_span_start = np.ones(len(row_idx), bool)
        is_span_start[1:] = (row_idx[1:] != row_idx[:-1]) | (start[1:] > end[:-1])
        row_idx = row_idx[is_span_start]
        start = start[is_span_start]
        end = end[np.roll(is_span_start, -1)]
        kept_bytes = np.delete(
            data, arrays.concat_ranges(offsets[row_idx] + start, end - start)
        )
        n_removed = np.bincount(row_idx, end - start, len(block)).astype(np.int64)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": arrays.to_list_array(
                    arrays.to_struct_array(start=start, end=end), row_idx, len(block)
                ),
                "kept": arrays.from_bytes(
                    kept_bytes, offsets - arrays.sizes_to_offsets(n_removed)
                ),
            }
        )
