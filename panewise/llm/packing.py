"""Pack tokenised documents into length-bucketed batches with minimal padding.

Sequence lengths are aggregated into a small histogram, from which dynamic programming finds the
bucket bounds that minimise the cost of padding each sequence to its bound. The sequences in each
bucket are then shuffled and split into batches that fill a token budget.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm import arrays
from panewise.llm.frames import get_shuffle_partitions, materialise
from panewise.llm.tokens import Tokenizer

# Row numbering uses at most 2^16 shards per bucket, which bounds the size of the offsets table.
_MAX_SHARD_BITS = 16


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int = 2048,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Return one row per sequence, with its assigned batch and slot.

    Each text gets an end-of-text token and is split into sequences of ``max_length`` tokens plus a
    remainder, so nothing is truncated. A null or empty text yields just that token. The columns are
    ``doc_id``, ``first_token`` (the sequence's offset in its document), ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id``, ``slot`` and ``token_ids`` (binary, see ``Tokenizer``).

    A batch holds ``token_budget // padded_length`` sequences, and only the last of each bucket may
    hold fewer. The result does not depend on partitioning. Duplicate rows are packed again, null
    ids pass through, and other columns are ignored.
    """
    if not 0 < max_length <= token_budget or n_buckets < 1:
        raise ValueError("need 0 < max_length <= token_budget and at least one bucket")
    sequences = materialise(
        _split_into_sequences(docs, tokenizer, max_length), "sequences"
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = compute_bucket_bounds(histogram, n_buckets) or [max_length]
    length_buckets = np.searchsorted(bounds, list(histogram))
    bucket_sizes = np.bincount(
        length_buckets, list(histogram.values()), len(bounds)
    ).astype(np.int64)
    batch_sizes = token_budget // np.array(bounds)
    batch_offsets = arrays.sizes_to_offsets(-(-bucket_sizes // batch_sizes))

    def lookup_by_bucket(values: list[int] | np.ndarray) -> Column:
        return F.lit(list(map(int, values)))[F.col("bucket")]

    bucket = F.size(F.filter(F.lit(bounds), lambda bound: bound < F.col("n_tokens")))
    batch_idx = F.call_function("div", F.col("place"), lookup_by_bucket(batch_sizes))
    return _with_bucket_position(sequences.withColumn("bucket", bucket)).select(
        "doc_id",
        "first_token",
        "n_tokens",
        "bucket",
        lookup_by_bucket(bounds).alias("padded_length"),
        (lookup_by_bucket(batch_offsets) + batch_idx).alias("batch_id"),
        (F.col("place") % lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
        "token_ids",
    )


def build_padded_batches(sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Aggregate the output of ``pack_documents`` into one training-ready row per batch.

    ``token_ids`` is a row-major matrix ``padded_length`` wide, padded with the end-of-text id.
    ``doc_ids`` and ``lengths`` describe its rows.
    """
    pad_bytes = np.array(tokenizer.end_of_text, tokenizer.id_type).tobytes()
    padded = F.rpad(
        "token_ids", F.col("padded_length") * len(pad_bytes), F.lit(pad_bytes)
    )
    rows = F.sort_array(
        F.collect_list(F.struct("slot", "doc_id", "n_tokens", padded.alias("ids")))
    )
    return (
        sequences.groupBy("batch_id", "padded_length")
        .agg(rows.alias("rows"))
        .select(
            "batch_id",
            "padded_length",
            F.col("rows.doc_id").alias("doc_ids"),
            F.col("rows.n_tokens").alias("lengths"),
            F.unhex(F.array_join(F.transform("rows.ids", F.hex), "")).alias(
                "token_ids"
            ),
        )
    )


def compute_bucket_bounds(histogram: dict[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bounds that minimise padding for a length histogram."""
    lengths = np.array(sorted(histogram), np.int64)
    cum_counts = arrays.sizes_to_offsets(
        np.array([histogram[length] for length in lengths], np.int64)
    )
    n_buckets = min(n_buckets, len(lengths))
    # cost[k, j] is the minimum padded size of the j shortest lengths using at most k buckets.
    cost = np.full((n_buckets + 1, len(lengths) + 1), 2**62)
    cost[:, 0] = 0
    best_split = np.zeros(cost.shape, np.int64)
    for end in range(1, len(lengths) + 1):
        split_costs = (
            cost[:-1, :end] + (cum_counts[end] - cum_counts[:end]) * lengths[end - 1]
        )
        cost[1:, end], best_split[1:, end] = split_costs.min(
            axis=1
        ), split_costs.argmin(axis=1)
    bounds, end = [], len(lengths)
    while end:
        bounds.append(int(lengths[end - 1]))
        end = best_split[n_buckets - len(bounds) + 1, end]
    return bounds[::-1]


def _split_into_sequences(
    docs: DataFrame, tokenizer: Tokenizer, max_length: int
) -> DataFrame:
    token_bytes = tokenizer.id_type.itemsize
    encoded_df = docs.select("doc_id", tokenizer.encode("text").alias("ids"))
    starts = F.sequence(F.lit(0), F.length("ids") - 1, F.lit(max_length * token_bytes))
    sequences = encoded_df.select(
        "doc_id", "ids", F.explode_outer(starts).alias("start")
    ).select(
        "doc_id",
        (F.col("start") / token_bytes).cast("long").alias("first_token"),
        F.substring("ids", F.col("start") + 1, max_length * token_bytes).alias(
            "token_ids"
        ),
    )
    return sequences.select(
        "*",
        (F.length("token_ids") / token_bytes).cast("int").alias("n_tokens"),
        F.xxhash64(*sequences.columns).bitwiseAND(2**63 - 1).alias("lot"),
    )


def _with_bucket_position(sequences: DataFrame) -> DataFrame:
    """Number each bucket's rows in hash (``lot``) order, sharding by hash range for parallelism."""
    shard_bits = min(
        get_shuffle_partitions(sequences.sparkSession).bit_length() + 1, _MAX_SHARD_BITS
    )
    sharded_df = sequences.withColumn("shard", F.shiftright("lot", 63 - shard_bits))
    shard_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("shard")
    ) - F.col("count")
    offsets_df = (
        sharded_df.groupBy("bucket", "shard").count().withColumn("offset", shard_offset)
    )
    shard_window = Window.partitionBy("bucket", "shard").orderBy(
        "lot", "doc_id", "first_token"
    )
    joined_df = sharded_df.join(F.broadcast(offsets_df), ["bucket", "shard"])
    return joined_df.withColumn(
        "place", F.col("offset") + F.row_number().over(shard_window) - 1
    )
