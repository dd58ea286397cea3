"""Detect near-duplicate documents with SimHash, joining on the anchor points of a covering code.

Every word in a covering code's space is within the covering radius of some codeword. If each
fingerprint is replicated to all codewords (anchors) within that radius plus the threshold, two
similar fingerprints are co-located at the anchor that covers either one (Afrati et al., "Fuzzy
Joins Using MapReduce", 2012). A code over all 64 bits would need a replication factor of about
10,000 for a Hamming distance of 3. At that distance, one half of the fingerprint differs by at most
one bit, so each half is instead covered by a Hamming code of radius 1 with a threshold of 1. This
reduces the replication factor to about 34.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.llm import arrays
from panewise.llm.components import connected_components, compute_star_edges
from panewise.llm.frames import (
    map_groups,
    row_key,
    salted_lookup_join,
    get_shuffle_partitions,
    materialise,
    make_text_udf,
)
from panewise.operators.joins import lookup_join

HASH_SEED = 42
COVERING_RADIUS = 1
PART_THRESHOLD = 1
# Number of fingerprint pairs a task compares per batch.
_PAIR_BATCH_SIZE = 2**20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and the ``component_id`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the minimum ``doc_id`` in the connected component. Text that is null or has
    no words gets fingerprint 0 and is matched like any other. Duplicate rows each produce an output
    row. A null ``doc_id`` is never chosen as the component id, so a component with only null ids
    has a null ``component_id``. Other columns are ignored.
    """
    with_roots_df = _with_component_roots(
        docs, F.col("doc_id"), shingle_words, max_distance, tile_size
    )
    component_ids_df = with_roots_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_lookup_join(with_roots_df, component_ids_df, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``find_near_duplicates``.

    The row with the minimum ``doc_id`` is kept. Null ids sort last, ties are broken by the lowest
    text hash, and exact duplicate rows are kept only once.
    """
    key = row_key(docs).alias("key")
    with_roots_df = _with_component_roots(
        docs, key, shingle_words, max_distance, tile_size
    )
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("key")
    min_keys_df = materialise(
        with_roots_df.groupBy("root").agg(min_key).select("key"), "kept-keys"
    )
    # Match the key types exactly so the window and the join share a single shuffle of the texts.
    keyed_df = docs.select(
        key.cast(min_keys_df.schema["key"].dataType), F.struct("*").alias("row")
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated_df.join(min_keys_df, "key", "left_semi").select("row.*")


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Repeated shingles count once per occurrence. A text with fewer than ``shingle_words`` words
    forms a single shingle.
    """
    return make_text_udf(partial(_fingerprints, shingle_words=shingle_words), "long")(
        text
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return ``node, other`` edges with the same components as all similar distinct fingerprint pairs.

    At each anchor, the fingerprints it covers (hosts) are compared with all fingerprints replicated
    to it (guests). An anchor with more than ``tile_size`` of either is split into tiles for separate
    tasks. Tasks emit a spanning forest of the similar pairs rather than every pair.
    """
    # Set the partition count explicitly, since Spark would size it by the rows before replication.
    repartitioned_df = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession)
    )
    replicated_df = repartitioned_df.select(
        "fingerprint", F.inline(_compute_anchors("fingerprint", max_distance))
    )
    slice_counts_df = replicated_df.groupBy("anchor").agg(
        F.ceil(F.count("*") / tile_size).cast("int").alias("guest_slices"),
        F.greatest(F.ceil(F.count_if("covered") / tile_size), F.lit(1)).alias(
            "host_slices"
        ),
    )
    skewed_anchors_df = materialise(
        slice_counts_df.filter("guest_slices > 1"), "crowded-anchors"
    )
    tiled_df = _assign_tiles(lookup_join(replicated_df, skewed_anchors_df, "anchor"))
    compare_fn = partial(_compare_in_tiles, max_distance=max_distance)
    return map_groups(tiled_df, ["tile"], compare_fn, "node long, other long")


@dataclass(frozen=True)
class HammingCover:
    """A linear code of covering radius 1 over ``width`` fingerprint bits, starting at bit ``shift``.

    Flipping bit ``i`` XORs the syndrome with ``i`` modulo the number of syndromes, so every word is
    at most one bit flip from a codeword.
    """

    shift: int
    width: int

    @property
    def checks(self) -> int:
        """The number of parity checks."""
        return self.width.bit_length() - 1

    def flips(self, max_weight: int) -> list[list[int]]:
        """Return, per syndrome, all XOR masks of at most ``max_weight`` bits that give a codeword."""
        masks = [[] for _ in range(2**self.checks)]
        for weight in range(max_weight + 1):
            for bits in combinations(range(self.width), weight):
                syndrome = np.bitwise_xor.reduce(np.array(bits, int)) % len(masks)
                masks[syndrome].append(sum(1 << bit for bit in bits))
        return masks

    def anchors(self, fingerprint_col: str) -> Column:
        """Return the anchors a fingerprint is replicated to, flagging the one that covers it."""
        word = F.shiftrightunsigned(fingerprint_col, self.shift).bitwiseAND(
            2**self.width - 1
        )
        syndrome = F.lit(0)
        for check in range(self.checks):
            mask = sum(1 << bit for bit in range(self.width) if bit >> check & 1)
            syndrome += F.bit_count(word.bitwiseAND(mask)) % 2 * 2**check
        mask_table = self.flips(COVERING_RADIUS + PART_THRESHOLD)
        masks_sql = ", ".join(
            f"array({', '.join(f'{mask}L' for mask in masks)})" for masks in mask_table
        )
        # The lowest-weight mask comes first and gives the one anchor that covers the fingerprint.
        return F.transform(
            F.expr(f"array({masks_sql})")[syndrome],
            lambda mask, i: F.struct(
                (word.bitwiseXOR(mask) * 64 + self.shift).alias("anchor"),
                (i == 0).alias("covered"),
            ),
        )


def _with_component_roots(
    docs: DataFrame, key: Column, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's key, its ``fingerprint`` and the ``root`` fingerprint of its component."""
    fingerprints_df = docs.select(
        key, simhash_fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = materialise(fingerprints_df, "fingerprints")
    edges_df = find_near_duplicate_edges(
        fingerprints_df.select("fingerprint").distinct(), max_distance, tile_size
    )
    roots_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    with_roots_df = salted_lookup_join(fingerprints_df, roots_df, "fingerprint")
    return with_roots_df.withColumn("root", F.coalesce("root", "fingerprint"))


def _compute_anchors(fingerprint_col: str, max_distance: int) -> Column:
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be from 0 to 31")
    n_parts = max(2, max_distance // (PART_THRESHOLD + 1) + 1)
    boundaries = [64 * part // n_parts for part in range(n_parts + 1)]
    covers = [
        HammingCover(low, high - low) for low, high in zip(boundaries, boundaries[1:])
    ]
    return F.concat(*(cover.anchors(fingerprint_col) for cover in covers))


def _assign_tiles(replicated_df: DataFrame) -> DataFrame:
    """Split each skewed anchor into a tile grid, replicating hosts by row and guests by column."""

    def make_assignment(tile: Column, is_host: Column | bool, is_guest: bool) -> Column:
        return F.struct(
            tile.alias("tile"),
            F.lit(is_host).alias("host"),
            F.lit(is_guest).alias("guest"),
        )

    def slice_indices(count_col: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1)

    grid_row = F.pmod(F.xxhash64("fingerprint"), F.col("host_slices"))
    grid_col = F.pmod(F.xxhash64("fingerprint"), F.col("guest_slices"))
    host_tiles = F.transform(
        F.filter(slice_indices("guest_slices"), lambda _: F.col("covered")),
        lambda col_idx: make_assignment(
            F.xxhash64("anchor", grid_row, col_idx), True, False
        ),
    )
    guest_tiles = F.transform(
        slice_indices("host_slices"),
        lambda row_idx: make_assignment(
            F.xxhash64("anchor", row_idx, grid_col), False, True
        ),
    )
    single_tile = F.array(make_assignment(F.col("anchor"), F.col("covered"), True))
    assignments = F.when(F.isnull("guest_slices"), single_tile).otherwise(
        F.concat(host_tiles, guest_tiles)
    )
    return replicated_df.select("fingerprint", F.inline(assignments))


def _compare_in_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    fingerprints = rows["fingerprint"].to_numpy()
    is_host, is_guest = (
        rows[role].to_numpy(zero_copy_only=False) for role in ("host", "guest")
    )
    hosts = fingerprints[is_host]
    guests = fingerprints[is_guest]
    tile_idx = arrays.owners(np.diff(offsets))[is_host]
    guest_offsets = arrays.sizes_to_offsets(is_guest)[offsets]
    guest_starts = guest_offsets[tile_idx]
    n_guests = np.diff(guest_offsets)[tile_idx]
    src = dst = np.zeros(0, np.int64)
    for chunk in arrays.bounded_slices(n_guests, _PAIR_BATCH_SIZE):
        left = np.repeat(hosts[chunk], n_guests[chunk])
        right = guests[arrays.concat_ranges(guest_starts[chunk], n_guests[chunk])]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left < right)
        src, dst = compute_star_edges(
            np.r_[src, left[is_match]], np.r_[dst, right[is_match]]
        )
    yield pa.record_batch({"node": src, "other": dst})


def _fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, offsets = arrays.split_words(texts)
    data, word_offsets = arrays.to_byte_buffer(
        pc.binary_join_element_wise(words, "", " ")
    )
    n_words = np.diff(offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    first_word = arrays.concat_ranges(offsets[:-1], n_shingles)
    spans = zip(
        word_offsets[first_word].tolist(),
        (word_offsets[first_word + np.repeat(width, n_shingles)] - 1).tolist(),
    )
    raw_bytes = data.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    hashes = np.array(
        [hash_fn(raw_bytes[start:end], HASH_SEED) for start, end in spans], np.uint64
    )
    return pa.array(majority_bits(hashes, n_shingles).view(np.int64))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of the hashes, for consecutive groups of the given sizes."""
    is_nonempty = sizes > 0
    starts = arrays.sizes_to_offsets(sizes)[:-1][is_nonempty]
    result = np.zeros(len(sizes), np.uint64)
    byte_planes = np.ascontiguousarray(
        hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    )
    for bit in range(64):
        bit_counts = np.add.reduceat(
            byte_planes[bit // 8] >> bit % 8 & 1, starts, dtype=np.int32
        )
        result[is_nonempty] |= (2 * bit_counts > sizes[is_nonempty]).astype(
            np.uint64
        ) << bit
    return result
