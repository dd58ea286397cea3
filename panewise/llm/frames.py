"""Spark utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.llm.arrays import find_run_starts, text_slices
from panewise.session import default_settings, materialize

# Bytes of text a task converts to arrays at a time. A longer text gets its own block.
BLOCK_BYTES = 2 * 2**20


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise a DataFrame to shared storage and let Spark clean up its shuffle files."""
    spark_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with default_settings(df.sparkSession, spark_conf):
        return materialize(df, label)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key(docs_df: DataFrame) -> Column:
    """Build a compact key that distinguishes documents even with null or duplicate ids."""
    return F.struct(
        docs_df["doc_id"].alias("doc_id"),
        F.xxhash64(docs_df["text"]).alias("text_hash"),
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded blocks of whole texts."""

    def apply_in_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in text_slices(texts, block_bytes)]
        )

    return F.arrow_udf(apply_in_blocks, return_type)


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks bounded by the byte size of their ``text`` column."""
    for batch in batches:
        yield from (batch[block] for block in text_slices(batch["text"], block_bytes))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group offsets with each batch.

    This is an alternative to ``applyInArrow`` for millions of small groups. Keys must be non-null
    integers, and the caller is responsible for bounding the group size.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = None
        for batch in batches:
            batch = (
                batch
                if pending_group is None
                else pa.concat_batches([pending_group, batch])
            )
            offsets = find_run_starts(*(batch[key].to_numpy() for key in keys))
            if len(offsets) > 1:
                yield from func(batch[: offsets[-1]], offsets)
            pending_group = batch[offsets[-1] :]
        if pending_group is not None:
            yield from func(pending_group, np.array([0, len(pending_group)]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )


def salted_lookup_join(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per ``join_key``.

    Rows are salted with a hash of their columns to spread each key across tasks, and a lookup row
    is replicated only for the salts that occur with its key. This avoids key skew without
    broadcasting either side.
    """
    n_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(*df.columns), F.lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")


def sum_vectors(df: DataFrame, size: int) -> np.ndarray:
    """Sum the ``vector`` column of length ``size`` element-wise, collecting only the result."""
    exploded_df = df.select(F.posexplode("vector").alias("place", "value"))
    sums = exploded_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total


def to_vector_batch(vector: np.ndarray) -> pa.RecordBatch:
    """Wrap a task's partial sum as a one-row ``vector array<double>`` batch for ``sum_vectors``."""
    values = pa.ListArray.from_arrays(
        [0, vector.size], vector.astype(np.float64).ravel()
    )
    return pa.record_batch({"vector": values})
