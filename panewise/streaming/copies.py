"""Stateless deduplication of streaming rows within a micro-batch."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_within_arrow_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key in each Arrow batch, without state or a shuffle.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so a burst of
    redeliveries would skew a single task. Running this first leaves that task one row in thousands.
    """
    key_columns = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema)


def keep_first_per_batch(
    df: DataFrame, keys: Sequence[str], order_by: str, within: str
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` value for each key in a micro-batch.

    ``within`` names a column that is functionally dependent on the key. Rows are grouped by that
    column and a hash bucket of the key, so a task holds only one such group in memory at a time.
    """
    key_columns = list(keys)

    def keep_first_per_key(group: pa.Table) -> pa.Table:
        sorted_group = group.sort_by(order_by).append_column(
            "place", [np.arange(len(group))]
        )
        first_indices = sorted_group.group_by(key_columns, use_threads=False).aggregate(
            [("place", "min")]
        )
        return sorted_group.take(first_indices["place_min"]).drop_columns(
            ["place", "share"]
        )

    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = df.withColumn(
        "share", F.pmod(F.xxhash64(*key_columns), F.lit(num_buckets))
    )
    return bucketed_df.groupBy(within, "share").applyInArrow(
        keep_first_per_key, df.schema
    )
