"""A lookup join that handles skewed join keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.session import materialize

# Maximum size of a broadcast table, measured as serialized JSON.
MAX_BROADCAST_BYTES = 64 * 2**20
# Maximum number of hot keys to broadcast when the full table is too large.
MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
    hot_keys: int = MAX_HOT_KEYS,
    hot_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must have at most one row per join key.

    The join is null-safe. ``lookup_df`` is scanned first to estimate its size, so it should be
    materialized. If it is too large to broadcast, the entries for the most frequent keys are
    broadcast and only the remaining rows are shuffled, so no shuffled key accounts for more than
    ``1 / hot_keys`` of the rows. If the hot entries exceed ``hot_bytes`` in total, the largest fall
    back to the shuffle join.
    """
    entries = lookup_df.withColumnRenamed(join_key, "entry_key")
    join_condition = F.col(join_key).eqNullSafe(F.col("entry_key"))
    if (
        lookup_df.agg(F.sum(_estimate_row_bytes(lookup_df))).first()[0] or 0
    ) <= broadcast_bytes:
        return df.join(F.broadcast(entries), join_condition, "left").drop("entry_key")

    top_keys = (
        df.groupBy(join_key)
        .count()
        .orderBy(F.desc("count"))
        .limit(hot_keys)
        .select(join_key)
    )
    hot_entries = (
        top_keys.join(entries, join_condition, "left")
        .withColumn("entry_key", F.col(join_key))
        .drop(join_key)
    )
    hot_entries = F.broadcast(
        select_smallest_rows(materialize(hot_entries, "hot-keys"), hot_bytes)
    )
    shuffle_joined = df.join(hot_entries, join_condition, "left_anti").join(
        entries.hint("merge"), join_condition, "left"
    )
    return (
        df.join(hot_entries, join_condition)
        .unionByName(shuffle_joined)
        .drop("entry_key")
    )


def select_smallest_rows(df: DataFrame, max_total_bytes: int) -> DataFrame:
    """Return the smallest rows that together fit within ``max_total_bytes``.

    Rows of equal size are kept or dropped together. Intended for DataFrames with few rows.
    """
    sizes = df.select(_estimate_row_bytes(df).alias("size"))
    running_totals = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy("size"))
    )
    max_row_bytes = (
        running_totals.filter(F.col("total") <= max_total_bytes)
        .agg(F.max("size"))
        .first()[0]
    )
    return df.filter(_estimate_row_bytes(df) <= (max_row_bytes or 0))


def _estimate_row_bytes(df: DataFrame) -> Column:
    return F.octet_length(F.to_json(F.struct(*df.columns)))
