"""Global ranking and latest-record selection without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panewise.operators.joins import lookup_join
from panewise.session import materialize


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordered by ``order_cols``."""
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_cols
    ]
    latest_record = F.max(F.struct(*order_cols, *other_cols)).alias("winner")
    return (
        df.groupBy(*keys)
        .agg(latest_record)
        .select(*keys, "winner.*")
        .select(df.columns)
    )


def with_sort_position(df: DataFrame, key: str) -> DataFrame:
    """Add ``sort_position``, the global rank: 1 plus the count of rows with a smaller key.

    Nulls sort last. Only the distinct keys and their counts are sorted. Each range partition is
    ranked by its own task, then offset by the row count of the preceding partitions. ``df`` is
    scanned more than once.
    """
    sort_order = F.asc_nulls_last(key)
    key_counts = df.groupBy(key).count().repartitionByRange(sort_order)
    partition_spec = Window.partitionBy("part").orderBy(sort_order)
    preceding_rows = partition_spec.rowsBetween(Window.unboundedPreceding, -1)
    ranked = key_counts.withColumn("part", F.spark_partition_id()).withColumns(
        {
            "earlier": F.coalesce(F.sum("count").over(preceding_rows), F.lit(0)),
            "is_last": F.lead("count").over(partition_spec).isNull(),
        }
    )
    # Store each partition's total only on its last key, so reading the totals skips most pages.
    total = F.when(F.col("is_last"), F.col("earlier") + F.col("count")).alias("total")
    # Range boundaries are sampled, so materialize the result to keep both reads consistent.
    materialized = materialize(
        ranked.select(key, "part", "earlier", total), "positions"
    )
    totals = dict(
        materialized.filter(F.isnotnull("total")).select("part", "total").collect()
    )
    partition_sizes = (
        totals.get(part_id, 0) for part_id in range(max(totals, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(partition_sizes, initial=1)
    )
    position = F.expr(f"array({offsets_sql})[part]") + F.col("earlier")
    return lookup_join(
        df, materialized.select(key, position.alias("sort_position")), key
    )
