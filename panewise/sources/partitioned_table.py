"""A plain partitioned Parquet table that supports upserts through partition overwrites."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panewise.session import cached
from panewise.sources import filesystem

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Maximum number of changed keys to broadcast, as 8-byte hashes.
BROADCAST_KEYS = 2_000_000
# Minimum number of unchanged rows copied per task, to avoid accumulating small files.
COPY_ROWS = 500_000


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table partitioned by a low-cardinality column, such as a date."""

    spark: SparkSession
    path: str
    schema: StructType
    partition: str

    def exists(self) -> bool:
        """Return whether any rows have been written."""
        pattern = f"{self.path}/{{{self.partition}=*,_staging}}"
        return filesystem.count_glob_matches(self.spark, pattern) > 0

    def read(self) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist yet."""
        if not self.exists():
            return self.spark.createDataFrame([], self.schema).limit(0)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions present in ``df``, pruning the rest."""
        return self.read().filter(self.shares_partition(df))

    def shares_partition(self, df: DataFrame) -> Column:
        """Return a predicate matching rows in the partitions present in ``df``."""
        partition_col = F.col(self.partition).cast("string")
        return partition_col.isin(
            [row[0] for row in df.select(partition_col).distinct().collect()]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(df.select(self.schema.names)).mode("append").parquet(self.path)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._overwrite(self._balanced(df))

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], merge_fn: MergeFunction
    ) -> None:
        """Rewrite the affected partitions with ``merge_fn(existing_df, changes_df)``.

        If the table does not exist, ``changes_df`` is written as is. ``merge_fn`` must leave rows
        with other keys unchanged, and must be idempotent so that an interrupted upsert can be
        safely retried.
        """
        if not self.exists():
            self.replace_partitions(changes_df)
            return
        with cached(changes_df):
            self._stage_and_swap(lambda: self._merged(changes_df, keys, merge_fn))

    def finish_swap(self) -> None:
        """Commit the staged partitions of an interrupted upsert, if any."""
        if staging_path := filesystem.read_text(self.spark, self._marker):
            self._swap_in(staging_path)

    def _merged(
        self, changes_df: DataFrame, keys: Sequence[str], merge_fn: MergeFunction
    ) -> DataFrame:
        """Merge in changes. If few of many keys change, copy the other rows without a shuffle."""
        existing_df = self.partitions_of(changes_df)
        num_copy_tasks = existing_df.count() // COPY_ROWS
        if not num_copy_tasks or changes_df.count() > BROADCAST_KEYS:
            return self._balanced(merge_fn(existing_df, changes_df))
        key_hashes_df = F.broadcast(
            changes_df.select(F.xxhash64(*keys).alias("changed"))
        )
        hash_matches = F.xxhash64(*keys) == F.col("changed")
        merged_df = merge_fn(
            existing_df.join(key_hashes_df, hash_matches, "left_semi"), changes_df
        )
        unchanged_df = existing_df.join(
            key_hashes_df, hash_matches, "left_anti"
        ).coalesce(num_copy_tasks)
        return self._balanced(merged_df).unionByName(unchanged_df)

    def _stage_and_swap(self, build_merged_df: Callable[[], DataFrame]) -> None:
        """Stage the new rows and swap them in, after completing any interrupted swap.

        Staging is needed because a partition overwrite is not atomic, and the partition may hold
        the only copy of the existing rows.
        """
        self.finish_swap()
        with filesystem.staging_folder(
            self.spark, f"{self.path}/_staging"
        ) as staging_path:
            self._writer(build_merged_df()).parquet(staging_path)
            filesystem.write_text(self.spark, self._marker, staging_path)
            self._swap_in(staging_path)

    @property
    def _marker(self) -> str:
        return f"{self.path}/_staging/unfinished"

    def _swap_in(self, staging_path: str) -> None:
        self._overwrite(self.spark.read.schema(self.schema).parquet(staging_path))
        filesystem.write_text(self.spark, self._marker, "")

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance so each small partition is one file and large ones are split across tasks."""
        return df.select(self.schema.names).hint("rebalance", self.partition)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(self.partition)

    def _overwrite(self, df: DataFrame) -> None:
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
