"""A merge-on-read table for frequent small updates, with write cost proportional to the changes.

Changes are appended to a change log and merged at read time. The affected partitions are only
compacted once the log reaches a significant fraction of their size, which bounds write
amplification regardless of table size.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from panewise.sources import filesystem
from panewise.sources.partitioned_table import MergeFunction, PartitionedTable

# Compact when pending changes reach this fraction of their partitions' rows, or this many files.
FOLD_SHARE, FOLD_FILES = 0.25, 1000


@dataclass(frozen=True)
class MergeOnReadTable:
    """A ``base`` table with pending changes applied by ``merge(existing_df, changes_df)``.

    ``merge`` must return one row per key and be idempotent, ignoring replayed changes.
    """

    base: PartitionedTable
    keys: Sequence[str]
    merge: MergeFunction

    def read(self) -> DataFrame:
        """Read the current rows, merging only the partitions that have pending changes."""
        if not self._pending().exists():
            return self.base.read()
        changes_df = self._pending().read()
        base_df = self.base.read()
        in_changed_partition = self.base.shares_partition(changes_df)
        merged_df = self.merge(base_df.filter(in_changed_partition), changes_df)
        return base_df.filter(~in_changed_partition).unionByName(
            merged_df.select(base_df.columns)
        )

    def add(self, changes_df: DataFrame) -> None:
        """Add changes, compacting if needed. If interrupted, it must be retried with the same data."""
        if not self.base.exists():
            self.base.replace_partitions(changes_df)
            return
        self._pending().append(changes_df.hint("rebalance", self.base.partition))
        pending_df = self._pending().read()
        num_base_rows = self.base.partitions_of(pending_df).count()
        if (
            pending_df.count() >= FOLD_SHARE * num_base_rows
            or len(pending_df.inputFiles()) >= FOLD_FILES
        ):
            self.fold()
        else:
            self.base.finish_swap()

    def fold(self) -> None:
        """Compact pending changes into the base table, making them visible to any Parquet reader."""
        if self._pending().exists():
            self.base.upsert(self._pending().read(), self.keys, self.merge)
            filesystem.write_file_atomically(
                self.base.spark, self._pending().path, "_folded", ""
            )

    def _pending(self) -> PartitionedTable:
        """Return the current change log.

        Each compaction starts a new directory. Rows in earlier ones can safely be expired.
        """
        changes_dir = f"{self.base.path}/_changes"
        num_compactions = filesystem.count_glob_matches(
            self.base.spark, f"{changes_dir}/*/_folded"
        )
        return replace(self.base, path=f"{changes_dir}/{num_compactions}")
