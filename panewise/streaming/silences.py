"""Detects inactive clients, which the metrics do not show because empty windows produce no rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panewise.functions import times
from panewise.schemas import BIGINT, DATE, STRING, TIMESTAMP, build_schema
from panewise.sources.filesystem import pin_settings
from panewise.sources.partitioned_table import PartitionedTable
from panewise.sources.revised_table import MergeOnReadTable
from panewise.streaming.runner import RunConfig, run_foreach_batch

_SLOT_SCHEMA = build_schema(client_name=STRING, slot=BIGINT, slot_day=DATE)
_ACTIVITY_SCHEMA = build_schema(
    _SLOT_SCHEMA, first_heard=TIMESTAMP, last_heard=TIMESTAMP
)


@dataclass(frozen=True)
class InactivityLog:
    """Tracks inactivity gaps in each client's publish times.

    Publish times are bucketed into slots of ``threshold`` seconds, so no reportable gap fits inside
    one slot. The table stores each client's first and last publish time per slot. A micro-batch
    updates only the slots it has rows for, yet an out-of-order row can still split an existing gap.
    """

    spark: SparkSession
    path: str
    threshold: int = times.HOUR

    def follow(self, events: DataFrame, run_config: RunConfig) -> None:
        """Update the log from a stream, treating every row as client activity."""
        activity_df = events.select("client_name", "publish_time")
        run_foreach_batch(
            activity_df, lambda batch_df, _: self.add(batch_df), run_config
        )

    def read(self) -> DataFrame:
        """Return the gaps longer than the threshold. Ongoing gaps have a null ``resumed_at``."""
        slots = self._table().read()
        latest_micros = slots.agg(F.unix_micros(F.max("last_heard"))).first()[0]
        resumed_at = F.lead("first_heard").over(
            Window.partitionBy("client_name").orderBy("slot")
        )
        gap_end_micros = F.coalesce(F.unix_micros("resumed_at"), F.lit(latest_micros))
        gap_micros = gap_end_micros - F.unix_micros("last_heard")
        gaps = slots.withColumn("resumed_at", resumed_at).withColumn(
            "micros", gap_micros
        )
        return gaps.filter(F.col("micros") > self.threshold * 1_000_000).selectExpr(
            "client_name",
            "last_heard AS silent_from",
            "resumed_at",
            "micros DIV 1000000 AS silent_seconds",
        )

    def add(self, events: DataFrame) -> None:
        """Merge the publish times of ``events`` into the log. This operation is idempotent."""
        pin_settings(self.spark, self.path, f"slots of {self.threshold} s")
        publish_time = F.col("publish_time")
        slot = times.units_since_epoch(publish_time, self.threshold)
        slot_day = times.utc_day(F.timestamp_seconds(slot * self.threshold))
        activity_columns = {
            "slot": slot,
            "slot_day": slot_day,
            "first_heard": publish_time,
            "last_heard": publish_time,
        }
        self._table().add(
            _aggregate_per_slot(
                events.filter(publish_time.isNotNull()).withColumns(activity_columns)
            )
        )

    def _table(self) -> MergeOnReadTable:
        base_table = PartitionedTable(
            self.spark, self.path, _ACTIVITY_SCHEMA, "slot_day"
        )
        return MergeOnReadTable(
            base_table,
            _SLOT_SCHEMA.names,
            lambda existing, updates: _aggregate_per_slot(
                existing.unionByName(updates)
            ),
        )


def _aggregate_per_slot(activity_df: DataFrame) -> DataFrame:
    return activity_df.groupBy(_SLOT_SCHEMA.names).agg(
        F.min("first_heard").alias("first_heard"),
        F.max("last_heard").alias("last_heard"),
    )
