"""Tables of window aggregates that can be updated incrementally at any time.

Each row stores mergeable partial aggregates alongside the published metrics, so the table acts as
its own state store. Events can arrive arbitrarily late without any state being held in memory.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panewise import schemas
from panewise.operators import measures, metrics, sketches
from panewise.operators.measures import Measure
from panewise.operators.windows import DEFAULT_GRID, WindowGrid, aggregate_windows
from panewise.schemas import BIGINT, BINARY, DATE, DOUBLE, EXACT_DECIMAL, STRING
from panewise.sources.filesystem import pin_settings
from panewise.sources.partitioned_table import PartitionedTable
from panewise.sources.revised_table import MergeOnReadTable


@dataclass(frozen=True, eq=False)
class WindowAggregateTable:
    """Aggregates per key and window of events matching the ``counted`` filter, partitioned by day."""

    spark: SparkSession
    path: str
    grid: WindowGrid
    counted: Column
    keys: Sequence[str]
    measures: Sequence[Measure]
    figures: dict[str, Column]
    published: StructType
    internal: StructType

    def read(self) -> DataFrame:
        """Read the table's published columns."""
        return self._storage().read().select(self.published.names)

    def claim(self, loader: str) -> None:
        """Pin the window grid and the loader that assigns load IDs, raising on a mismatch."""
        pin_settings(self.spark, self.path, f"{self.grid} loaded by {loader}")

    def add(self, events_df: DataFrame, load_id: int) -> None:
        """Aggregate events and upsert the affected windows.

        Load IDs must increase. Each row records the last one applied, so retries are idempotent.
        """
        windows_df = aggregate_windows(
            events_df.filter(self.counted), self.grid, self.keys, self.measures
        )
        dated_df = windows_df.select("*", self.grid.date(), self.grid.day())
        derived_cols = {**self.figures, "last_load": F.lit(load_id).cast(BIGINT)}
        self._storage().add(dated_df.withColumns(derived_cols))

    def _merge(self, existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        merge_keys = [*self.keys, "date", "window_day"]
        combined_df = existing_df.withColumn(
            "stored_load", F.col("last_load")
        ).unionByName(
            changes_df.dropDuplicates([*merge_keys, "last_load"]),
            allowMissingColumns=True,
        )
        with_load_df = combined_df.withColumn(
            "has_load", F.max("stored_load").over(Window.partitionBy(*merge_keys))
        )
        deduped_df = with_load_df.filter(
            "stored_load IS NOT NULL OR has_load IS NULL OR last_load > has_load"
        )
        agg_exprs = [measure.merged() for measure in self.measures]
        merged_df = deduped_df.groupBy(*merge_keys).agg(
            *agg_exprs, F.max("last_load").alias("last_load")
        )
        return merged_df.withColumns(self.figures)

    def _storage(self) -> MergeOnReadTable:
        schema = schemas.build_schema(
            self.published, self.internal, last_load=BIGINT, window_day=DATE
        )
        base_table = PartitionedTable(self.spark, self.path, schema, "window_day")
        return MergeOnReadTable(base_table, [*self.keys, "date"], self._merge)


def moving_average_table(
    spark: SparkSession, path: str, grid: WindowGrid = DEFAULT_GRID
) -> WindowAggregateTable:
    """Return the table of event count, total duration and mean duration per window.

    The total is null if it overflows 64 bits.
    """
    exact_total = measures.total(
        "exact_duration", F.col("duration").cast(EXACT_DECIMAL)
    )
    return WindowAggregateTable(
        spark,
        path,
        grid,
        counted=F.isnotnull("duration"),
        keys=(),
        measures=[measures.count(), exact_total],
        figures={
            "total_duration": F.col("exact_duration").try_cast(BIGINT),
            "average_delivery_time": metrics.mean_duration("exact_duration"),
        },
        published=schemas.build_schema(
            date=STRING,
            nr_events=BIGINT,
            total_duration=BIGINT,
            average_delivery_time=DOUBLE,
        ),
        internal=schemas.build_schema(exact_duration=EXACT_DECIMAL),
    )


def client_metrics_table(
    spark: SparkSession, path: str, grid: WindowGrid = DEFAULT_GRID
) -> WindowAggregateTable:
    """Return the table of delivery metrics per client and window."""
    return WindowAggregateTable(
        spark,
        path,
        grid,
        counted=metrics.is_measurable_delivery(),
        keys=metrics.CLIENT_KEYS,
        measures=metrics.delivery_measures(),
        figures=metrics.rounded_metric_columns(),
        published=schemas.CLIENT_METRICS_SCHEMA,
        internal=schemas.build_schema(total_duration=DOUBLE, least_speed=DOUBLE),
    )


def client_speed_table(
    spark: SparkSession, path: str, grid: WindowGrid
) -> WindowAggregateTable:
    """Return the table of p5 and median speed per client and window, within 1% rank error."""
    speed_sketch = sketches.double_quantile_sketch("speeds", metrics.words_per_second())
    return WindowAggregateTable(
        spark,
        path,
        grid,
        counted=metrics.is_measurable_delivery(),
        keys=metrics.CLIENT_KEYS,
        measures=[measures.count(), speed_sketch],
        figures={
            "speed_p05": F.kll_sketch_get_quantile_double("speeds", F.lit(0.05)),
            "speed_p50": F.kll_sketch_get_quantile_double("speeds", F.lit(0.5)),
        },
        published=schemas.build_schema(
            client_name=STRING,
            date=STRING,
            nr_events=BIGINT,
            speed_p05=DOUBLE,
            speed_p50=DOUBLE,
        ),
        internal=schemas.build_schema(speeds=BINARY),
    )
