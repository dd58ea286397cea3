"""Merge the result files of multiple batch runs into one table, keeping the latest results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.functions import times
from panewise.operators import checks
from panewise.schemas import BIGINT, DATE, MOVING_AVERAGE_SCHEMA, STRING, build_schema
from panewise.sources.partitioned_table import PartitionedTable
from panewise.sources.quarantine import screened

_RESULT_SCHEMA = build_schema(
    build_schema(feed_name=STRING), MOVING_AVERAGE_SCHEMA, run_id=BIGINT
)
_WINDOW_KEYS = ("feed_name", "date", "window_day")
_RUN_WINDOW_KEYS = ("run_id", *_WINDOW_KEYS)


def get_current_results_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of the latest result and the run count per feed and window."""
    schema = build_schema(_RESULT_SCHEMA, nr_runs=BIGINT, window_day=DATE)
    return PartitionedTable(spark, f"{path}/current", schema, "window_day")


def get_run_results_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of each run's last result per feed and window."""
    schema = build_schema(_RESULT_SCHEMA, line_id=BIGINT, window_day=DATE)
    return PartitionedTable(spark, f"{path}/by_run", schema, "window_day")


def merge_runs(lines_df: DataFrame, path: str, quarantine: str | None = None) -> None:
    """Upsert result lines, each of which has a ``feed_name``, ``run_id`` and ``line_id``.

    A window missing from a later run keeps its previous value. The merge is idempotent and
    order-independent: per-run results are retained and used to recompute the affected partitions.
    """
    run_results_table = get_run_results_table(lines_df.sparkSession, path)
    validated_df = checks.validate_moving_averages(lines_df.filter(~checks.is_blank()))
    validated_df = validated_df.withColumn(
        "window_day", times.utc_day(F.col("window_end"))
    )
    with screened(
        validated_df,
        run_results_table.schema.names,
        lines_df.columns,
        quarantine,
        reused=True,
    ) as results_df:
        run_results_table.upsert(
            _get_latest_results(results_df),
            _RUN_WINDOW_KEYS,
            lambda old, new: _get_latest_results(old.unionByName(new)),
        )
        latest_df = (
            run_results_table.partitions_of(results_df)
            .groupBy(*_WINDOW_KEYS)
            .agg(
                F.max_by("average_delivery_time", "run_id").alias(
                    "average_delivery_time"
                ),
                F.max("run_id").alias("run_id"),
                F.count("*").alias("nr_runs"),
            )
        )
        get_current_results_table(lines_df.sparkSession, path).replace_partitions(
            latest_df
        )


def _get_latest_results(results_df: DataFrame) -> DataFrame:
    return results_df.groupBy(*_RUN_WINDOW_KEYS).agg(
        F.max_by("average_delivery_time", "line_id").alias("average_delivery_time"),
        F.max("line_id").alias("line_id"),
    )
