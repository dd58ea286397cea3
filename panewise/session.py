"""Spark session helpers and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the directory shared by all executors."""
    return f"{_get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if not is_local_mode(spark):
        raise ValueError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="panewise-"))
    return sc.getCheckpointDir()


def materialize(frame: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back, so it survives executor loss."""
    spark = frame.sparkSession
    path = new_shared_path(spark, prefix)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_target_parallelism(scan_df: DataFrame) -> int | None:
    """Return the core count if a file scan would leave at least half the cores idle, else None."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return num_cores if 2 * scan_df.rdd.getNumPartitions() <= num_cores else None


def repartition_if_few_splits(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small or unsplittable files; otherwise avoid the shuffle."""
    num_partitions = get_target_parallelism(scan_df)
    return scan_df.repartition(num_partitions) if num_partitions else scan_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions within the block, preserving its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within the block, without overriding any that the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
