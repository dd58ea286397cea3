"""Stage stored tables as job inputs in their original form: text files, topics and event feeds.

Rows are passed through unchanged; none are added, modified or dropped.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.session import get_target_parallelism
from panewise.sources.filesystem import count_glob_matches
from panewise.sources.tables import EventFeed, read_table, table_path
from panewise.sources.topics import FolderTopic, PartitionedTopic
from panewise.streaming.runner import RunConfig, StopCondition


def restore_text_files(lines_df: DataFrame, path: str) -> str:
    """Append the stored lines to ``path`` as text, partitioned as ``file=NAME``; return the path."""
    output_df = lines_df.select(F.col("file_name").alias("file"), "raw_line")
    if num_partitions := get_target_parallelism(output_df):
        output_df = output_df.repartition(num_partitions, "file")
    output_df.write.mode("append").partitionBy("file").text(path)
    return path


def open_event_topic(spark: SparkSession, folder: str) -> FolderTopic:
    """Open the stored event topic without copying it."""
    return _open_stored_topic(spark, folder, "event_messages")


def open_metrics_topic(spark: SparkSession, folder: str) -> FolderTopic:
    """Open the stored metrics topic without copying it."""
    return _open_stored_topic(spark, folder, "metric_messages")


def open_event_feed(folder: str) -> EventFeed:
    """Open the stored decoded events as a feed without copying them."""
    return EventFeed(table_path(folder, "translation_events"))


def make_run_config(
    work_dir: str, until: StopCondition = StopCondition.CAUGHT_UP
) -> RunConfig:
    """Create a run config that checkpoints under the job's working directory."""
    return RunConfig(f"{work_dir}/checkpoint", until)


def stage_two_batch_feed(events_df: DataFrame, path: str) -> EventFeed:
    """Stage a feed whose first micro-batch holds the first half of each stored file's rows."""
    indexed_df = events_df.withColumn("place", F.col("_metadata.row_index"))
    midpoint = (indexed_df.agg(F.max("place")).first()[0] or 0) // 2
    indexed_df.filter(F.col("place") <= midpoint).drop("place").write.parquet(path)
    first_batch_file_count = count_glob_matches(
        events_df.sparkSession, f"{path}/part-*"
    )
    indexed_df.filter(F.col("place") > midpoint).drop("place").write.mode(
        "append"
    ).parquet(path)
    return EventFeed(path, read_limit=first_batch_file_count)


def append_in_halves(df: DataFrame, path: str) -> Iterator[bool]:
    """Append rows to a table in two batches, yielding after each whether the load is complete.

    Rows are split at the midpoint of the publish time range, and the earlier batch is written first.
    """
    publish_seconds = F.unix_seconds("publish_time")
    midpoint = sum(_get_publish_time_range(df)) // 2
    for is_complete, batch_filter in (
        (False, publish_seconds <= midpoint),
        (True, publish_seconds > midpoint),
    ):
        df.filter(batch_filter).write.mode("append").parquet(path)
        yield is_complete


def append_by_partition(
    messages_df: DataFrame, topic: PartitionedTopic, steps: Sequence[Sequence[float]]
) -> Iterator[None]:
    """Partition messages by ID and append them in publish order, yielding after each step.

    Each step lists, per partition, the cumulative fraction of the publish time range appended.
    """
    min_time, max_time = _get_publish_time_range(messages_df)
    partition_col = F.pmod("message_id", F.lit(len(steps[0]))).cast("int")
    partitioned_df = messages_df.withColumn("partition", partition_col)
    partition_ids = [
        row.partition for row in partitioned_df.select("partition").distinct().collect()
    ]
    topic.create(messages_df.sparkSession, partition_ids)
    time_fraction = (F.unix_seconds("publish_time") - min_time) / (
        max_time - min_time + 1
    )
    for prev_step, step in zip([[0.0] * len(steps[0]), *steps], steps):
        lower, upper = (
            F.lit(list(fractions))[F.col("partition")]
            for fractions in (prev_step, step)
        )
        topic.append(
            partitioned_df.filter((time_fraction >= lower) & (time_fraction < upper))
        )
        yield


def _get_publish_time_range(df: DataFrame) -> tuple[int, int]:
    publish_seconds = F.unix_seconds("publish_time")
    min_time, max_time = df.agg(F.min(publish_seconds), F.max(publish_seconds)).first()
    return min_time or 0, max_time or 0


def _open_stored_topic(
    spark: SparkSession, folder: str, table_name: str
) -> FolderTopic:
    num_tasks = get_target_parallelism(read_table(spark, folder, table_name))
    return FolderTopic(table_path(folder, table_name), tasks=num_tasks)
