"""Readers and writers for the service's Parquet tables, using explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from panewise.schemas import (
    BIGINT,
    EVENT_DETAILS_SCHEMA,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)
from panewise.session import repartition_if_few_splits

TABLE_SCHEMAS = {
    # Decoded but uncleaned events, one row per delivery from the event topic.
    "translation_events": build_schema(
        EVENT_DETAILS_SCHEMA, event_time=TIMESTAMP, publish_time=TIMESTAMP
    ),
    # JSON Lines event files and result files, one row per line.
    "event_lines": build_schema(line_id=BIGINT, file_name=STRING, raw_line=STRING),
    "result_lines": build_schema(
        line_id=BIGINT,
        run_id=BIGINT,
        feed_name=STRING,
        file_name=STRING,
        raw_line=STRING,
    ),
    # The event topic and the metrics topic, one row per delivery.
    "event_messages": MESSAGE_SCHEMA,
    "metric_messages": MESSAGE_SCHEMA,
}

# By default, a file stream ignores files more than a week older than the latest one it has seen.
_MAX_FILE_AGE = "36500d"


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path as a glob pattern, which a stream needs to read a single file."""
    return f"{base_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``, stored as a single Parquet file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_raw_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read raw lines or messages, repartitioning if needed to parallelize expensive decoding."""
    return repartition_if_few_splits(read_table(spark, base_dir, name))


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the translation events table from ``base_dir``."""
    return read_table(spark, base_dir, "translation_events")


@dataclass(frozen=True)
class EventFeed:
    """A streaming source over an append-only table of decoded events.

    ``read_limit`` is the maximum number of files per micro-batch.
    """

    path: str
    read_limit: int | None = None

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the events, starting from the earliest file."""
        schema = TABLE_SCHEMAS["translation_events"]
        return stream_parquet(spark, self.path, schema, self.read_limit)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None
) -> DataFrame:
    """Stream the Parquet files at ``path``, oldest first, up to ``max_files`` per trigger."""
    return create_file_stream_reader(spark, max_files).schema(schema).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Return a reader that processes each file once regardless of age, ``max_files`` per trigger."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
