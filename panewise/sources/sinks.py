"""Append-only streaming sinks. Topics can also be used as sinks."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


class Sink(Protocol):
    """A destination for a streaming DataFrame."""

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer for ``df`` without starting it."""


@dataclass(frozen=True)
class TableSink:
    """A Parquet table sink with exactly-once semantics."""

    path: str

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to the table."""
        return df.writeStream.format("parquet").option("path", self.path)

    def records(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the rows of all committed micro-batches."""
        return spark.read.schema(schema).parquet(self.path)
