"""Topics: streams of messages, each with a ``message_id``, ``publish_time`` and ``payload``.

Decoding is far more expensive than reading, so ``tasks`` lets a subscriber repartition each
micro-batch across more tasks than the topic has files or partitions.
"""

import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from panewise import schemas
from panewise.functions.json_text import encode_object, parse_trusted_json
from panewise.sources import filesystem
from panewise.sources.tables import stream_parquet


def _encode_payload(df: DataFrame) -> Column:
    return encode_object(*df.columns).cast("binary")


def _build_header(name: str) -> Column:
    value = F.col(name).cast("string").cast("binary")
    return F.struct(F.lit(name).alias("key"), value.alias("value"))


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files.

    ``read_limit`` is the maximum number of files per micro-batch. Write to a directory from either
    one stream or batch producers, never both, as Spark tracks a stream's files in a metadata log.
    """

    path: str
    read_limit: int | None = None
    tasks: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(self.path)

    def records(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read and decode all payloads, assuming they were published by this project's jobs."""
        return (
            self.read(spark)
            .select(parse_trusted_json(F.col("payload"), schema).alias("r"))
            .select("r.*")
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, starting from the earliest."""
        messages_df = stream_parquet(
            spark, self.path, schemas.MESSAGE_SCHEMA, self.read_limit
        )
        return messages_df.repartition(self.tasks) if self.tasks else messages_df

    def send(self, df: DataFrame) -> None:
        """Publish each row as a UTF-8 JSON object, raising on failure."""
        message_id = F.monotonically_increasing_id().bitwiseXOR(secrets.randbits(63))
        self._messages(df, message_id).write.mode("append").parquet(self.path)

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each row exactly once as a UTF-8 JSON object."""
        return self.forwarder(self._messages(df, F.xxhash64(F.uuid())))

    def forwarder(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that forwards payloads and any other columns unchanged."""
        return messages_df.writeStream.format("parquet").option("path", self.path)

    @staticmethod
    def _messages(df: DataFrame, message_id: Column) -> DataFrame:
        return df.select(
            message_id.alias("message_id"),
            F.current_timestamp().alias("publish_time"),
            _encode_payload(df).alias("payload"),
        )


@dataclass(frozen=True)
class PartitionedTopic:
    """A source topic backed by ``partition=N`` directories, each appended to in publish order."""

    path: str
    read_limit: int | None = None
    tasks: int | None = None

    def create(self, spark: SparkSession, partition_ids: Iterable[int]) -> None:
        """Create partitions up front, so that subscribers wait for their first messages."""
        for partition_id in partition_ids:
            filesystem.make_dirs(spark, f"{self.path}/partition={partition_id}")

    def partitions(self, spark: SparkSession) -> list[int]:
        """Return all partition IDs."""
        names = filesystem.list_glob_names(spark, f"{self.path}/partition=*")
        return [int(name.removeprefix("partition=")) for name in names]

    def append(self, messages_df: DataFrame) -> None:
        """Append messages by their ``partition`` column. They must not predate those already in it."""
        messages_df.write.mode("append").partitionBy("partition").parquet(self.path)

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read all partitions as a single stream."""
        return FolderTopic(
            f"{self.path}/partition=*", self.read_limit, self.tasks
        ).subscribe(spark)

    @staticmethod
    def partition() -> Column:
        """Extract a consumed message's partition ID from its file path."""
        return F.regexp_extract("_metadata.file_path", r"partition=(\d+)/[^/]*$", 1)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery.

    ``read_limit`` is the maximum number of messages per micro-batch.
    """

    servers: str
    name: str
    read_limit: int | None = None
    tasks: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""
        return self.as_messages(spark.read.load(format="kafka", **self._read_options()))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the messages, starting from the earliest retained offset."""
        options = self._read_options()
        if self.read_limit is not None:
            options["maxOffsetsPerTrigger"] = str(self.read_limit)
        if self.tasks is not None:
            options["minPartitions"] = str(self.tasks)
        return self.as_messages(spark.readStream.load(format="kafka", **options))

    def send(self, df: DataFrame) -> None:
        """Publish each row as a UTF-8 JSON object, raising on failure."""
        records_df = df.select(_encode_payload(df).alias("value"))
        records_df.write.save(format="kafka", mode="append", **self._write_options())

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes each row as a UTF-8 JSON object."""
        return self.forwarder(df.select(_encode_payload(df).alias("payload")))

    def forwarder(self, messages_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that forwards messages with their payloads unchanged."""
        records_df = self.as_records(messages_df)
        return records_df.writeStream.format("kafka").options(**self._write_options())

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. The ID packs the partition above a 48-bit offset."""
        message_id = F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col(
            "offset"
        )
        return records_df.select(
            message_id.alias("message_id"),
            F.col("timestamp").alias("publish_time"),
            F.coalesce("value", F.lit(b"")).alias("payload"),
        )

    @staticmethod
    def partition() -> Column:
        """Extract a consumed message's partition ID from its message ID."""
        return F.shiftright("message_id", 48)

    @staticmethod
    def as_records(messages_df: DataFrame) -> DataFrame:
        """Convert messages to Kafka records, encoding non-payload columns as headers."""
        headers = [
            _build_header(name) for name in messages_df.columns if name != "payload"
        ]
        optional_cols = [F.array(*headers).alias("headers")] if headers else []
        return messages_df.select(F.col("payload").alias("value"), *optional_cols)

    def _read_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }

    def _write_options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, "topic": self.name}


Topic = FolderTopic | PartitionedTopic | KafkaTopic


def topic_at(
    address: str, read_limit: int | None = None, tasks: int | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for a ``kafka://servers/name`` address, else a ``FolderTopic``."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), read_limit, tasks)
    return FolderTopic(address, read_limit, tasks)
