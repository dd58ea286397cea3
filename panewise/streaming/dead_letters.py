"""Dead-letter handling for invalid messages on a stream."""

from pyspark.sql import DataFrame, SparkSession

from panewise import schemas
from panewise.operators import checks
from panewise.sources.quarantine import MESSAGE_CONTEXT_COLUMNS, rejected
from panewise.sources.topics import Topic
from panewise.streaming.runner import RunConfig, run_stream

DEAD_LETTER_SCHEMA = schemas.build_schema(schemas.MESSAGE_SCHEMA, reason=schemas.STRING)


def route_dead_letters(
    spark: SparkSession, source: Topic, target: Topic, run_config: RunConfig
) -> None:
    """Forward every message that would fail the strict client metrics job, with the reason."""
    checked_df = checks.check_deliveries(source.subscribe(spark), "payload")
    writer = target.forwarder(rejected(checked_df, MESSAGE_CONTEXT_COLUMNS))
    run_stream(spark, "dead_letters", writer, run_config)


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """Read messages and rejection reasons from a dead-letter directory or a stream's quarantine."""
    return (
        spark.read.schema(DEAD_LETTER_SCHEMA)
        .parquet(path)
        .select(DEAD_LETTER_SCHEMA.names)
    )
