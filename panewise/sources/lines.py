"""Readers and writers for JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panewise.operators.checks import is_blank
from panewise.session import default_settings, is_local_mode, repartition_if_few_splits
from panewise.sources.filesystem import create_overwrite_writer
from panewise.sources.tables import create_file_stream_reader


def read_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read non-blank lines from a file, directory or glob pattern. Files may be compressed.

    ``file_name`` and ``split_start`` (the byte offset of the input split) locate each line.
    """
    return repartition_if_few_splits(
        _select_lines_with_metadata(_read_text(spark, pattern)).filter(~is_blank())
    )


def read_all_lines(spark: SparkSession, pattern: str) -> DataFrame:
    """Read all lines, including blank ones, with a ``line_id`` that orders them within a file."""
    line_id = F.struct("split_start", F.monotonically_increasing_id().alias("number"))
    lines_df = _select_lines_with_metadata(_read_text(spark, pattern))
    return lines_df.select(line_id.alias("line_id"), "file_name", "raw_line")


def stream_lines(
    spark: SparkSession, pattern: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines like :func:`read_lines`, reading each file once, ``max_files`` per trigger."""
    text_df = create_file_stream_reader(spark, max_files).text(pattern, lineSep="\n")
    return _select_lines_with_metadata(text_df).filter(~is_blank())


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per row, overwriting previous output, and read the result back."""
    create_overwrite_writer(df, path).json(path, ignoreNullFields=False)
    return df.sparkSession.read.json(path, df.schema, mode="FAILFAST")


def _read_text(spark: SparkSession, pattern: str) -> DataFrame:
    """Read text files, raising the parallel listing threshold in local mode.

    On one machine, listing a few hundred directories is faster than launching a task for each.
    """
    listing_conf = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1000"}
    with default_settings(spark, listing_conf if is_local_mode(spark) else {}):
        return spark.read.text(pattern, lineSep="\n")


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        line_without_cr.alias("raw_line"),
    )
