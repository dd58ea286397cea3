"""Directory and marker file helpers for any file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or ())


def list_glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous job output at ``path``.

    Raises ``FileExistsError`` if the path holds anything else, so a typo cannot cause data loss.
    """
    spark = df.sparkSession
    fs, hadoop_path = _resolve_path(spark, path)
    num_unexpected = count_glob_matches(spark, f"{path}/[!_.]*") - count_glob_matches(
        spark, f"{path}/part-*"
    )
    if num_unexpected or fs.isFile(hadoop_path):
        raise FileExistsError(f"{path} holds something other than the output of a job")
    return df.write.mode("overwrite")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path) and not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def write_file_atomically(
    spark: SparkSession, folder: str, name: str, text: str
) -> None:
    """Create a small file atomically, so streams watching ``folder`` never see a partial write."""
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    _rename(spark, temp_path, f"{folder}/{name}")


def move_parts(spark: SparkSession, source: str, target: str) -> list[str]:
    """Move Spark part files from ``source`` to ``target`` and return their new paths."""
    names = list_glob_names(spark, f"{source}/part-*")
    for name in names:
        _rename(spark, f"{source}/{name}", f"{target}/{name}")
    return [f"{target}/{name}" for name in names]


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_path(spark, target)[1]):
        raise OSError(f"cannot move {source} to {target}")


def pin_settings(spark: SparkSession, folder: str, settings: str) -> None:
    """Record the settings for ``folder`` on first use, and raise if a later run's differ."""
    pinned = read_text(spark, f"{folder}/_settings")
    if not pinned:
        write_file_atomically(spark, folder, "_settings", settings)
    elif pinned != settings:
        raise ValueError(
            f"{folder} was started with {pinned}, and cannot go on with {settings}"
        )


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent``, deleting it only if the block succeeds."""
    path = f"{parent}/{uuid.uuid4().hex}"
    yield path
    discard(spark, path)


def discard(spark: SparkSession, path: str) -> None:
    """Recursively delete a path. Only for intermediate data that the caller has just created."""
    fs, hadoop_path = _resolve_path(spark, path)
    fs.delete(hadoop_path, True)
