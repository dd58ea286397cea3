"""Handling of records that fail validation.

By default a job runs in strict mode and fails on the first invalid record. Given a quarantine
path, it writes invalid records there, unchanged and with their rejection reason, and processes
the rest. A quarantine is append-only and belongs to a single job.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panewise import schemas
from panewise.session import cached
from panewise.sources import filesystem

# Context columns that preserve an invalid record as it was received.
LINE_CONTEXT_COLUMNS = ("file_name", "raw_line")
MESSAGE_CONTEXT_COLUMNS = tuple(schemas.MESSAGE_SCHEMA.names)

_log = logging.getLogger(__name__)


def filter_valid(checked: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return checked.filter(F.isnull("reason"))


def rejected(checked: DataFrame, evidence: Sequence[str]) -> DataFrame:
    """Return the context columns (``evidence``) and ``reason`` of invalid records."""
    return checked.filter(F.isnotnull("reason")).select(*evidence, "reason")


def build_error_column(evidence: Sequence[str]) -> Column:
    """Build the ``fault`` struct of context columns and ``reason``, null for valid records."""
    return F.when(F.isnotnull("reason"), F.struct(*evidence, "reason")).alias("fault")


def fail_on_invalid(checked: DataFrame, evidence: Sequence[str]) -> DataFrame:
    """Pass records through, raising at execution time with details of the first invalid one."""
    context_cols = [F.col(name).cast("string") for name in evidence]
    error = F.raise_error(
        F.concat_ws(": ", F.lit("bad record"), "reason", *context_cols)
    )
    # Use a generator so that a pushed-down filter cannot drop an invalid row before the check.
    row = F.when(F.isnull("reason"), F.struct(*checked.columns)).otherwise(error)
    return checked.select(F.inline(F.array(row)))


@contextmanager
def screened(
    checked: DataFrame,
    keep: Sequence[str],
    evidence: Sequence[str],
    quarantine: str | None,
    load: int | None = None,
    reused: bool = False,
) -> Iterator[DataFrame]:
    """Write invalid records to ``quarantine`` and yield the ``keep`` columns of valid ones.

    Both outputs share a cache so JSON is parsed once; it holds context only for invalid rows.
    In strict mode (no quarantine), nothing is cached unless ``reused`` is set.
    """
    if quarantine is None:
        valid_df = fail_on_invalid(checked, evidence).select(*keep)
        with cached(valid_df) if reused else nullcontext():
            yield valid_df
        return
    with cached(checked.select(*keep, build_error_column(evidence))) as cached_df:
        write_to_quarantine(
            cached_df.filter(F.isnotnull("fault")).select("fault.*"), quarantine, load
        )
        yield cached_df.filter(F.isnull("fault")).drop("fault")


def write_to_quarantine(
    invalid_df: DataFrame, quarantine: str, load: int | None
) -> None:
    """Write invalid records to this run's or load's partition, unless it is already committed."""
    partition = (
        f"run={datetime.now(UTC):%Y%m%dT%H%M%S%fZ}" if load is None else f"load={load}"
    )
    partition_path = f"{quarantine}/{partition}"
    num_invalid = invalid_df.count()
    if num_invalid and not filesystem.exists(
        invalid_df.sparkSession, f"{partition_path}/_SUCCESS"
    ):
        invalid_df.write.mode("append").parquet(partition_path)
        _log.warning("%d records were set aside in %s", num_invalid, partition_path)
