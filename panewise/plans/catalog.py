"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from panewise.plans import (
    averages,
    clients,
    files,
    lateness,
    learning,
    quality,
    stream_tables,
    streams,
    subscribers,
)

_BATCH_MODULES = (averages, clients, files, lateness, learning, quality)
_STREAMING_MODULES = (stream_tables, streams, subscribers)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
