"""Aggregates whose partial results can be merged across panes, windows or loads."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True, eq=False)
class Measure:
    """A mergeable aggregate: ``of_rows`` aggregates raw rows and ``merge`` combines the results."""

    name: str
    of_rows: Column
    merge: Callable[[Column], Column]

    def started(self) -> Column:
        """Return the partial aggregate expression over raw rows."""
        return self.of_rows.alias(self.name)

    def merged(self) -> Column:
        """Return the expression that merges partial aggregates of this measure."""
        return self.merge(F.col(self.name)).alias(self.name)


def count(name: str = "nr_events", condition: Column | None = None) -> Measure:
    """Return a measure that counts rows, optionally only those matching ``condition``."""
    return Measure(
        name, F.count("*") if condition is None else F.count_if(condition), F.sum
    )


def total(name: str, value: Column | str) -> Measure:
    """Return a measure for the sum of ``value``."""
    return Measure(name, F.sum(value), F.sum)


def min_measure(name: str, value: Column | str) -> Measure:
    """Return a measure for the minimum of ``value``."""
    return Measure(name, F.min(value), F.min)


def max_measure(name: str, value: Column | str) -> Measure:
    """Return a measure for the maximum of ``value``."""
    return Measure(name, F.max(value), F.max)
