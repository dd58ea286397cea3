"""Rounding of published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Once abs(value * 100) reaches this limit, adjacent doubles are more than 0.01 apart.
_ROUNDING_LIMIT = 2.0**53


def round_hundredths(value: Column) -> Column:
    """Round a double to two decimal places, half to even, using its exact binary value.

    1/8 is an exact tie and rounds to 0.12, while the double nearest 1/40 is slightly above 0.025
    and rounds to 0.03. Spark's ``round`` and ``bround`` use the shortest decimal representation
    instead, so they cannot distinguish the two cases.

    Multiplying by 100 can produce a false tie through floating-point error. That error is
    recovered using 100 = 128 - 32 + 4, where every step is exact, and its sign is used to
    break such ties.
    """
    scaled = value * 100.0
    rounded = F.rint(scaled)
    error = value * 128.0 - scaled - value * 32.0 + value * 4.0
    return (
        F.when(F.abs(scaled) >= _ROUNDING_LIMIT, value)
        .when(
            F.abs(scaled - rounded) == 0.5,
            F.rint(scaled + F.signum(error) * 0.5) / 100.0,
        )
        .otherwise(rounded / 100.0)
    )
