"""Numeric expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

_DOUBLE_BITS = 53


def power_of_two_floor(count: Column) -> Column:
    """Return the largest power of two that is at most ``count``, or 0 if ``count`` is 0.

    Uses a bit shift to avoid the floating-point error of a logarithm.
    """
    power = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.length(F.bin(count)) - 1
    )
    return F.when(count > 0, power).otherwise(0)


def unit_hash(*columns: Column | str, seed: int) -> Column:
    """Hash the columns and seed to a deterministic pseudorandom number in [0, 1).

    Unlike ``rand``, the result is unaffected by row order, partitioning or task retries.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _DOUBLE_BITS)
    return bits / float(2**_DOUBLE_BITS)


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return sum_or_zero(
        F.when(condition, F.col(value) if isinstance(value, str) else value)
    )


def share_of_group(count: str, *keys: str) -> Column:
    """Divide ``count`` by its group total. Intended for aggregated rows such as histograms."""
    return F.try_divide(count, F.sum(count).over(Window.partitionBy(*keys)))


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal with elements of the SQL type ``element_type``.

    The values are passed as a single string to avoid one Py4J call per element.
    """
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
