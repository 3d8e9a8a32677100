"""Numeric, boolean and date expressions shared across operators."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52
_SECONDS_PER_DAY = 86_400


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(100.0 * part, total)


def bin_start(value: Column, width: float) -> Column:
    """Return the lower edge of the fixed-width bin containing ``value``."""
    scaled = value / width
    # floor() returns a bigint and would saturate; doubles that large are already integers.
    return width * F.when(
        F.abs(scaled) < 2.0**_MANTISSA_BITS, F.floor(scaled)
    ).otherwise(scaled)


def hashed_uniform(columns: Sequence[str], seed: int) -> Column:
    """Hash the column values and the seed to a uniform number in the open interval (0, 1).

    Unlike ``rand``, the result is deterministic across repartitioning and task retries.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / 2.0**_MANTISSA_BITS


def null_aware_hash(columns: Sequence[str], seed: int) -> Column:
    """Return a 64-bit hash of the columns that, unlike Spark's built-in, depends on null positions."""
    return F.xxhash64(F.lit(seed), *columns, *map(F.isnull, columns))


def look_up(
    column: str,
    mapping: Mapping[str, Column | str | int],
    default: str | int | None = None,
) -> Column:
    """Look up the column's value in a small ``mapping``, falling back to ``default``."""
    matches = (F.when(F.col(column) == key, value) for key, value in mapping.items())
    return F.coalesce(*matches, F.lit(default))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all the columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def has_multiple_values(column: str | Column) -> Column:
    """Return an aggregate that is true when the column has at least two distinct values.

    Variance is unreliable here: floating-point error can leave it just above 0 for a constant.
    """
    return F.min(column) < F.max(column)


def utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_column) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return F.date_sub(date, F.weekday(date))
