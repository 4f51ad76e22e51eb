"""Price checks and arithmetic that handle null, NaN, infinite and near-zero values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices at or below this threshold are treated as zero.
ZERO_PRICE = 0.00001


def is_finite(name: str) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to the
    Parquet scan.
    """
    return (F.col(name) > -math.inf) & (F.col(name) < math.inf)


def is_valid_price(name: str) -> Column:
    """Check that the price is finite and above ``ZERO_PRICE``, as required to compute returns."""
    return (F.col(name) > ZERO_PRICE) & (F.col(name) < math.inf)


def finite_or_null(name: str) -> Column:
    """Return the column value if it is finite, otherwise null."""
    return F.when(is_finite(name), F.col(name))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
