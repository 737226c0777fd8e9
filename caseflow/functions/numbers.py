"""Numeric expressions that safely handle nulls, NaN, infinities and empty groups."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_number(value: Column) -> Column:
    """Check that the value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def all_finite(values: Column) -> Column:
    """Check that an array has no null, NaN or infinite elements; false for a null array.

    ``array_contains`` returns null when there is no match and the array contains a null. Unlike a
    higher-order function, it supports whole-stage code generation.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(values, value) for value in (math.nan, math.inf, -math.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def rounded_mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded to one decimal place, with ties away from zero; null if the count is 0."""
    return F.round(F.try_divide(total, count), 1)


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform integer division, which stays exact where a double would lose precision."""
    return F.call_function("div", value, F.lit(divisor))
