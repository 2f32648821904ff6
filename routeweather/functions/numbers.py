"""Numeric expressions that give NULL instead of failing under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A measurement that is wholly a decimal number, like "0.35".  Markers such
# as "T" (trace), "M" (missing), "S" (subsequent) or flagged values like
# "1.20A" do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Precipitation is summed in this exact type, so that the order of addition
# cannot change a daily total.
MEASURE_DECIMAL = "DECIMAL(28,8)"


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL when either is NULL or the divisor is 0."""
    return F.try_divide(numerator, denominator)


def parse_measure(raw: Column) -> Column:
    """A measurement string as a double when it is a plain decimal, else NULL."""
    return F.when(raw.rlike(DECIMAL_PATTERN), raw.try_cast("double"))


def array_element(arr: Column, index: int) -> Column:
    """Element `index` (from 0) of an array; NULL when out of range."""
    return F.get(arr, index)
