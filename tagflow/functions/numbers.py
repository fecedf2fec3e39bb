"""Numeric helpers for readings: strict parsing, missing values and scaling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, pmod, when

# Decimal or scientific notation in ASCII digits, with optional surrounding spaces.
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def is_finite(value: Column) -> Column:
    """Return false for NaN and +/-inf. Spark orders NaN above infinity, so two bounds suffice."""
    return (value > float("-inf")) & (value < float("inf"))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def try_float(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid.

    Stricter than a cast, which also accepts ``NaN``, ``inf``, ``1d`` and hexadecimal floats.
    """
    return when(text.rlike(_NUMBER_PATTERN), finite(text.try_cast("double")))


def floor_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide integers exactly, rounding down even for a negative dividend."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def ceil_div(dividend: Column, divisor: int | Column) -> Column:
    """Divide integers exactly, rounding up."""
    return floor_div(dividend + (divisor - 1), divisor)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Scale ``value`` so that ``low`` maps to 0 and ``high`` to 1; null if they are equal."""
    span = high - low
    overflow_safe = (value / 2 - low / 2) / (high / 2 - low / 2)
    return when(span == float("inf"), overflow_safe).when(
        span > 0, (value - low) / span
    )
