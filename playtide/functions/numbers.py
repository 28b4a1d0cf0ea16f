"""Strict number parsing and exact rounding."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from playtide.functions import ColumnOrName, as_column

_INTEGER_PATTERN = r"^-?\d++\z"
_DECIMAL_PATTERN = r"^-?\d++(?:\.\d++)?\z"


def plain_number(text: ColumnOrName, data_type: str) -> Column:
    """Parse a numeric string as `data_type`, returning null on malformed input or overflow.

    Accepts ASCII digits with an optional leading minus and, for non-integer types, an optional fractional part.
    """
    text = as_column(text)
    is_float = data_type in ("float", "double")
    pattern = (
        _DECIMAL_PATTERN
        if is_float or data_type.startswith("decimal")
        else _INTEGER_PATTERN
    )
    value = text.try_cast(data_type)
    is_valid = (
        text.rlike(pattern) & (F.abs(value) < float("inf"))
        if is_float
        else text.rlike(pattern)
    )
    return F.when(is_valid, value)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the exact quotient truncated towards zero, or null if the divisor is zero."""
    return F.call_function(
        "div", as_column(dividend), F.nullif(F.lit(divisor), F.lit(0))
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, places: int
) -> Column:
    """Return the exact quotient of integers or decimals, rounded half away from zero.

    Spark's decimal division already rounds, and double rounding can be off by one in the last decimal place.
    Truncating to one extra digit instead does not affect the final rounding.
    """
    scale = Decimal(10) ** (places + 1)
    return F.round(
        integer_divide(as_column(numerator) * scale, as_column(denominator))
        * (1 / scale),
        places,
    )


def rounded_mean(column: ColumnOrName, places: int) -> Column:
    """Aggregate the non-null values to their exact mean, rounded half away from zero."""
    return rounded_ratio(F.sum(column), F.count(column), places)


def decimal_to_double(column: ColumnOrName) -> Column:
    """Cast a decimal to double for document stores, preserving nulls and zeros."""
    return as_column(column).cast("double")


def sum_where(condition: Column, value: ColumnOrName) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, as_column(value))), F.lit(0))
