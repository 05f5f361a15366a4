"""Exact decimal amounts and safe casts that return null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    greatest,
    least,
    length,
    lit,
    regexp_extract,
    when,
)

from starmart.functions.columns import ColumnOrName, to_column

HOURS = "decimal(10,2)"
MONEY = "decimal(12,2)"
HOURS_TOTAL = "decimal(20,2)"
RAW_HOURS_TOTAL = "decimal(19,3)"
MONEY_TOTAL = "decimal(22,2)"

# Group 1 is the signed mantissa and group 2 the exponent.
_DECIMAL_TEXT = r"^\s*+([+-]?(?:\d++\.?+\d*+|\.\d++))(?:[eE]([+-]?\d++))?\s*+\z"
_MAX_PRECISION = 38


def hours(value: ColumnOrName) -> Column:
    """Cast hours to two decimal places, rounding half away from zero."""
    return to_column(value).cast(HOURS)


def money(value: ColumnOrName) -> Column:
    """Cast a monetary amount to two decimal places, rounding half away from zero."""
    return to_column(value).cast(MONEY)


def or_zero(value: ColumnOrName, data_type: str) -> Column:
    """Cast ``value`` to ``data_type``, replacing null with zero."""
    return coalesce(to_column(value).cast(data_type), lit(0).cast(data_type))


def sum_or_zero(value: ColumnOrName, data_type: str = "bigint") -> Column:
    """Sum the non-null values, returning zero if there are none."""
    return or_zero(F.sum(value), data_type)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    divisor = to_column(denominator).cast("double")
    return when(divisor > 0, to_column(numerator).cast("double") / divisor)


def parse_decimal(text: ColumnOrName, data_type: str) -> Column:
    """Parse plain or scientific notation as a decimal. Return null on invalid input or overflow.

    Only ASCII digits are accepted. The exponent is clamped to the range that can affect the
    result, so user input cannot make the JVM compute an arbitrarily large power of ten.
    """
    mantissa = regexp_extract(text, _DECIMAL_TEXT, 1)
    exponent = regexp_extract(text, _DECIMAL_TEXT, 2)
    max_exponent = length(mantissa) + _MAX_PRECISION + 1
    clamped_exponent = greatest(
        -max_exponent, least(max_exponent, exponent.try_cast("double"))
    ).cast("int")
    number = (
        when(mantissa == "", None)
        .when((exponent == "") | ~mantissa.rlike("[1-9]"), mantissa)
        .otherwise(concat(mantissa, lit("E"), clamped_exponent.cast("string")))
    )
    return number.try_cast(data_type)


def parse_id(text: ColumnOrName) -> Column:
    """Parse unsigned ASCII digits as a 64-bit integer. Return null for any other input."""
    text = to_column(text)
    return when(text.rlike(r"^\d++\z"), text.try_cast("bigint"))
