"""Reading, printing and comparing ``decimal(38,18)`` numbers without losing a digit."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from ghg_ledger.schemas import DECIMAL

_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Zero with any exponent, and exponents below -999: a cast rejects the former and can take minutes on the latter.
_ZERO_BY_EXPONENT_PATTERN = r"\A[+-]?([0.]++[eE]|[0-9.]++[eE]-0*+[0-9]{4})"


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a decimal with an optional sign, decimal point and exponent.

    Rounds half up to 18 decimal places. Returns null on invalid input or overflow.
    """
    normalized = F.when(text.rlike(_ZERO_BY_EXPONENT_PATTERN), "0").otherwise(text)
    return F.when(text.rlike(_NUMBER_PATTERN), normalized.try_cast(DECIMAL))


def parse_integer(text: Column) -> Column:
    """Parse ``text``, such as ``2004`` or ``2.004e3``, as a 32-bit integer; null if it is not one."""
    decimal_value = parse_decimal(text)
    int_value = decimal_value.try_cast("int")
    is_integer = (decimal_value == int_value) & (text.try_cast("double") == int_value)
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int")).when(
        is_integer, int_value
    )


def plain_digits(number: Column) -> Column:
    """Format ``number`` without an exponent or trailing fractional zeros: ``1.5``, ``100``, ``0``."""
    padded = number.cast(DECIMAL).try_cast("string")
    return F.rtrim(F.rtrim(padded, F.lit("0")), F.lit("."))


def _to_unscaled_integer(number: Column) -> Column:
    """Return ``number`` as an integer in units of 1e-18, on which Spark's arithmetic is exact."""
    return F.concat(number.try_cast("string"), F.lit("e18")).try_cast("decimal(38,0)")


def exact_difference(left: Column, right: Column) -> Column:
    """Return ``left - right`` with all 18 decimal places, or null on overflow.

    Spark's built-in subtraction reduces the scale by one to make room for a carry.
    """
    narrow_diff = left.try_cast("decimal(37,18)") - right.try_cast("decimal(37,18)")
    unscaled_diff = F.try_subtract(
        _to_unscaled_integer(left), _to_unscaled_integer(right)
    )
    return F.coalesce(
        narrow_diff,
        F.concat(unscaled_diff.try_cast("string"), F.lit("e-18")).try_cast(DECIMAL),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change relative to ``abs(previous)``, or null if ``previous`` is zero."""
    return 100 * ratio(exact_difference(current, previous), F.abs(previous))


def ratio_at_most(numerator: Column, denominator: Column, limit: float) -> Column:
    """Check ``numerator / denominator <= limit`` with exact arithmetic; null unless ``denominator`` is positive."""
    limit_fraction = Fraction(str(limit))
    lhs = F.try_multiply(
        _to_unscaled_integer(numerator), F.lit(limit_fraction.denominator)
    )
    rhs = F.try_multiply(
        _to_unscaled_integer(denominator), F.lit(limit_fraction.numerator)
    )
    return F.when(
        denominator > 0, F.coalesce(lhs <= rhs, ratio(numerator, denominator) <= limit)
    )
