"""Number parsing, cleaning and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, when

_DECIMAL_NUMBER = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
PRE_ROUND_DECIMALS = 6
# ``rint`` rounds half to even, so values are first scaled a few ULPs away from zero.
_ROUNDING_CORRECTION = 1 + 2**-51
_FAST_ROUND_LIMIT = 1e6


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def non_negative(value: Column) -> Column:
    """Replace negative values, which faulty sensors report, with null."""
    return when(value >= 0, value)


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number, allowing surrounding spaces; return null if invalid.

    A plain cast would also accept ``NaN``, ``inf``, ``12d`` and hexadecimal floats.
    """
    return when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def settled(value: Column) -> Column:
    """Round to six decimals to remove floating-point noise from distributed summation order.

    Applied to means before comparing or rounding them, so results do not depend on partitioning.
    """
    return _fast_round(value, PRE_ROUND_DECIMALS)


def round_half_up(value: Column, decimals: int) -> Column:
    """Pre-round to six decimals, then round to the given decimals with ties away from zero."""
    return _fast_round(value, PRE_ROUND_DECIMALS, decimals)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to the inclusive range, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def _fast_round(value: Column, *scales: int) -> Column:
    """Round to each scale in turn, using arithmetic for magnitudes below ``_FAST_ROUND_LIMIT``.

    Spark's ``round`` converts each double to a string and parses it again, which is much slower.
    """
    arithmetic_result = builtin_result = value
    for decimals in scales:
        # Adding 0.0 normalises the -0.0 produced by rounding a tiny negative value.
        arithmetic_result = (
            rint(arithmetic_result * (10**decimals * _ROUNDING_CORRECTION))
            / 10**decimals
            + 0.0
        )
        builtin_result = F.round(builtin_result, decimals)
    return when(F.abs(value) < _FAST_ROUND_LIMIT, arithmetic_result).otherwise(
        builtin_result
    )
