"""Ratios of counts. Rounding uses integer arithmetic to avoid floating-point error on ties."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_divide, when

_WIDE_INTEGER = "decimal(20,0)"


def scaled_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio times ``10 ** scale`` as an integer, rounded half away from zero."""
    dividend = F.abs(numerator).cast(_WIDE_INTEGER)
    divisor = denominator.cast(_WIDE_INTEGER)
    magnitude = call_function("div", dividend * (2 * 10**scale) + divisor, divisor * 2)
    return magnitude * when(numerator < 0, -1).otherwise(1)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Return the ratio to ``scale`` decimal places, rounded half away from zero."""
    return scaled_ratio(numerator, denominator, scale) / 10**scale


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded ratio, or 0 if the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, or 0 if ``total`` is 0."""
    return ratio_or_zero(part * 100.0, total)
