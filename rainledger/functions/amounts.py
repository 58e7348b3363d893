"""Rounding, casting and arithmetic for rainfall amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    format_string,
    greatest,
    lit,
    raise_error,
    try_divide,
    when,
)

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def fits_whole_mm(value: Column) -> Column:
    """Check whether a value rounds to a 32-bit integer. False for null, NaN and infinity."""
    return value.isNotNull() & (value > INT_MIN - 0.5) & (value < INT_MAX + 0.5)


def round_to_whole_mm(value: Column) -> Column:
    """Round to whole mm for storage, with ties away from zero. Return null if out of range."""
    return when(value == 0, 0).when(fits_whole_mm(value), F.round(value).cast("int"))


def cast_int_or_fail(total: Column, row_label: Column) -> Column:
    """Cast a sum to a 32-bit integer. On overflow, fail the job with an error naming the row."""
    message = format_string(
        "%s is %d mm, which does not fit in 32 bits", row_label, total
    )
    in_range = total.between(INT_MIN, INT_MAX)
    return when(in_range, total.cast("int")).otherwise(raise_error(message))


def clamp_negative_to_zero(value: Column | str) -> Column:
    """Replace negative values, which are sensor fault codes, with zero."""
    return greatest(value, lit(0))


def exact_mean(total: Column, count: Column) -> Column:
    """Compute ``total / count`` as a decimal, so that later rounding handles ties exactly."""
    mean = try_divide(total.cast("decimal(20,0)"), count.cast("decimal(17,0)"))
    return mean.cast("decimal(38,18)")


def round_to_two_places(mean: Column) -> Column:
    """Round to two decimal places, with ties away from zero, for alert comparison and display."""
    return F.round(mean, 2).cast("decimal(23,2)")
