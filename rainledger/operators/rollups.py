"""Rainfall totals by local hour, day and month, and the monthly averages derived from them.

Each rollup is a plain aggregate, so partial aggregation reduces a hot station to one row per period
and task before the shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, month, year

from rainledger.functions.amounts import (
    exact_mean,
    cast_int_or_fail,
    clamp_negative_to_zero,
    round_to_two_places,
)
from rainledger.functions.localtime import (
    before_month_of,
    hour_start,
    local_day,
    local_month,
)


def clamp_negative_values(df: DataFrame) -> DataFrame:
    """Replace negative values of ``value_mm`` with 0."""
    return df.withColumn("value_mm", clamp_negative_to_zero("value_mm"))


def aggregate_hourly(readings: DataFrame) -> DataFrame:
    """Compute ``total_mm`` and the ``readings`` count per station and ``hour_ts`` with data."""
    grouped = readings.groupBy("station_id", hour_start("reading_ts").alias("hour_ts"))
    return grouped.agg(
        F.sum("value_mm").alias("total_mm"), count("*").alias("readings")
    )


def compute_hourly_values(readings: DataFrame) -> DataFrame:
    """Compute hourly totals in the hourly table's schema. A 32-bit overflow fails the job."""
    error_label = format_string(
        "the sum of %s at %s", "station_id", col("hour_ts").cast("string")
    )
    value = cast_int_or_fail(col("total_mm"), error_label)
    return aggregate_hourly(readings).select(
        "station_id", "hour_ts", value.alias("value_mm")
    )


def aggregate_daily(hourly: DataFrame) -> DataFrame:
    """Compute ``total_mm`` per station and ``local_day`` with data."""
    grouped = hourly.groupBy("station_id", local_day("hour_ts").alias("local_day"))
    return grouped.agg(F.sum("value_mm").alias("total_mm"))


def aggregate_monthly(hourly: DataFrame) -> DataFrame:
    """Compute ``total_mm`` per station and ``month_start`` with data."""
    grouped = hourly.groupBy("station_id", local_month("hour_ts").alias("month_start"))
    return grouped.agg(F.sum("value_mm").alias("total_mm"))


def filter_to_completed_months(hourly: DataFrame, today: date) -> DataFrame:
    """Return the hourly rows before the month containing ``today``."""
    return hourly.filter(before_month_of("hour_ts", today))


def monthly_baseline(hourly: DataFrame, today: date) -> DataFrame:
    """Compute each station's exact mean total per calendar month, over months ended by ``today``.

    Gaps are not filled: years without data are excluded, and a month with one row has full weight.
    """
    monthly = aggregate_monthly(filter_to_completed_months(hourly, today))
    return monthly.groupBy("station_id", month("month_start").alias("month_no")).agg(
        exact_mean(F.sum("total_mm"), count("*")).alias("avg_value")
    )


def with_prior_years_mean(monthly: DataFrame) -> DataFrame:
    """Add ``avg_value``, the point-in-time baseline that each monthly total was checked against.

    The baseline is the rounded mean of ``total_mm`` for the same calendar month in strictly earlier
    years, or null if there are none.
    """
    window = prior_years_window()
    mean = exact_mean(F.sum("total_mm").over(window), count("total_mm").over(window))
    return monthly.withColumn("avg_value", round_to_two_places(mean))


def prior_years_window() -> WindowSpec:
    """Return a window over a station's rows for the same calendar month in prior years only."""
    same_month = Window.partitionBy("station_id", month("month_start"))
    return same_month.orderBy(year("month_start")).rangeBetween(
        Window.unboundedPreceding, -1
    )
