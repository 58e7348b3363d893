"""Long-term statistics per station: yearly indices, trends, return levels and drought."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    log1p,
    median,
    month,
    signum,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
)

from rainledger.functions.distributions import gamma_cdf, gamma_shape, normal_quantile
from rainledger.functions.localtime import to_bitmask
from rainledger.operators.rollups import (
    filter_to_completed_months,
    aggregate_daily,
    prior_years_window,
    aggregate_monthly,
    clamp_negative_values,
)

WET_DAY_MM = 1
HEAVY_DAY_MM = 20
EULER_GAMMA = 0.5772156649
MIN_YEARS_FOR_GUMBEL = 3
MIN_WET_MONTHS_FOR_GAMMA = 5
# The SPI is clamped at a tail probability of about 0.001 on each side.
SPI_LIMIT = 3.09


def annual_extremes(hourly: DataFrame) -> DataFrame:
    """Compute wet and heavy day counts, 1- and 5-day maxima and wet-day mean per station-year."""
    total = col("total_mm")
    day_window = Window.partitionBy("station_id").orderBy(unix_date("local_day"))
    wet_days = count_if(total >= WET_DAY_MM)
    return (
        aggregate_daily(clamp_negative_values(hourly))
        .withColumn("five_day_mm", F.sum(total).over(day_window.rangeBetween(-4, 0)))
        .groupBy("station_id", F.year("local_day").alias("year_no"))
        .agg(
            count("*").cast("int").alias("observed_days"),
            wet_days.cast("int").alias("wet_days"),
            count_if(total >= HEAVY_DAY_MM).cast("int").alias("heavy_days"),
            F.max(total).alias("max_1day_mm"),
            F.max("five_day_mm").alias("max_5day_mm"),
            try_divide(F.sum(total), wet_days).alias("wet_day_mean_mm"),
        )
    )


def seasonal_trend(hourly: DataFrame, today: date) -> DataFrame:
    """Compute the seasonal Kendall statistic and Sen's slope over each station's completed months.

    Both pair a month with the same calendar month of every prior year, so the number of pairs per
    row is bounded by the station's years of history.
    """
    year = F.year("month_start")
    prior_totals = collect_list(
        struct(year.alias("then"), col("total_mm").alias("then_mm"))
    )
    slope = (col("total_mm") - col("then_mm")) / (year - col("then"))
    return (
        aggregate_monthly(filter_to_completed_months(hourly, today))
        .withColumn("earlier", prior_totals.over(prior_years_window()))
        .select("station_id", "month_start", "total_mm", inline("earlier"))
        .groupBy("station_id")
        .agg(
            count("*").alias("pairs"),
            F.sum(signum(slope).cast("int")).alias("kendall_s"),
            median(slope).alias("slope_mm_per_year"),
        )
    )


def return_levels(hourly: DataFrame, periods_y: Sequence[int] = (10, 50)) -> DataFrame:
    """Estimate the daily rainfall return level for each return period, given in years.

    A Gumbel distribution is fitted to the annual maxima by the method of moments, using only
    years with data in all twelve months.
    """
    month_bit = to_bitmask(month("local_day"))
    annual_maxima = (
        aggregate_daily(clamp_negative_values(hourly))
        .groupBy("station_id", F.year("local_day"))
        .agg(
            F.max("total_mm").alias("max_mm"),
            bit_count(bit_or(month_bit)).alias("months"),
        )
        .filter(col("months") == 12)
    )
    scale = stddev_samp("max_mm") * math.sqrt(6) / math.pi
    location = avg("max_mm") - EULER_GAMMA * scale
    levels = (
        (location - scale * math.log(-math.log(1 - 1 / years))).alias(
            f"level_{years}y_mm"
        )
        for years in periods_y
    )
    fits = annual_maxima.groupBy("station_id").agg(
        count("*").cast("int").alias("years"),
        location.alias("location_mm"),
        scale.alias("scale_mm"),
        *levels,
    )
    return fits.filter(col("years") >= MIN_YEARS_FOR_GUMBEL)


def drought_index(hourly: DataFrame, today: date) -> DataFrame:
    """Compute the standardized precipitation index (SPI) for each completed month.

    A gamma distribution is fitted by maximum likelihood to the positive totals of each station
    and calendar month. Dry months are modelled as a point mass at 0.
    """
    total = col("total_mm")
    wet_total = when(total > 0, total)
    monthly_fits = (
        aggregate_monthly(
            clamp_negative_values(filter_to_completed_months(hourly, today))
        )
        .groupBy("station_id", month("month_start"))
        .agg(
            collect_list(struct("month_start", total)).alias("months"),
            sort_array(collect_list(wet_total)).alias("wet_totals"),
            avg(wet_total).alias("wet_mean"),
            (count_if(total == 0) / count("*")).alias("dry_share"),
        )
        .filter(size("wet_totals") >= MIN_WET_MONTHS_FOR_GAMMA)
        .filter(array_min("wet_totals") < array_max("wet_totals"))
        .withColumn(
            "log_spread", _log_mean_minus_mean_log(col("wet_totals"), col("wet_mean"))
        )
        .withColumn("gamma_shape", gamma_shape(col("log_spread")))
        .withColumn("gamma_scale", col("wet_mean") / col("gamma_shape"))
    )
    dry_prob = col("dry_share")
    cdf = dry_prob + (1 - dry_prob) * gamma_cdf(
        total, col("gamma_shape"), col("gamma_scale")
    )
    z_score = normal_quantile(least(cdf, lit(1.0)))
    spi = greatest(lit(-SPI_LIMIT), least(lit(SPI_LIMIT), z_score))
    return monthly_fits.select("*", inline("months")).select(
        "station_id",
        "month_start",
        "total_mm",
        "gamma_shape",
        "gamma_scale",
        spi.alias("spi"),
    )


def _log_mean_minus_mean_log(values: Column, mean: Column) -> Column:
    """Compute ln(mean) - mean(ln) from non-negative terms to avoid catastrophic cancellation."""

    def add_term(acc: Column, value: Column) -> Column:
        relative_diff = (value - mean) / mean
        return acc + (relative_diff - log1p(relative_diff))

    return aggregate(values, lit(0.0), add_term) / size(values)
