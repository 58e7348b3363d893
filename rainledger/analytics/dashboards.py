"""Summary tables for dashboards."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat_ws,
    count_if,
    dayofmonth,
    desc,
    explode,
    lit,
    max_by,
    month,
    row_number,
    try_divide,
    when,
    year,
)

from rainledger.functions.localtime import (
    HOURS_PER_DAY,
    to_bitmask,
    hour_of_day,
    local_day,
    month_start,
)
from rainledger.operators.rollups import aggregate_daily
from rainledger.workspace import materialize


def daily_totals(hourly: DataFrame) -> DataFrame:
    """Compute total rainfall, wet hour count and peak hour for each station-day with data."""
    # Rank hours by value, with ties going to the earliest. A single numeric key is cheap to hash.
    peak_sort_key = col("value_mm").cast("long") * HOURS_PER_DAY - hour_of_day(
        "hour_ts"
    )
    return hourly.groupBy("station_id", local_day("hour_ts").alias("local_day")).agg(
        F.sum("value_mm").alias("total_mm"),
        count_if(col("value_mm") > 0).cast("int").alias("wet_hours"),
        F.max("value_mm").alias("peak_mm"),
        max_by("hour_ts", peak_sort_key).alias("peak_hour_ts"),
    )


def calendar_subtotals(hourly: DataFrame) -> DataFrame:
    """Compute monthly, yearly and all-time totals per station and for the whole network.

    The hourly data is scanned once. Each station-month stores its wet days as a bitmask, so they
    can be rolled up to network level without a distinct count.
    """
    day = local_day("hour_ts")
    wet_day_bit = when(col("value_mm") > 0, to_bitmask(dayofmonth(day))).otherwise(0)
    period_cols = ["year_no", "month_no"]
    station_months = materialize(
        hourly.groupBy(
            "station_id", year(day).alias("year_no"), month(day).alias("month_no")
        ).agg(
            F.sum("value_mm").alias("total_mm"),
            F.max("value_mm").alias("max_hour_mm"),
            bit_or(wet_day_bit).alias("wet"),
        )
    )
    rain_aggs = [
        F.sum("total_mm").alias("total_mm"),
        F.max("max_hour_mm").alias("max_hour_mm"),
    ]
    wet_days = F.sum(bit_count("wet")).alias("wet_days")

    grouping_sets = [
        ["station_id", *period_cols[:depth]] for depth in range(len(period_cols) + 1)
    ]
    station_totals = station_months.groupingSets(
        grouping_sets, "station_id", *period_cols
    ).agg(*rain_aggs, lit(1).cast("long").alias("station_count"), wet_days)
    network_months = station_months.groupBy(*period_cols).agg(
        bit_or("wet").alias("wet")
    )
    network_totals = (
        station_totals.drop("station_id", "wet_days")
        .unionByName(
            network_months.rollup(*period_cols).agg(wet_days), allowMissingColumns=True
        )
        .groupBy(*period_cols)
        .agg(
            *rain_aggs,
            *(F.sum(name).alias(name) for name in ("station_count", "wet_days"))
        )
    )

    scope = when(col("station_id").isNull(), "network").otherwise("station")
    period = when(col("month_no").isNotNull(), "month").when(
        col("year_no").isNotNull(), "year"
    )
    all_grains = station_totals.unionByName(network_totals, allowMissingColumns=True)
    return all_grains.select(concat_ws("_", scope, period).alias("grain"), "*")


def wettest_stations(hourly: DataFrame, stations: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` stations by rainfall per rainy day, breaking ties by lowest id."""
    rank_window = Window.partitionBy("local_day").orderBy(
        desc("total_mm"), "station_id"
    )
    return (
        aggregate_daily(hourly)
        .filter(col("total_mm") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= count)
        .join(stations, "station_id", "left")
        .select("local_day", "place", "station_id", "station_name", "total_mm")
    )


def rain_by_hour_of_day(hourly: DataFrame) -> DataFrame:
    """Compute ``wet_hours`` and ``rain_mm`` for each station and ``hour_of_day`` with rain."""
    wet_hours = hourly.filter(col("value_mm") > 0)
    return wet_hours.groupBy(
        "station_id", hour_of_day("hour_ts").alias("hour_of_day")
    ).agg(F.count("*").alias("wet_hours"), F.sum("value_mm").alias("rain_mm"))


def diurnal_profile(hourly: DataFrame) -> DataFrame:
    """Compute rain frequency and share of total rainfall for each station and hour of day."""
    day = local_day("hour_ts")
    observed_days = (
        hourly.groupBy("station_id", month_start(day))
        .agg(bit_count(bit_or(to_bitmask(dayofmonth(day)))).alias("days"))
        .groupBy("station_id")
        .agg(F.sum("days").alias("observed_days"))
    )
    station_total = F.sum("rain_mm").over(Window.partitionBy("station_id"))
    return (
        observed_days.withColumn(
            "hour_of_day", explode(lit(list(range(HOURS_PER_DAY))))
        )
        .join(rain_by_hour_of_day(hourly), ["station_id", "hour_of_day"], "left")
        .fillna(0, ["wet_hours", "rain_mm"])
        .select(
            "station_id",
            "hour_of_day",
            "wet_hours",
            "rain_mm",
            (col("wet_hours") / col("observed_days")).alias("wet_frequency"),
            try_divide("rain_mm", station_total).alias("rain_share"),
        )
    )
