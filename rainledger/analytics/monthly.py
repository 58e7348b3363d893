"""Compare each station's monthly rainfall with the same calendar month in other years."""

import calendar
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    flatten,
    lead,
    lit,
    map_from_entries,
    month,
    rank,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
)

from rainledger.analytics.gauge_health import sensor_fault_flags
from rainledger.functions.days import Days
from rainledger.functions.localtime import day_start, month_start, next_month_start
from rainledger.operators.alerts import (
    ALERT_COLUMNS,
    exceeds_average,
    month_averages,
    month_totals,
    with_locations,
)
from rainledger.operators.rollups import (
    filter_to_completed_months,
    aggregate_daily,
    aggregate_monthly,
    with_prior_years_mean,
)


def status_board(
    hourly: DataFrame, baseline: DataFrame, stations: DataFrame, day: date
) -> DataFrame:
    """Return each station's alert status for the month of ``day``, even if it cannot be checked."""
    status = (
        when(col("location").isNull(), "unknown_station")
        .when(col("total_value").isNull(), "no_data")
        .when(col("avg_value").isNull(), "no_history")
        .when(exceeds_average(), "alert")
        .otherwise("normal")
    )
    return (
        with_locations(month_totals(hourly, day), stations, "full_outer")
        .join(month_averages(baseline, day), "station_id", "left")
        .select(*ALERT_COLUMNS, status.alias("standing"))
    )


def alert_fault_check(
    readings: DataFrame, baseline: DataFrame, stations: DataFrame, day: date
) -> DataFrame:
    """Check whether faulty readings in the month of ``day`` change each affected station's alert.

    Spikes and stuck counters can raise a ``false_alert``, and negative codes can cause a
    ``missed_alert``. ``fault_mm`` is the flagged readings' contribution to the total. A station
    that cannot be evaluated gets ``unknown_station`` or ``no_history``.
    """

    def sum_for_month(df: DataFrame, output_col: str) -> DataFrame:
        month_df = df.filter(Days.month_of(day).hold_instant("reading_ts"))
        return month_df.groupBy("station_id").agg(F.sum("value_mm").alias(output_col))

    corrected_exceeds_average = col("total_value") - col("fault_mm") > col("avg_value")
    verdict = (
        when(col("location").isNull(), "unknown_station")
        .when(col("avg_value").isNull(), "no_history")
        .when(exceeds_average() & corrected_exceeds_average, "sound_alert")
        .when(exceeds_average(), "false_alert")
        .when(corrected_exceeds_average, "missed_alert")
        .otherwise("no_alert")
    )
    return (
        with_locations(sum_for_month(readings, "total_value"), stations, "left")
        .join(sum_for_month(sensor_fault_flags(readings), "fault_mm"), "station_id")
        .join(month_averages(baseline, day), "station_id", "left")
        .select(
            "station_id",
            "total_value",
            "fault_mm",
            "avg_value",
            verdict.alias("verdict"),
        )
    )


def alert_history(hourly: DataFrame, stations: DataFrame) -> DataFrame:
    """Backtest the daily alert check over all history, using only data up to each day.

    A month's running total carries forward to the next day with data, so missing days are counted
    without generating rows for them.
    """
    daily_df = aggregate_daily(hourly).withColumn(
        "month_start", month_start("local_day")
    )
    month_window = Window.partitionBy("station_id", "month_start").orderBy("local_day")
    valid_to = coalesce(
        lead("local_day").over(month_window), next_month_start("local_day")
    )
    step = struct(
        "local_day",
        F.sum("total_mm").over(month_window).alias("running_mm"),
        datediff(valid_to, "local_day").alias("days_held"),
    )
    monthly_df = (
        daily_df.withColumn("step", step)
        .groupBy("station_id", "month_start")
        .agg(F.sum("total_mm").alias("total_mm"), collect_list("step").alias("steps"))
    )
    alert_steps = F.filter("steps", lambda step: step["running_mm"] > col("avg_value"))
    first_alert = array_min("alerting")
    return (
        with_prior_years_mean(monthly_df)
        .join(stations, "station_id", "left_semi")
        .withColumn("alerting", alert_steps)
        .filter(size("alerting") > 0)
        .select(
            "station_id",
            "month_start",
            "avg_value",
            first_alert["local_day"].alias("first_alert_day"),
            first_alert["running_mm"].alias("total_at_alert"),
            aggregate("alerting.days_held", lit(0), lambda acc, x: acc + x).alias(
                "alert_days"
            ),
        )
    )


def monthly_anomalies(hourly: DataFrame, today: date) -> DataFrame:
    """Return each completed month's percentage of the station's mean and its rank across years."""
    month_window = Window.partitionBy("station_id", month("month_start"))
    mean = col("avg_value")
    return (
        aggregate_monthly(filter_to_completed_months(hourly, today))
        .withColumn("avg_value", avg("total_mm").over(month_window))
        .withColumn("years", count("*").over(month_window).cast("int"))
        .withColumn("percent_of_avg", when(mean > 0, 100 * col("total_mm") / mean))
        .withColumn("wet_rank", rank().over(month_window.orderBy(desc("total_mm"))))
    )


def month_to_date_curve(hourly: DataFrame, day: date) -> DataFrame:
    """Return daily cumulative rainfall for the month of ``day``, with its mean over prior years."""
    first_day = lit(day.replace(day=1))
    history_df = aggregate_daily(
        hourly.filter(col("hour_ts") < day_start(next_month_start(first_day)))
    )
    is_this_year = year("local_day") == day.year
    day_of_month_df = (
        history_df.filter(month("local_day") == day.month)
        .groupBy("station_id", dayofmonth("local_day").alias("day_no"))
        .agg(
            F.sum(when(is_this_year, col("total_mm"))).alias("now_mm"),
            F.sum(when(~is_this_year, col("total_mm"))).alias("earlier_mm"),
            collect_set(when(~is_this_year, year("local_day"))).alias("years"),
        )
    )
    day_entry = struct("day_no", struct("now_mm", "earlier_mm"))
    monthly_df = day_of_month_df.groupBy("station_id").agg(
        map_from_entries(collect_list(day_entry)).alias("rain"),
        size(array_distinct(flatten(collect_list("years")))).alias("years"),
        count("now_mm").alias("days_this_year"),
    )

    _, days_in_month = calendar.monthrange(day.year, day.month)
    day_totals = try_element_at("rain", "day_no")
    cumulative_window = Window.partitionBy("station_id").orderBy("day_no")
    current_year_mm, prior_years_mm = (
        F.sum(coalesce(day_totals[name], lit(0))).over(cumulative_window)
        for name in ("now_mm", "earlier_mm")
    )
    return (
        monthly_df.filter(col("days_this_year") > 0)
        .withColumn("day_no", explode(sequence(lit(1), lit(days_in_month))))
        .select(
            "station_id",
            date_add(first_day, col("day_no") - 1).alias("local_day"),
            current_year_mm.alias("cumulative_mm"),
            try_divide(prior_years_mm, "years").alias("usual_mm"),
        )
    )
