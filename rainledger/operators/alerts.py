"""Alerts for stations whose monthly rainfall exceeds their average for that calendar month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    size,
    sort_array,
    struct,
)

from rainledger.functions import messages
from rainledger.functions.amounts import round_to_two_places
from rainledger.functions.days import Days
from rainledger.functions.localtime import month_label
from rainledger.operators.numbering import with_row_number

ALERT_COLUMNS = ("station_id", "location", "total_value", "avg_value")


def month_totals(hourly: DataFrame, day: date) -> DataFrame:
    """Return each station's ``total_value`` for the month of ``day``, including later days."""
    month_df = hourly.filter(Days.month_of(day).hold_instant("hour_ts"))
    return month_df.groupBy("station_id").agg(F.sum("value_mm").alias("total_value"))


def month_averages(baseline: DataFrame, day: date) -> DataFrame:
    """Return each station's rounded ``avg_value`` for the calendar month of ``day``."""
    month_df = baseline.filter(col("month_no") == day.month)
    return month_df.select(
        "station_id", round_to_two_places(col("avg_value")).alias("avg_value")
    )


def totals_with_averages(
    hourly: DataFrame, baseline: DataFrame, day: date
) -> DataFrame:
    """Inner-join station totals and averages for the month of ``day``."""
    return month_totals(hourly, day).join(month_averages(baseline, day), "station_id")


def with_locations(df: DataFrame, stations: DataFrame, how: str = "inner") -> DataFrame:
    """Join in each station's name as the alert ``location``."""
    locations = stations.select("station_id", col("station_name").alias("location"))
    return df.join(locations, "station_id", how)


def exceeds_average() -> Column:
    """Return the alert condition: the total is strictly greater than the rounded average."""
    return col("total_value") > col("avg_value")


def exceedance_alerts(
    hourly: DataFrame, baseline: DataFrame, stations: DataFrame, day: date
) -> DataFrame:
    """Return the stations whose total for the month of ``day`` exceeds that month's average.

    Stations with no rows that month, no baseline or no name raise no alert. Every join input is
    already reduced to one row per station.
    """
    exceeding = totals_with_averages(hourly, baseline, day).filter(exceeds_average())
    return with_locations(exceeding, stations).select(*ALERT_COLUMNS)


def _alert_sort_order() -> list[Column]:
    return [-col("total_value"), col("station_id")]


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Rank alerts as ``alert_no`` by descending total, breaking ties by station ID."""
    return with_row_number(alerts, _alert_sort_order(), "alert_no").orderBy("alert_no")


def build_alert_digest(
    alerts: DataFrame, day: date, escape_html: bool = False
) -> DataFrame:
    """Render the alerts for the month of ``day`` as one message row, or no rows if there are none.

    The message is a single value, so the final aggregation runs in one task. That task receives
    only the rendered text for stations with an alert.
    """
    alert = struct(*ALERT_COLUMNS)
    rendered = struct(
        *_alert_sort_order(),
        messages.text_block(alert).alias("block"),
        messages.log_line(alert).alias("line"),
    )
    digest = alerts.agg(sort_array(collect_list(rendered)).alias("alerts"))
    label = month_label(lit(day))
    body = concat(
        messages.format_heading(label), lit("\n\n"), array_join("alerts.block", "\n")
    )
    return digest.filter(size("alerts") > 0).select(
        messages.subject(label).alias("subject"),
        body.alias("body_text"),
        messages.as_html(body, escape_html).alias("body_html"),
        array_join("alerts.line", "\n").alias("log_text"),
        size("alerts").cast("long").alias("n_alerts"),
    )
