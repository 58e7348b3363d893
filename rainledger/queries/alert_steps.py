"""Intermediate steps from readings to the April 2025 digest, for tracing why a station alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct

from rainledger.functions import messages
from rainledger.functions.amounts import round_to_two_places
from rainledger.operators import alerts, rollups
from rainledger.queries.scenario import (
    CHECKED_DAY,
    get_april_alerts,
    get_april_baseline,
)
from rainledger.sources.dataset import Dataset


def _build_digest(
    spark: SparkSession, data_dir: str, escape_html: bool = False
) -> DataFrame:
    return alerts.build_alert_digest(
        get_april_alerts(spark, data_dir), CHECKED_DAY, escape_html
    )


def hourly_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored readings by station and local hour."""
    return rollups.compute_hourly_values(Dataset(spark, data_dir).readings)


def monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hourly totals by station and local month."""
    return rollups.aggregate_monthly(Dataset(spark, data_dir).hourly)


def monthly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's average total for each calendar month."""
    baseline = get_april_baseline(spark, data_dir)
    return baseline.withColumn("avg_value", col("avg_value").cast("double"))


def exact_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline averages at their stored decimal precision."""
    return get_april_baseline(spark, data_dir)


def round_two_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round the baseline averages to two decimal places, as compared and displayed in alerts."""
    return get_april_baseline(spark, data_dir).withColumn(
        "avg_value", round_to_two_places(col("avg_value"))
    )


def filter_baseline_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's baseline average for April."""
    return alerts.month_averages(get_april_baseline(spark, data_dir), CHECKED_DAY)


def current_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's total for April 2025."""
    return alerts.month_totals(Dataset(spark, data_dir).hourly, CHECKED_DAY)


def join_totals_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join the monthly totals to the baseline averages by station."""
    hourly = Dataset(spark, data_dir).hourly
    return alerts.totals_with_averages(
        hourly, get_april_baseline(spark, data_dir), CHECKED_DAY
    )


def filter_exceeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that exceed their average, including unregistered ones."""
    return join_totals_baseline(spark, data_dir).filter(alerts.exceeds_average())


def join_station_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join names to the totals and averages of registered stations, whether or not they alert."""
    stations = Dataset(spark, data_dir).stations
    return alerts.with_locations(join_totals_baseline(spark, data_dir), stations)


def alert_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts with the four columns shown in the digest."""
    return get_april_alerts(spark, data_dir)


def alerts_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the alerts in the order they appear in the digest."""
    ranked_alerts = alerts.rank_alerts(get_april_alerts(spark, data_dir))
    return ranked_alerts.select("alert_no", "station_id", "total_value")


def alert_text_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each alert as a paragraph of the digest."""
    text_block = messages.text_block(struct(*alerts.ALERT_COLUMNS))
    return get_april_alerts(spark, data_dir).select(
        "station_id", text_block.alias("text_block")
    )


def alert_log_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each alert as a log line."""
    log_line = messages.log_line(struct(*alerts.ALERT_COLUMNS))
    return get_april_alerts(spark, data_dir).select(
        "station_id", log_line.alias("log_line")
    )


def alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert count, or an empty DataFrame if there are no alerts to send."""
    count_df = get_april_alerts(spark, data_dir).agg(count("*").alias("n_alerts"))
    return count_df.filter(col("n_alerts") > 0)


def alert_string_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the log lines in digest order."""
    return _build_digest(spark, data_dir).select("log_text")


def alert_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest's subject and plain-text body, including its heading."""
    return _build_digest(spark, data_dir).select("subject", "body_text")


def alert_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest's HTML body with station names escaped."""
    return _build_digest(spark, data_dir, escape_html=True).select("body_html")
