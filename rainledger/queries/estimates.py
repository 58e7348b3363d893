"""Sketch-based and ML queries, whose results are approximate within error bounds."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.analytics import anomalies, forecasts, regimes, sketches
from rainledger.queries.scenario import FORECAST_FROM, NOWCAST_FROM, REPORT_DAY
from rainledger.sources.dataset import Dataset


def approx_intensity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network-wide quantiles of wet-hour intensity for each month."""
    return sketches.intensity_quantiles(Dataset(spark, data_dir).hourly)


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many stations reported, and how many recorded rain, in a rolling 30-day window."""
    return sketches.active_stations(Dataset(spark, data_dir).hourly)


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate heavy-hitter station IDs by reading count for each day."""
    return sketches.heavy_hitter_stations(Dataset(spark, data_dir).readings)


def rain_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the next-hour rain probability for each station-hour from 22 May 2025 onwards."""
    return forecasts.rain_nowcast(Dataset(spark, data_dir).readings, NOWCAST_FROM)


def exceedance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict at mid-month the probability of an above-average total, per station-month from 2024 on."""
    return forecasts.exceedance_forecast(
        Dataset(spark, data_dir).hourly, FORECAST_FROM, REPORT_DAY
    )


def station_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by their time-of-day rainfall profile."""
    return regimes.station_regimes(Dataset(spark, data_dir).hourly)


def gauge_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank station-days for inspection by their deviation from the gauge's usual behaviour."""
    dataset = Dataset(spark, data_dir)
    return anomalies.gauge_anomaly_scores(
        dataset.readings, dataset.hourly, dataset.stations
    )
