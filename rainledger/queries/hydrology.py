"""Queries for rainfall intensity, wet and dry spells, and long-term climate statistics."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.analytics import climate, intensity
from rainledger.queries.scenario import REPORT_DAY
from rainledger.sources.dataset import Dataset


def rolling_accumulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 3-, 24- and 72-hour rainfall totals used in flood warnings."""
    return intensity.rolling_accumulations(Dataset(spark, data_dir).hourly)


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's rainfall into events, with total, peak and preceding dry hours."""
    return intensity.rain_events(Dataset(spark, data_dir).hourly)


def peak_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's maximum rainfall over sliding windows from 15 minutes to one day."""
    return intensity.peak_intensity(Dataset(spark, data_dir).readings)


def wet_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's spells of three or more consecutive wet days or dry days."""
    return intensity.wet_dry_spells(Dataset(spark, data_dir).hourly)


def soil_wetness_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily soil wetness index for each station."""
    return intensity.soil_wetness(Dataset(spark, data_dir).hourly)


def annual_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard annual rainfall indices for each station."""
    return climate.annual_extremes(Dataset(spark, data_dir).hourly)


def seasonal_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's long-term rainfall trend (seasonal Kendall S and Sen's slope)."""
    return climate.seasonal_trend(Dataset(spark, data_dir).hourly, REPORT_DAY)


def return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 10- and 50-year return levels for daily rainfall."""
    return climate.return_levels(Dataset(spark, data_dir).hourly)


def drought_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how unusually dry or wet each completed month was at each station."""
    return climate.drought_index(Dataset(spark, data_dir).hourly, REPORT_DAY)
