"""Spatial queries over the gauge network: neighbour checks, rainfall maps and storms."""

from pyspark.sql import DataFrame, SparkSession

from rainledger.analytics import areal, kriging, spatial, storms
from rainledger.operators import neighbours
from rainledger.sources.dataset import Dataset


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's three nearest neighbours."""
    return neighbours.nearest_stations(Dataset(spark, data_dir).stations, count=3)


def station_position_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stations that have swapped or invalid coordinates, or are co-located or isolated."""
    return spatial.position_audit(Dataset(spark, data_dir).stations)


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a gauge was dry while its neighbours recorded heavy rain, or vice versa."""
    dataset = Dataset(spark, data_dir)
    return spatial.neighbour_check(dataset.hourly, dataset.stations)


def neighbour_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each station's daily rainfall on that of its nearest neighbour."""
    dataset = Dataset(spark, data_dir)
    return spatial.neighbour_regression(dataset.hourly, dataset.stations)


def missing_day_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each station's missing daily totals from nearby gauges."""
    dataset = Dataset(spark, data_dir)
    return spatial.missing_day_fill(dataset.hourly, dataset.stations)


def rain_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly rainfall onto a regular grid."""
    dataset = Dataset(spark, data_dir)
    return spatial.rain_map_grid(dataset.hourly, dataset.stations)


def kriged_rain_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily rainfall on a regular grid by kriging, with a standard error per point."""
    dataset = Dataset(spark, data_dir)
    return kriging.kriged_rain_map(dataset.hourly, dataset.stations)


def areal_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall per feed region, weighting each gauge by its Thiessen polygon area."""
    dataset = Dataset(spark, data_dir)
    return areal.areal_rainfall(dataset.feed_pages, dataset.hourly, dataset.stations)


def storm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster heavy-rain hours that are adjacent in space and time into storms."""
    dataset = Dataset(spark, data_dir)
    return storms.storm_clusters(dataset.hourly, dataset.stations)


def storm_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track rain cells at five-minute intervals, with speed, heading, splits and merges."""
    dataset = Dataset(spark, data_dir)
    return storms.storm_tracks(dataset.readings, dataset.stations)
