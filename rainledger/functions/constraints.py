"""Predicates that detect constraint violations for the stored tables. They never return null.

Parquet enforces no constraints, so every load checks them before writing.
"""

from pyspark.sql import Column
from pyspark.sql.functions import length

from rainledger.functions.amounts import fits_whole_mm

MAX_ID_LENGTH = 4


def bad_id(station_id: Column) -> Column:
    """Check whether a station id is null or too long."""
    return station_id.isNull() | (length(station_id) > MAX_ID_LENGTH)


def bad_coordinates(coordinates: Column) -> Column:
    """Check whether the latitude or longitude is null. Their ranges are not validated."""
    return coordinates["latitude"].isNull() | coordinates["longitude"].isNull()


def bad_reading(station_id: Column, value: Column, timestamp: Column) -> Column:
    """Check a reading for an invalid id, a value that cannot be stored or a null timestamp."""
    return bad_id(station_id) | ~fits_whole_mm(value) | timestamp.isNull()


def bad_station(station_id: Column, name: Column, coordinates: Column) -> Column:
    """Check a station for an invalid id, a null name or a null coordinate."""
    return bad_id(station_id) | name.isNull() | bad_coordinates(coordinates)
