"""Validation of readings and station records delivered as batches of flat rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
)

from rainledger.functions.amounts import fits_whole_mm
from rainledger.functions.constraints import (
    bad_coordinates,
    bad_id,
    bad_reading,
    bad_station,
)
from rainledger.functions.parsing import parse_instant

ARRIVAL_ORDER = ("row_id",)


def validate_readings(raw_df: DataFrame) -> DataFrame:
    """Add the parsed ``reading_ts`` timestamp and an ``is_bad`` flag to each reading."""
    # Wrap in a generator so the text is parsed only once, however many filters use the result.
    reading_ts = explode(array(parse_instant(col("time_text"))))
    is_bad = bad_reading(col("station_id"), col("value_mm"), col("reading_ts"))
    return raw_df.withColumn("reading_ts", reading_ts).withColumn("is_bad", is_bad)


def validate_stations(raw_df: DataFrame) -> DataFrame:
    """Add ``latitude``, ``longitude`` and an ``is_bad`` flag to each station record."""
    is_bad = bad_station(col("station_id"), col("station_name"), col("coordinates"))
    return raw_df.select("*", "coordinates.*", is_bad.alias("is_bad"))


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Drop invalid rows, keeping the rest of their batch."""
    return validated_df.filter(~col("is_bad")).drop("is_bad")


def rejected_batches(validated_df: DataFrame) -> DataFrame:
    """Return the batches that contain invalid rows, with a count of those rows."""
    invalid_df = validated_df.filter("is_bad")
    return invalid_df.groupBy("batch_id").agg(
        count_distinct("row_id").alias("bad_rows")
    )


def reading_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Return per-field error flags for each invalid reading."""
    invalid_df = validate_readings(raw_df).filter("is_bad")
    return invalid_df.select(
        "row_id",
        "batch_id",
        bad_id(col("station_id")).alias("bad_id"),
        (~fits_whole_mm(col("value_mm"))).alias("bad_value"),
        col("reading_ts").isNull().alias("bad_time"),
    ).distinct()


def station_batch_violations(raw_df: DataFrame) -> DataFrame:
    """Return each station batch's violation count per constraint, and whether it would load."""
    violations = {
        "bad_ids": bad_id(col("station_id")),
        "bad_names": col("station_name").isNull(),
        "bad_coordinates": bad_coordinates(col("coordinates")),
    }
    flagged_df = (
        raw_df.withColumns(violations)
        .select("row_id", "batch_id", *violations)
        .distinct()
    )
    batch_counts = flagged_df.groupBy("batch_id").agg(
        count("*").alias("row_count"),
        *(count_if(name).alias(name) for name in violations)
    )
    return batch_counts.withColumn("accepted", greatest(*violations) == 0)
