"""Explicit schemas for the raw inputs and stored tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**fields: DataType) -> StructType:
    """Build a ``StructType`` from the given fields, preserving their order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with the given fields appended."""
    return StructType(schema.fields + build_schema(**fields).fields)


COORDINATES = build_schema(latitude=DoubleType(), longitude=DoubleType())

# JSON response body of a feed. Fields are matched by name, and unknown fields are ignored.
FEED_STATION = build_schema(
    id=StringType(), deviceId=StringType(), name=StringType(), location=COORDINATES
)
FEED_READING_GROUP = build_schema(
    timestamp=StringType(),
    data=ArrayType(build_schema(stationId=StringType(), value=DoubleType())),
)
FEED_BODY = build_schema(
    data=build_schema(
        stations=ArrayType(FEED_STATION),
        readings=ArrayType(FEED_READING_GROUP),
        paginationToken=StringType(),
    )
)

FEEDS = build_schema(feed_id=LongType(), endpoint=StringType())

FEED_PAGES = build_schema(
    page_id=LongType(),
    pull_id=LongType(),
    feed_id=LongType(),
    feed_date=DateType(),
    request_token=StringType(),
    http_status=IntegerType(),
    fetched_at=TimestampType(),
    body=StringType(),
)

INCOMING_READINGS = build_schema(
    row_id=LongType(),
    batch_id=LongType(),
    station_id=StringType(),
    value_mm=DoubleType(),
    time_text=StringType(),
    received_at=TimestampType(),
)

INCOMING_STATIONS = build_schema(
    row_id=LongType(),
    batch_id=LongType(),
    station_id=StringType(),
    device_id=StringType(),
    station_name=StringType(),
    coordinates=COORDINATES,
    received_at=TimestampType(),
)

RUN_REQUESTS = build_schema(
    request_id=LongType(),
    feed_id=LongType(),
    run_kind=StringType(),
    endpoint=StringType(),
    triggered_at=TimestampType(),
    start_text=StringType(),
    end_text=StringType(),
)

READING = build_schema(
    station_id=StringType(), reading_ts=TimestampType(), value_mm=IntegerType()
)

GAUGE_READINGS = extend_schema(READING, extraction_ts=TimestampType())

HOURLY_TOTALS = build_schema(
    station_id=StringType(),
    hour_ts=TimestampType(),
    value_mm=IntegerType(),
    updated_at=TimestampType(),
)

STATIONS = build_schema(
    station_id=StringType(),
    station_name=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    extraction_ts=TimestampType(),
)

BASELINE = build_schema(
    station_id=StringType(),
    month_no=IntegerType(),
    avg_value=DecimalType(38, 18),
    updated_at=TimestampType(),
)

DIGEST = build_schema(
    subject=StringType(),
    body_text=StringType(),
    body_html=StringType(),
    log_text=StringType(),
    n_alerts=LongType(),
)

OUTBOX = extend_schema(DIGEST, checked_day=DateType())

QUARANTINED_PAGES = extend_schema(FEED_PAGES, reason=StringType())

SKIPPED_PAGES = build_schema(
    page_id=LongType(), feed_id=LongType(), feed_date=DateType(), reason=StringType()
)

REJECTED_PULLS = build_schema(
    pull_id=LongType(), feed_id=LongType(), feed_date=DateType(), reason=StringType()
)

REJECTED_BATCHES = build_schema(
    table_name=StringType(), batch_id=LongType(), bad_rows=LongType()
)

FETCH_FAILURES = build_schema(
    pull_id=LongType(),
    feed_id=LongType(),
    feed_date=DateType(),
    attempt=IntegerType(),
    good_pages=LongType(),
    date_url=StringType(),
    next_token=StringType(),
    reason=StringType(),
    http_status=IntegerType(),
    error_body=StringType(),
)

RUN_LOG = build_schema(
    run_kind=StringType(),
    run_time=TimestampType(),
    feed_date=DateType(),
    readings=LongType(),
    stations=LongType(),
    first_ts=TimestampType(),
    last_ts=TimestampType(),
    new_readings=LongType(),
    rejected_pulls=LongType(),
    n_alerts=LongType(),
)
