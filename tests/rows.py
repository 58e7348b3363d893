"""Helpers for building small test tables. All stations, names, tokens and addresses are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from zoneinfo import ZoneInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainledger import schemas

SINGAPORE = ZoneInfo("Asia/Singapore")
OLD_TIMESTAMP = datetime(2020, 1, 1, tzinfo=UTC)
RUN_TIME = datetime(2025, 6, 6, tzinfo=UTC)
MAY_DAY = date(2025, 5, 1)

INPUT_TABLES = {
    "feed_pages": schemas.FEED_PAGES,
    "incoming_readings": schemas.INCOMING_READINGS,
    "incoming_stations": schemas.INCOMING_STATIONS,
    "run_requests": schemas.RUN_REQUESTS,
    "gauge_readings": schemas.GAUGE_READINGS,
    "hourly_totals": schemas.HOURLY_TOTALS,
    "stations": schemas.STATIONS,
}


def local(timestamp: str | datetime) -> datetime:
    """Convert a Singapore local time string to UTC. Datetimes are returned unchanged."""
    if isinstance(timestamp, datetime):
        return timestamp
    return datetime.fromisoformat(timestamp).replace(tzinfo=SINGAPORE).astimezone(UTC)


def arrow(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow(schema, rows), schema)


def write_dataset(dataset_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are empty."""
    dataset_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            arrow(schema, tables.get(name, [])), dataset_dir / f"{name}.parquet"
        )
    return str(dataset_dir)


def add_old_timestamp(rows: Iterable[tuple]) -> list[tuple]:
    """Parse the local time in each (station, time, mm) row and append ``OLD_TIMESTAMP``."""
    return [
        (station_id, local(timestamp), value, OLD_TIMESTAMP)
        for station_id, timestamp, value in rows
    ]


def readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schemas.GAUGE_READINGS, add_old_timestamp(rows))


def hours(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schemas.HOURLY_TOTALS, add_old_timestamp(rows))


def stations(
    spark: SparkSession, locations: dict[str, tuple[float, float]]
) -> DataFrame:
    rows = [
        (station_id, f"Gauge {station_id}", *coords, OLD_TIMESTAMP)
        for station_id, coords in locations.items()
    ]
    return make_df(spark, schemas.STATIONS, rows)


def make_incoming_readings(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build incoming readings from (row id, batch id, station, mm, timestamp string) tuples."""
    return make_df(
        spark, schemas.INCOMING_READINGS, [(*row, OLD_TIMESTAMP) for row in rows]
    )


def make_feed_station(
    station_id: str | None, name: str | None, latitude=1.3, longitude=103.8
) -> dict:
    location = {"latitude": latitude, "longitude": longitude}
    return {
        "id": station_id,
        "deviceId": station_id,
        "name": name,
        "location": location,
    }


def body(
    readings_by_time: dict | None = None,
    listing: Sequence[dict] = (),
    token: str | None = None,
) -> str:
    """Build a feed page's JSON body from ``{timestamp string: {station: mm}}``."""
    reading_groups = [
        {
            "timestamp": timestamp,
            "data": [
                {"stationId": station_id, "value": mm}
                for station_id, mm in values.items()
            ],
        }
        for timestamp, values in (readings_by_time or {}).items()
    ]
    return json.dumps(
        {
            "data": {
                "stations": listing,
                "readings": reading_groups,
                "paginationToken": token,
            }
        }
    )


def make_page(
    page_id,
    response_body,
    pull_id=1,
    request_token=None,
    status=200,
    feed_id=1,
    day=MAY_DAY,
) -> tuple:
    return (
        page_id,
        pull_id,
        feed_id,
        day,
        request_token,
        status,
        OLD_TIMESTAMP,
        response_body,
    )


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, schemas.FEED_PAGES, rows)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    return [
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Return the result of :func:`collect_tuples`, sorted with nulls first."""
    return sorted(
        collect_tuples(df, *columns), key=lambda row: [(v is not None, v) for v in row]
    )
