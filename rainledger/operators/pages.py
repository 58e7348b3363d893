"""Parse, validate and flatten feed responses, decoding each body only once."""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    get,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StringType

from rainledger import schemas
from rainledger.functions.constraints import bad_reading, bad_station
from rainledger.functions.parsing import parse_instant
from rainledger.workspace import materialize

HTTP_OK = 200

# Lineage of a flattened row. The page and position columns together define the load order.
PAGE_LINEAGE_COLUMNS = ("feed_id", "feed_date", "pull_id", "page_id")
READING_POSITION_COLUMNS = ("group_no", "entry_no")
STATION_POSITION_COLUMNS = ("entry_no",)

# from_json ignores trailing content after the first value. To detect it, each body is wrapped in a
# two-element array with a sentinel as the second element. Both use a random field name that a body
# cannot spoof, so the sentinel is only found after exactly one complete JSON value.
_SENTINEL_FIELD = f"seal_{secrets.token_hex(8)}"
_ENVELOPE_SCHEMA = schemas.build_schema(
    **{
        _SENTINEL_FIELD: ArrayType(
            schemas.extend_schema(schemas.FEED_BODY, **{_SENTINEL_FIELD: BooleanType()})
        )
    },
    malformed=StringType(),
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per ``page_id``. Rows with the same id are exact duplicates."""
    return pages.dropDuplicates(["page_id"])


def deduplicate_raw_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages with bodies, applying :func:`deduplicate_pages` only to repeated ids."""
    duplicate_ids = materialize(
        pages.groupBy("page_id").count().filter(col("count") > 1)
    )
    unique, duplicates = (
        pages.join(duplicate_ids, "page_id", how) for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(deduplicate_pages(duplicates))


def decode_pages(pages: DataFrame) -> DataFrame:
    """Parse each body into ``readings``, ``stations`` and ``next_token``, and add ``problem``.

    ``problem`` is null for a valid page. Otherwise it names the first failed check: ``status``,
    ``json``, ``no_readings`` or ``no_stations``.
    """
    wrapped_body = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['),
        "body",
        lit(f',{{"{_SENTINEL_FIELD}":true}}]}}'),
    )
    # The generator stops Catalyst from inlining from_json into every filter that uses its result.
    envelope = explode(
        array(from_json(wrapped_body, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS))
    )
    elements = col("envelope")[_SENTINEL_FIELD]
    document = get(elements, 0)
    data = document["data"]
    is_single_object = (
        col("envelope.malformed").isNull()
        & get(elements, 1)[_SENTINEL_FIELD].isNotNull()
        & document.isNotNull()
    )
    problem = (
        when(~col("http_status").eqNullSafe(HTTP_OK), "status")
        .when(~is_single_object, "json")
        .when(data["readings"].isNull(), "no_readings")
        .when(data["stations"].isNull(), "no_stations")
    )
    return pages.withColumn("envelope", envelope).select(
        *pages.columns,
        problem.alias("problem"),
        data["paginationToken"].alias("next_token"),
        transform(data["readings"], _parse_reading_group).alias("readings"),
        data["stations"].alias("stations"),
    )


def _parse_reading_group(group: Column) -> Column:
    return struct(
        parse_instant(group["timestamp"]).alias("reading_ts"),
        coalesce(group["data"], array()).alias("entries"),
    )


def get_valid_pages(pages: DataFrame) -> DataFrame:
    """Decode pages and return those with a null ``problem``."""
    return decode_pages(pages).filter(col("problem").isNull())


def get_invalid_pages(pages: DataFrame) -> DataFrame:
    """Return failed or unparseable pages with their original columns and a ``reason``."""
    invalid_pages = decode_pages(pages).filter(col("problem").isNotNull())
    return invalid_pages.select(*pages.columns, col("problem").alias("reason"))


def validate_pages(pages: DataFrame) -> DataFrame:
    """Decode pages, flag those with an invalid reading or station, and drop the raw body."""

    def has_bad_reading(group: Column) -> Column:
        return exists(
            group["entries"],
            lambda entry: bad_reading(
                entry["stationId"], entry["value"], group["reading_ts"]
            ),
        )

    def is_bad_station(station: Column) -> Column:
        return bad_station(station["id"], station["name"], station["location"])

    flags = {
        "has_bad_reading": exists("readings", has_bad_reading).eqNullSafe(True),
        "has_bad_station": exists("stations", is_bad_station).eqNullSafe(True),
    }
    return decode_pages(pages).withColumns(flags).drop("body")


def flatten_readings(decoded_pages: DataFrame) -> DataFrame:
    """Explode pages to one row per reading with lineage and position, unrounded and unvalidated."""
    groups = decoded_pages.select(
        *PAGE_LINEAGE_COLUMNS, posexplode("readings").alias("group_no", "group")
    )
    entries = groups.select(
        *PAGE_LINEAGE_COLUMNS,
        "group_no",
        "group.reading_ts",
        posexplode("group.entries").alias("entry_no", "entry"),
    )
    return entries.select(
        *PAGE_LINEAGE_COLUMNS,
        *READING_POSITION_COLUMNS,
        col("entry.stationId").alias("station_id"),
        col("entry.value").alias("value_mm"),
        "reading_ts",
    )


def flatten_stations(decoded_pages: DataFrame) -> DataFrame:
    """Explode pages to one unvalidated row per listed station, with lineage and position."""
    entries = decoded_pages.select(
        *PAGE_LINEAGE_COLUMNS, posexplode("stations").alias("entry_no", "entry")
    )
    return entries.select(
        *PAGE_LINEAGE_COLUMNS,
        *STATION_POSITION_COLUMNS,
        col("entry.id").alias("station_id"),
        col("entry.deviceId").alias("device_id"),
        col("entry.name").alias("station_name"),
        "entry.location.latitude",
        "entry.location.longitude",
    )


def compute_page_stats(pages: DataFrame) -> DataFrame:
    """Compute the reading count, station count and time range of each valid page."""
    return compute_decoded_page_stats(get_valid_pages(pages))


def compute_decoded_page_stats(valid_pages: DataFrame) -> DataFrame:
    """Compute the same statistics as :func:`compute_page_stats` for already decoded pages."""
    reading_count = aggregate(
        "readings", lit(0).cast("long"), lambda acc, group: acc + size(group["entries"])
    )
    timestamps = transform(
        "readings", lambda group: when(size(group["entries"]) > 0, group["reading_ts"])
    )
    stats = valid_pages.select(
        *PAGE_LINEAGE_COLUMNS,
        reading_count.alias("reading_count"),
        size("stations").cast("long").alias("station_count"),
        array_min(timestamps).alias("first_ts"),
        array_max(timestamps).alias("last_ts"),
    )
    return deduplicate_pages(stats)
