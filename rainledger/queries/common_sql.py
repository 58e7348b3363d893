"""DuckDB SQL fragments shared by several queries.

The SQL favours simplicity over speed: it sorts all rows per station and compares all pairs, so
it validates the Spark plans independently instead of duplicating their logic.
"""

MANUAL_RUN_TIME = "TIMESTAMPTZ '2025-06-06 00:00:00+00'"


def local_time_sql(ts_expr: str) -> str:
    """Return SQL that converts a timestamp to local wall-clock time."""
    return f"timezone('Asia/Singapore', {ts_expr})"


def local_date_sql(ts_expr: str) -> str:
    """Return SQL for the local date of a timestamp."""
    return f"CAST({local_time_sql(ts_expr)} AS DATE)"


def month_of(ts_expr: str) -> str:
    """Return SQL for the first day of a timestamp's local month."""
    return f"CAST(date_trunc('month', {local_time_sql(ts_expr)}) AS DATE)"


def local_hour_sql(ts_expr: str) -> str:
    """Return SQL that truncates a timestamp to the start of its local hour."""
    return f"timezone('Asia/Singapore', date_trunc('hour', {local_time_sql(ts_expr)}))"


def parse_timestamp_sql(text: str) -> str:
    """Return SQL that parses a timestamp string, yielding null if it is invalid."""
    datetime_pattern = r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))"
    return f"""CASE
        WHEN starts_with({text}, '0000') THEN NULL
        WHEN regexp_full_match({text}, '{datetime_pattern}{offset_pattern}') THEN TRY_CAST({text} AS TIMESTAMPTZ)
        WHEN regexp_full_match({text}, '{datetime_pattern}')
            THEN timezone('Asia/Singapore', TRY_CAST({text} AS TIMESTAMP))
    END"""


def parse_date_sql(text: str) -> str:
    """Return SQL that parses a date string, yielding null if it is invalid."""
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') AND NOT starts_with({text}, '0000')
        THEN TRY_CAST({text} AS DATE)
    END"""


def rounded_mean_sql(total: str, count: str, digits: int = 23, places: int = 2) -> str:
    """Return SQL for ``total / count`` as a decimal, rounded half away from zero in integer arithmetic."""
    unscaled_mean = f"sign({total}) * (({2 * 10**places} * abs({total}) + {count}) // (2 * {count}))"
    scale_factor = f"{10**-places:.{places}f}"
    return f"CAST(CAST({unscaled_mean} AS DECIMAL({digits}, 0)) * {scale_factor} AS DECIMAL({digits}, {places}))"


def distance_m_sql(left: str, right: str) -> str:
    """Return SQL for the haversine distance between two relations' coordinates, in whole metres."""
    return f"""CAST(round(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))) AS BIGINT)"""


def daily(value_expr: str = "value_mm") -> str:
    """Build the ``daily`` CTE, which sums ``value_expr`` per station and local day."""
    return f"""daily AS (
        SELECT station_id, {local_date_sql("hour_ts")} AS local_day, sum({value_expr})::BIGINT AS total_mm
        FROM hourly_totals GROUP BY ALL
    )"""


def monthly(value_expr: str = "value_mm", hours: str = "hourly_totals") -> str:
    """Build the ``monthly`` CTE, which sums ``value_expr`` per station and local month."""
    return f"""monthly AS (
        SELECT station_id, {month_of("hour_ts")} AS month_start, sum({value_expr})::BIGINT AS total_mm
        FROM {hours} GROUP BY ALL
    )"""


def monthly_alert_ctes(
    month_start: str, hours: str = "hourly_totals", stations_table: str = "stations"
) -> str:
    """Build the ``monthly`` CTE and one month's ``totals``, ``averages`` and ``alerts`` CTEs."""
    return f"""{monthly(hours=hours)},
    totals AS (
        SELECT station_id, total_mm AS total_value
        FROM monthly WHERE month_start = DATE '{month_start}'
    ),
    averages AS (
        SELECT station_id, {rounded_mean_sql("sum(total_mm)", "count(*)")} AS avg_value
        FROM monthly
        WHERE month_start < DATE '{month_start}'
          AND month(month_start) = month(DATE '{month_start}')
        GROUP BY station_id
    ),
    alerts AS (
        SELECT station_id, station_name AS location, total_value, avg_value
        FROM totals JOIN averages USING (station_id) JOIN {stations_table} USING (station_id)
        WHERE total_value > avg_value
    )"""


def insert_readings_ctes(source_query: str, order_by: str) -> str:
    """Build the ``all_readings`` CTE: existing readings plus the first source row per new key."""
    return f"""all_readings AS (
        SELECT station_id, reading_ts, value_mm, extraction_ts FROM gauge_readings
        UNION ALL
        SELECT station_id, reading_ts, TRY_CAST(round(value_mm) AS INT), {MANUAL_RUN_TIME}
        FROM ({source_query}) ANTI JOIN gauge_readings USING (station_id, reading_ts)
        QUALIFY row_number() OVER (PARTITION BY station_id, reading_ts ORDER BY {order_by}) = 1
    )"""


def insert_stations_ctes(source_query: str, order_by: str) -> str:
    """Build the ``all_stations`` CTE: existing stations plus the first source row per new ID."""
    return f"""all_stations AS (
        SELECT station_id, station_name, latitude, longitude, extraction_ts FROM stations
        UNION ALL
        SELECT station_id, station_name, latitude, longitude, {MANUAL_RUN_TIME}
        FROM ({source_query}) ANTI JOIN stations USING (station_id)
        QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY {order_by}) = 1
    )"""


def hourly_rollup_ctes(readings_table: str, date_predicate: str) -> str:
    """Build the CTEs for ``all_hours``: the hourly table after rolling up the matching dates."""
    return f"""sums AS (
        SELECT station_id, {local_hour_sql("reading_ts")} AS hour_ts, sum(value_mm)::INT AS value_mm
        FROM {readings_table} WHERE {local_date_sql("reading_ts")} {date_predicate} GROUP BY ALL
    ),
    all_hours AS (
        SELECT station_id, hour_ts, coalesce(sums.value_mm, stored.value_mm) AS value_mm,
               coalesce(updated_at, {MANUAL_RUN_TIME}) AS updated_at
        FROM hourly_totals stored FULL JOIN sums USING (station_id, hour_ts)
    )"""


NON_NEGATIVE_VALUE_MM = "greatest(value_mm, 0)"

BAD_ID = "coalesce(length(station_id) > 4, true)"
BAD_VALUE = "NOT coalesce(round(value_mm) BETWEEN -2147483648 AND 2147483647, false)"
BAD_READING = f"({BAD_ID} OR {BAD_VALUE} OR reading_ts IS NULL)"
BAD_STATION = (
    f"({BAD_ID} OR station_name IS NULL OR latitude IS NULL OR longitude IS NULL)"
)

DELIVERED_READINGS_CTES = f"""delivered AS (
        SELECT DISTINCT *, {parse_timestamp_sql("time_text")} AS reading_ts FROM incoming_readings
    ),
    accepted AS (
        FROM delivered WHERE batch_id NOT IN (SELECT batch_id FROM delivered WHERE {BAD_READING})
    ),
    first_valid AS (
        FROM delivered WHERE NOT {BAD_READING}
        QUALIFY row_id = min(row_id) OVER (PARTITION BY station_id, reading_ts)
    )"""

LISTINGS_CTE = """listings AS (
        SELECT DISTINCT row_id, batch_id, received_at, station_id, station_name,
               coordinates.latitude, coordinates.longitude
        FROM incoming_stations
    )"""

_BODY_SCHEMA = """{"data": {
    "stations": [{"id": "VARCHAR", "deviceId": "VARCHAR", "name": "VARCHAR",
                  "location": {"latitude": "DOUBLE", "longitude": "DOUBLE"}}],
    "readings": [{"timestamp": "VARCHAR", "data": [{"stationId": "VARCHAR", "value": "DOUBLE"}]}],
    "paginationToken": "VARCHAR"}}"""

PAGES_CTES = f"""bodies AS (
        SELECT DISTINCT *,
               CASE WHEN json_valid(body) AND regexp_matches(body, '^\\s*[{{]') THEN body END AS doc
        FROM feed_pages
    ),
    decoded AS (
        SELECT * EXCLUDE (data), data.readings, data.stations, data.paginationToken AS next_token,
               CASE WHEN http_status IS DISTINCT FROM 200 THEN 'status'
                    WHEN doc IS NULL THEN 'json'
                    WHEN data.readings IS NULL THEN 'no_readings'
                    WHEN data.stations IS NULL THEN 'no_stations' END AS problem
        FROM (SELECT *, from_json(doc, '{_BODY_SCHEMA}').data AS data FROM bodies)
    ),
    page_groups AS (
        SELECT page_id, pull_id, feed_id, feed_date, unnest(readings) AS item,
               generate_subscripts(readings, 1)::INT - 1 AS group_no
        FROM decoded WHERE problem IS NULL
    ),
    page_readings AS (
        SELECT * EXCLUDE (entry), entry.stationId AS station_id, entry.value AS value_mm
        FROM (
            SELECT * EXCLUDE (item), {parse_timestamp_sql("item.timestamp")} AS reading_ts,
                   unnest(item.data) AS entry,
                   generate_subscripts(item.data, 1)::INT - 1 AS entry_no
            FROM page_groups
        )
    ),
    page_stations AS (
        SELECT * EXCLUDE (entry), entry.id AS station_id, entry.deviceId AS device_id,
               entry.name AS station_name, entry.location.latitude, entry.location.longitude
        FROM (
            SELECT page_id, pull_id, feed_id, feed_date, unnest(stations) AS entry,
                   generate_subscripts(stations, 1)::INT - 1 AS entry_no
            FROM decoded WHERE problem IS NULL
        )
    )"""

PULLS_CTES = f"""{PAGES_CTES},
    links AS (
        SELECT pull_id, feed_id, feed_date,
               problem IS NULL
               AND CASE WHEN row_number() OVER pull = 1 THEN request_token IS NULL
                        ELSE coalesce(request_token = lag(next_token) OVER pull, false) END
               AND (lead(page_id) OVER pull IS NOT NULL OR next_token IS NULL) AS holds
        FROM decoded WINDOW pull AS (PARTITION BY pull_id ORDER BY page_id)
    ),
    pulls AS (
        SELECT pull_id, feed_id, feed_date, bool_and(holds) AS complete FROM links GROUP BY ALL
    ),
    reading_pulls AS (
        FROM pulls
        WHERE complete AND pull_id NOT IN (SELECT pull_id FROM page_readings WHERE {BAD_READING})
    ),
    station_pulls AS (
        FROM reading_pulls
        WHERE pull_id NOT IN (SELECT pull_id FROM page_stations WHERE {BAD_STATION})
    )"""
