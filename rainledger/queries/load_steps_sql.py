"""DuckDB SQL equivalents of the individual load steps."""

from rainledger.queries.common_sql import (
    BAD_READING,
    BAD_STATION,
    DELIVERED_READINGS_CTES,
    LISTINGS_CTE,
    MANUAL_RUN_TIME,
    PAGES_CTES,
    local_date_sql,
    hourly_rollup_ctes,
    parse_timestamp_sql,
    monthly,
)
from rainledger.queries.feeds_sql import FETCH_OUTCOMES_CTES, PULL_VERDICTS
from rainledger.queries.streams_sql import STREAMED_READINGS

_LINEAGE_COLUMNS = "feed_id, feed_date, pull_id, page_id"

FEED_SCAN = f"""
    WITH {FETCH_OUTCOMES_CTES},
    made AS (
        SELECT tried.* FROM tried JOIN outcomes USING (feed_id, feed_date) WHERE attempt <= attempts
    ),
    first_pages AS (
        SELECT pull_id, http_status, body FROM decoded
        QUALIFY page_id = min(page_id) OVER (PARTITION BY pull_id) AND request_token IS NULL
    )
    SELECT feed_id, feed_date, attempt::INT AS attempt_no, '?date=' || feed_date AS request_url,
           http_status, body
    FROM made LEFT JOIN first_pages USING (pull_id)
"""

FEED_PAGINATE = f"""
    WITH {FETCH_OUTCOMES_CTES}
    SELECT feed_id, feed_date, page_id, count(*) OVER (PARTITION BY pull_id) - 1 AS page_no,
           concat_ws('&paginationToken=', '?date=' || feed_date, url_encode(request_token))
               AS request_url
    FROM decoded SEMI JOIN outcomes USING (pull_id) QUALIFY next_token IS NULL
"""

JSON_EXTRACT = f"""
    WITH {PAGES_CTES}
    SELECT page_id, next_token, len(readings)::INT AS reading_groups
    FROM decoded WHERE problem IS NULL
"""

READINGS_FLATTEN = f"""
    WITH {PAGES_CTES}
    SELECT {_LINEAGE_COLUMNS}, group_no, entry_no, station_id, value_mm, reading_ts FROM page_readings
"""

STATIONS_FLATTEN = f"""
    WITH {PAGES_CTES}
    SELECT {_LINEAGE_COLUMNS}, entry_no, station_id, device_id, station_name, latitude, longitude
    FROM page_stations
"""

STATIONS_DROP_DEVICE = f"""
    SELECT DISTINCT station_id, station_name, latitude, longitude FROM ({STATIONS_FLATTEN})
"""

PAGES_UNION_ALL = f"""
    SELECT *, row_number() OVER (ORDER BY feed_date, page_id, entry_no) AS load_position
    FROM ({STATIONS_FLATTEN})
"""

PAGE_READING_STATS = f"""
    WITH {PAGES_CTES}
    SELECT {_LINEAGE_COLUMNS}, count(entry_no) AS reading_count,
           min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
    FROM decoded LEFT JOIN page_readings USING ({_LINEAGE_COLUMNS}) WHERE problem IS NULL GROUP BY ALL
"""

PAGE_STATION_COUNT = f"""
    WITH {PAGES_CTES}
    SELECT {_LINEAGE_COLUMNS}, len(stations) AS station_count FROM decoded WHERE problem IS NULL
"""

ROW_CONSTRAINTS = PULL_VERDICTS

TIMESTAMP_PARSE = f"""
    SELECT row_id, time_text, {parse_timestamp_sql("time_text")} AS reading_ts FROM incoming_readings
"""

VALUE_TO_INTEGER = """
    SELECT row_id, value_mm, TRY_CAST(round(value_mm) AS INT) AS stored_mm FROM incoming_readings
"""

DEDUPE_FIRST_WINS = f"""
    WITH {DELIVERED_READINGS_CTES}
    SELECT station_id, reading_ts, value_mm, row_id FROM first_valid
"""

ANTI_JOIN_NEW_KEYS = f"""
    SELECT station_id, reading_ts, value_mm, row_id
    FROM (SELECT *, {parse_timestamp_sql("time_text")} AS reading_ts FROM incoming_readings)
    ANTI JOIN gauge_readings USING (station_id, reading_ts)
    WHERE NOT {BAD_READING}
"""

AUDIT_STAMP = f"""
    WITH {LISTINGS_CTE}
    SELECT station_id, station_name, latitude, longitude, {MANUAL_RUN_TIME} AS extraction_ts
    FROM listings WHERE batch_id NOT IN (SELECT batch_id FROM listings WHERE {BAD_STATION})
    QUALIFY row_id = min(row_id) OVER (PARTITION BY station_id)
"""

TABLE_CREATE = (
    "SELECT station_id, station_name, latitude, longitude, extraction_ts FROM stations"
)

BATCH_APPEND = (
    "SELECT station_id, reading_ts, value_mm, extraction_ts FROM gauge_readings"
)

TABLE_SCAN = "SELECT station_id, hour_ts, value_mm, updated_at FROM hourly_totals"

HOURLY_UPSERT = (
    f"WITH {hourly_rollup_ctes('gauge_readings', 'IS NOT NULL')} FROM all_hours"
)

BASELINE_SNAPSHOT = f"""
    WITH {monthly()}
    SELECT station_id, month(month_start)::INT AS month_no, avg(total_mm) AS avg_value,
           {MANUAL_RUN_TIME} AS updated_at
    FROM monthly WHERE month_start < DATE '2025-04-01' GROUP BY 1, 2
"""

PARAMETERIZED_QUERY = f"""
    SELECT station_id, {local_date_sql("reading_ts")} AS local_day, count(*) AS wet_readings
    FROM gauge_readings WHERE local_day >= DATE '2025-05-01' AND value_mm >= 1 GROUP BY ALL
"""

INCREMENTAL_INGEST = f"WITH {STREAMED_READINGS} FROM all_readings"
