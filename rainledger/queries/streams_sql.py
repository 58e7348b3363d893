"""DuckDB SQL batch queries equivalent to the final results of the streaming jobs."""

from rainledger.queries.common_sql import (
    BAD_READING,
    DELIVERED_READINGS_CTES,
    PAGES_CTES,
    local_date_sql,
    local_hour_sql,
    hourly_rollup_ctes,
    month_of,
    monthly,
    insert_readings_ctes,
    rounded_mean_sql,
)

STREAMED_READINGS = f"""{PAGES_CTES},
    accepted AS (
        FROM page_readings
        WHERE page_id NOT IN (SELECT page_id FROM page_readings WHERE {BAD_READING})
    ),
    {insert_readings_ctes("FROM accepted", "page_id, group_no, entry_no")}"""

STREAM_INCREMENTAL_INGEST = f"""
    WITH {STREAMED_READINGS},
    touched AS (SELECT {local_date_sql("reading_ts")} FROM accepted),
    {hourly_rollup_ctes("all_readings", "IN (FROM touched)")}
    SELECT station_id, hour_ts, value_mm FROM all_hours
"""

STREAM_DEDUPLICATED_READINGS = f"""
    WITH {DELIVERED_READINGS_CTES}
    SELECT station_id, reading_ts, round(value_mm)::INT AS value_mm, row_id FROM first_valid
"""

STREAM_HOURLY_TOTALS = f"""
    SELECT station_id, {local_hour_sql("reading_ts")} AS hour_ts, sum(value_mm)::BIGINT AS total_mm,
           count(*) AS readings
    FROM gauge_readings GROUP BY ALL
"""

STREAM_HEAVY_RAIN_WINDOWS = """
    WITH windowed AS (
        SELECT *, to_timestamp(900 * (floor(epoch(reading_ts) / 900) - unnest(range(4))))
                      AS window_start
        FROM gauge_readings WHERE value_mm > 0
    )
    SELECT station_id, window_start, sum(value_mm)::BIGINT AS total_mm, max(value_mm) AS peak_mm
    FROM windowed GROUP BY 1, 2 HAVING total_mm >= 20
"""

STREAM_EXCEEDANCE_ALERTS = f"""
    WITH {monthly()},
    live AS (
        SELECT station_id, {month_of("reading_ts")} AS month_start,
               sum(value_mm)::BIGINT AS total_value
        FROM gauge_readings GROUP BY ALL
    )
    SELECT live.station_id, live.month_start, station_name AS location, total_value,
           {rounded_mean_sql("sum(total_mm)", "count(*)")} AS avg_value
    FROM live JOIN stations USING (station_id) JOIN monthly past
      ON past.station_id = live.station_id AND past.month_start < live.month_start
     AND month(past.month_start) = month(live.month_start)
    GROUP BY 1, 2, 3, 4 HAVING total_value > avg_value
"""

STREAM_SHOWER_SESSIONS = """
    WITH wet AS (
        SELECT *, epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER station) AS pause
        FROM gauge_readings WHERE value_mm > 0
        WINDOW station AS (PARTITION BY station_id ORDER BY reading_ts)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800000000)
                      OVER (PARTITION BY station_id ORDER BY reading_ts) AS shower_no
        FROM wet
    )
    SELECT station_id, min(reading_ts) AS start_ts, max(reading_ts) AS last_ts,
           count(*) AS wet_readings, sum(value_mm)::BIGINT AS total_mm
    FROM numbered GROUP BY station_id, shower_no
"""

STREAM_STATION_LIVENESS = """
    WITH latest AS (
        SELECT station_id, max(reading_ts) AS last_ts, arg_max(value_mm, reading_ts) AS last_mm,
               max(reading_ts) FILTER (value_mm > 0) AS last_wet_ts
        FROM gauge_readings GROUP BY ALL
    )
    SELECT station_id, last_ts, last_mm, last_wet_ts,
           coalesce(last_ts < max(last_ts) OVER () - INTERVAL 6 HOURS, true) AS is_silent
    FROM latest FULL JOIN stations USING (station_id)
"""
