"""DuckDB SQL equivalents of the quality checks for incoming batches, stored tables and gauges."""

from rainledger.queries.common_sql import (
    BAD_ID,
    BAD_READING,
    BAD_STATION,
    BAD_VALUE,
    DELIVERED_READINGS_CTES,
    LISTINGS_CTE,
    daily,
    local_date_sql,
    local_hour_sql,
    monthly_alert_ctes,
    month_of,
    local_time_sql,
)

READING_VALIDATION = f"""
    WITH {DELIVERED_READINGS_CTES}
    SELECT row_id, batch_id, {BAD_ID} AS bad_id, {BAD_VALUE} AS bad_value,
           reading_ts IS NULL AS bad_time
    FROM delivered WHERE {BAD_READING}
"""

STATION_VALIDATION = f"""
    WITH {LISTINGS_CTE}
    SELECT batch_id, count(*) AS row_count, count(*) FILTER ({BAD_ID}) AS bad_ids,
           count(*) FILTER (station_name IS NULL) AS bad_names,
           count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS bad_coordinates,
           NOT bool_or({BAD_STATION}) AS accepted
    FROM listings GROUP BY batch_id
"""

LOAD_AUDIT = f"""
    WITH {DELIVERED_READINGS_CTES},
    fates AS (
        SELECT row_id,
               CASE WHEN stored.value_mm IS NOT NULL THEN 'stored'
                    WHEN row_number() OVER same_key = 1 THEN 'inserted'
                    ELSE 'repeated' END AS fate,
               round(accepted.value_mm)
                   <> coalesce(stored.value_mm, round(first(accepted.value_mm) OVER same_key))
                   AS differs
        FROM accepted LEFT JOIN gauge_readings stored USING (station_id, reading_ts)
        WINDOW same_key AS (PARTITION BY station_id, reading_ts ORDER BY row_id)
    )
    SELECT batch_id, count(*) AS row_count, count(*) FILTER (fate IS NULL) AS rejected,
           count(*) FILTER (fate = 'stored') AS already_stored,
           count(*) FILTER (fate = 'inserted') AS inserted,
           count(*) FILTER (fate = 'repeated') AS repeated,
           count(*) FILTER (differs) AS conflicting
    FROM delivered LEFT JOIN fates USING (row_id) GROUP BY batch_id
"""

ROUNDING_LOSS = f"""
    WITH {DELIVERED_READINGS_CTES}
    SELECT station_id, {local_date_sql("reading_ts")} AS local_day, count(*) AS readings,
           fsum(value_mm) AS raw_mm, sum(round(value_mm))::BIGINT AS rounded_mm,
           count(*) FILTER (value_mm > 0 AND round(value_mm) = 0) AS vanished
    FROM first_valid GROUP BY ALL
"""

HOURLY_RECONCILIATION = f"""
    WITH sums AS (
        SELECT station_id, {local_hour_sql("reading_ts")} AS hour_ts, sum(value_mm)::BIGINT AS reading_mm
        FROM gauge_readings GROUP BY ALL
    ),
    covered AS (SELECT DISTINCT station_id, {local_date_sql("hour_ts")} AS local_day FROM sums),
    stored AS (
        FROM (SELECT *, {local_date_sql("hour_ts")} AS local_day FROM hourly_totals)
        SEMI JOIN covered USING (station_id, local_day)
    )
    SELECT station_id, hour_ts, reading_mm, value_mm AS stored_mm,
           CASE WHEN value_mm IS NULL THEN 'missing' WHEN reading_mm IS NULL THEN 'orphan'
                ELSE 'stale' END AS problem
    FROM sums FULL JOIN stored USING (station_id, hour_ts)
    WHERE reading_mm IS DISTINCT FROM value_mm
"""

BACKFILL_PLAN = f"""
    WITH {daily()}
    SELECT station_id, local_day + 1 AS start_day,
           lead(local_day) OVER (PARTITION BY station_id ORDER BY local_day) - 1 AS end_day,
           (end_day - local_day)::INT AS missing_days
    FROM daily QUALIFY missing_days > 0
"""

ARRIVAL_LATENESS = f"""
    WITH delays AS (
        SELECT station_id,
               floor((epoch_us(extraction_ts) - epoch_us(reading_ts)) / 1e6)::BIGINT AS delay,
               {local_date_sql("extraction_ts")} - {local_date_sql("reading_ts")} > 1 AS is_late
        FROM gauge_readings
    )
    SELECT station_id, count(*) AS readings,
           list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
           list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_s,
           max(delay) AS max_delay_s, count(*) FILTER (is_late) AS late_readings
    FROM delays GROUP BY station_id
"""

STATION_REGISTRY_AUDIT = """
    WITH sightings AS (
        SELECT station_id, 'reading' AS kind, reading_ts AS instant FROM gauge_readings
        UNION ALL SELECT station_id, 'hour', hour_ts FROM hourly_totals
        UNION ALL SELECT station_id, 'station', NULL FROM stations
    )
    SELECT station_id, bool_or(kind = 'station') AS registered,
           count(*) FILTER (kind = 'reading') AS readings, count(*) FILTER (kind = 'hour') AS hours,
           min(instant) AS first_ts, max(instant) AS last_ts
    FROM sightings GROUP BY station_id
"""

READING_GAPS = """
    SELECT station_id, reading_ts AS gap_start,
           lead(reading_ts) OVER (PARTITION BY station_id ORDER BY reading_ts) AS gap_end,
           (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM gauge_readings QUALIFY epoch_us(gap_end) - epoch_us(gap_start) > 300000000
"""

DAILY_COMPLETENESS = f"""
    WITH hours AS (
        SELECT station_id, {local_hour_sql("reading_ts")} AS hour_ts, count(*) AS readings,
               count(DISTINCT minute({local_time_sql("reading_ts")}) // 5) AS slots
        FROM gauge_readings GROUP BY ALL
    )
    SELECT station_id, {local_date_sql("hour_ts")} AS local_day, sum(readings)::BIGINT AS readings,
           sum(slots)::INT AS slots_filled, sum(slots) / 288 AS completeness,
           (count(*) FILTER (slots = 12))::INT AS full_hours
    FROM hours GROUP BY 1, 2
"""

SENSOR_FAULT_FLAGS = """
    WITH marked AS (
        SELECT *, coalesce(
                   value_mm <> lag(value_mm) OVER station
                   OR epoch_us(reading_ts) - epoch_us(lag(reading_ts) OVER station) > 300000000,
                   true) AS starts_run
        FROM gauge_readings WINDOW station AS (PARTITION BY station_id ORDER BY reading_ts)
    ),
    runs AS (
        SELECT *, sum(starts_run::INT) OVER (PARTITION BY station_id ORDER BY reading_ts) AS run
        FROM marked
    )
    SELECT station_id, reading_ts, value_mm, value_mm < 0 AS is_negative, value_mm > 50 AS is_spike,
           value_mm > 0 AND count(*) OVER (PARTITION BY station_id, run) >= 12 AS is_stuck
    FROM runs QUALIFY is_negative OR is_spike OR is_stuck
"""

STATION_CHANGE_HISTORY = f"""
    WITH {LISTINGS_CTE},
    starts AS (
        FROM listings WHERE NOT {BAD_STATION}
        QUALIFY (station_name, latitude, longitude) IS DISTINCT FROM
            lag((station_name, latitude, longitude))
                OVER (PARTITION BY station_id ORDER BY received_at, row_id)
    )
    SELECT station_id, (row_number() OVER station)::INT AS version_no,
           station_name, latitude, longitude,
           received_at AS valid_from, lead(received_at) OVER station AS valid_to
    FROM starts WINDOW station AS (PARTITION BY station_id ORDER BY received_at, row_id)
"""

TOTALS_BY_STATION_SITE = f"""
    WITH {LISTINGS_CTE},
    sites AS (
        FROM listings WHERE NOT {BAD_STATION}
        QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, received_at)
    )
    SELECT r.station_id, min(reading_ts) AS first_ts, max(reading_ts) AS last_ts,
           latitude, longitude, count(*) AS readings, sum(value_mm)::BIGINT AS total_mm
    FROM gauge_readings r
    ASOF LEFT JOIN sites ON sites.station_id = r.station_id AND reading_ts >= received_at
    GROUP BY ALL
"""

DUPLICATE_GAUGES = f"""
    WITH days AS (
        SELECT station_id, {local_date_sql("reading_ts")} AS day,
               list((reading_ts, value_mm) ORDER BY reading_ts) FILTER (value_mm > 0) AS rain
        FROM gauge_readings GROUP BY ALL
    ),
    matched AS (
        SELECT DISTINCT station_id, min(station_id) OVER (PARTITION BY rain) AS twin_id
        FROM days WHERE rain IS NOT NULL
    )
    SELECT one.station_id, twin_id, count(coalesce(one.rain, twin.rain)) AS rainy_days,
           count(*) FILTER (one.rain = twin.rain) AS identical_days
    FROM matched JOIN days one USING (station_id)
         JOIN days twin ON twin.station_id = twin_id AND twin.day = one.day
    WHERE one.station_id <> twin_id
    GROUP BY ALL HAVING identical_days > 1 AND 2 * identical_days > rainy_days
"""

ALERT_FAULT_CHECK = f"""
    WITH {monthly_alert_ctes("2025-05-01")},
    faults AS ({SENSOR_FAULT_FLAGS}),
    sums AS (
        SELECT station_id, sum(gauge_readings.value_mm)::BIGINT AS total_value,
               sum(faults.value_mm)::BIGINT AS fault_mm
        FROM gauge_readings LEFT JOIN faults USING (station_id, reading_ts)
        WHERE {month_of("reading_ts")} = DATE '2025-05-01' GROUP BY ALL
    )
    SELECT *, CASE WHEN station_id NOT IN (SELECT station_id FROM stations) THEN 'unknown_station'
                   WHEN avg_value IS NULL THEN 'no_history'
                   WHEN total_value - fault_mm > avg_value
                       THEN if(total_value > avg_value, 'sound_alert', 'missed_alert')
                   ELSE if(total_value > avg_value, 'false_alert', 'no_alert') END AS verdict
    FROM sums LEFT JOIN averages USING (station_id) WHERE fault_mm IS NOT NULL
"""
