"""DuckDB SQL for the rainfall intensity and climate queries."""

from rainledger.queries.common_sql import NON_NEGATIVE_VALUE_MM, daily, monthly

ROLLING_ACCUMULATIONS = """
    SELECT station_id, hour_ts,
           (sum(value_mm) OVER (station RANGE 2 PRECEDING))::BIGINT AS sum_3h_mm,
           (sum(value_mm) OVER (station RANGE 23 PRECEDING))::BIGINT AS sum_24h_mm,
           (sum(value_mm) OVER (station RANGE 71 PRECEDING))::BIGINT AS sum_72h_mm
    FROM hourly_totals
    WINDOW station AS (PARTITION BY station_id ORDER BY epoch_us(hour_ts) // 3600000000)
"""

RAIN_EVENTS = """
    WITH wet AS (
        SELECT *, (epoch_us(hour_ts) - epoch_us(lag(hour_ts) OVER station)) // 3600000000 - 1 AS dry
        FROM hourly_totals WHERE value_mm > 0
        WINDOW station AS (PARTITION BY station_id ORDER BY hour_ts)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (dry >= 6)
                      OVER (PARTITION BY station_id ORDER BY hour_ts) AS event_no
        FROM wet
    )
    SELECT station_id, min(hour_ts) AS start_ts, max(hour_ts) + INTERVAL 1 HOUR AS end_ts,
           count(*) AS wet_hours, sum(value_mm)::BIGINT AS total_mm, max(value_mm) AS peak_mm,
           first(dry ORDER BY hour_ts) AS dry_hours_before
    FROM numbered GROUP BY station_id, event_no
"""

PEAK_INTENSITY = f"""
    WITH spans AS (
        SELECT station_id, duration_min, reading_ts,
               sum({NON_NEGATIVE_VALUE_MM}) OVER (
                   PARTITION BY station_id, duration_min ORDER BY epoch_us(reading_ts)
                   RANGE duration_min::BIGINT * 60000000 - 1 PRECEDING) AS depth
        FROM (SELECT *, unnest([15, 60, 360, 1440]) AS duration_min FROM gauge_readings)
    )
    SELECT station_id, duration_min, max(depth)::BIGINT AS peak_mm,
           first(reading_ts ORDER BY depth DESC, reading_ts) AS end_ts
    FROM spans GROUP BY ALL
"""

WET_DRY_SPELLS = f"""
    WITH {daily()},
    marked AS (
        SELECT *, total_mm >= 1 AS is_wet,
               local_day - lag(local_day) OVER station > 1
                   OR is_wet <> (lag(total_mm) OVER station >= 1) AS breaks
        FROM daily WINDOW station AS (PARTITION BY station_id ORDER BY local_day)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (breaks)
                      OVER (PARTITION BY station_id ORDER BY local_day) AS spell_no
        FROM marked
    )
    SELECT station_id, min(local_day) AS start_day, max(local_day) AS end_day, is_wet,
           count(*)::INT AS spell_days, sum(total_mm)::BIGINT AS total_mm
    FROM numbered GROUP BY station_id, spell_no, is_wet HAVING count(*) >= 3
"""

SOIL_WETNESS_INDEX = f"""
    WITH RECURSIVE {daily(NON_NEGATIVE_VALUE_MM)},
    spans AS (
        SELECT station_id, min(local_day) AS first_day, max(local_day) AS last_day
        FROM daily GROUP BY ALL
    ),
    ground AS (
        SELECT station_id, last_day, first_day - 1 AS local_day, NULL::BIGINT AS rain_mm,
               0::DOUBLE AS wetness_mm
        FROM spans
        UNION ALL
        SELECT ground.station_id, last_day, ground.local_day + 1, coalesce(total_mm, 0),
               least(150, coalesce(total_mm, 0) + 0.9 * wetness_mm)
        FROM ground LEFT JOIN daily
          ON daily.station_id = ground.station_id AND daily.local_day = ground.local_day + 1
        WHERE ground.local_day < last_day
    )
    SELECT station_id, local_day, rain_mm, wetness_mm FROM ground WHERE rain_mm IS NOT NULL
"""

ANNUAL_EXTREMES = f"""
    WITH {daily(NON_NEGATIVE_VALUE_MM)},
    days AS (
        SELECT *, sum(total_mm) OVER (
                      PARTITION BY station_id ORDER BY local_day RANGE INTERVAL 4 DAYS PRECEDING
                  ) AS five_days
        FROM daily
    )
    SELECT station_id, year(local_day)::INT AS year_no, count(*)::INT AS observed_days,
           (count(*) FILTER (total_mm >= 1))::INT AS wet_days,
           (count(*) FILTER (total_mm >= 20))::INT AS heavy_days,
           max(total_mm) AS max_1day_mm, max(five_days)::BIGINT AS max_5day_mm,
           avg(total_mm) FILTER (total_mm >= 1) AS wet_day_mean_mm
    FROM days GROUP BY 1, 2
"""

SEASONAL_TREND = f"""
    WITH {monthly()},
    slopes AS (
        SELECT late.station_id,
               (late.total_mm - early.total_mm) / (year(late.month_start) - year(early.month_start))
                   AS slope
        FROM monthly late JOIN monthly early
          ON early.station_id = late.station_id AND early.month_start < late.month_start
         AND month(early.month_start) = month(late.month_start)
        WHERE late.month_start < DATE '2025-05-01'
    )
    SELECT station_id, count(*) AS pairs, sum(sign(slope))::BIGINT AS kendall_s,
           median(slope) AS slope_mm_per_year
    FROM slopes GROUP BY ALL
"""

RETURN_LEVELS = f"""
    WITH {daily(NON_NEGATIVE_VALUE_MM)},
    maxima AS (
        SELECT station_id, max(total_mm) AS max_mm FROM daily
        GROUP BY station_id, year(local_day) HAVING count(DISTINCT month(local_day)) = 12
    ),
    fits AS (
        SELECT station_id, count(*)::INT AS years, stddev_samp(max_mm) * sqrt(6) / pi() AS scale_mm,
               avg(max_mm) - 0.5772156649 * scale_mm AS location_mm
        FROM maxima GROUP BY station_id HAVING count(*) >= 3
    )
    SELECT station_id, years, location_mm, scale_mm,
           location_mm - scale_mm * ln(-ln(1 - 1 / 10)) AS level_10y_mm,
           location_mm - scale_mm * ln(-ln(1 - 1 / 50)) AS level_50y_mm
    FROM fits
"""
