"""DuckDB SQL queries for alerts, monthly comparisons and dashboard tables."""

from rainledger.queries.common_sql import (
    daily,
    local_date_sql,
    monthly_alert_ctes,
    monthly,
    rounded_mean_sql,
    local_time_sql,
)

APRIL_CHECK = monthly_alert_ctes("2025-04-01")

EXCEEDANCE_ALERTS = f"""
    WITH {APRIL_CHECK}
    SELECT *, row_number() OVER (ORDER BY total_value DESC, station_id) AS alert_no FROM alerts
"""

RENDERED_ALERTS = f"""rendered AS (
        SELECT *,
               ['Station ID: ' || station_id,
                'Location: ' || location,
                'Cumulative Rainfall: ' || total_value || 'mm',
                'Historical Monthly Avg: ' || avg_value || 'mm'] AS fields,
               array_to_string(fields, chr(10)) || chr(10) AS text_block,
               array_to_string(fields, '; ') || ';' AS log_line
        FROM ({EXCEEDANCE_ALERTS})
    )"""

ALERT_DIGEST = f"""
    WITH {RENDERED_ALERTS}
    SELECT '🚨 Rainfall Alert: Station(s) Exceeding Monthly Average in April, 2025' AS subject,
           'The following station(s) exceeded the monthly average rainfall in April, 2025:'
               || chr(10) || chr(10)
               || string_agg(text_block, chr(10) ORDER BY alert_no) AS body_text,
           replace(body_text, chr(10), '<br>') AS body_html,
           string_agg(log_line, chr(10) ORDER BY alert_no) AS log_text,
           count(*) AS n_alerts
    FROM rendered HAVING count(*) > 0
"""

MONTHLY_STATUS_REPORT = f"""
    WITH {APRIL_CHECK}
    SELECT station_id, station_name AS location, total_value, avg_value,
           CASE WHEN station_name IS NULL THEN 'unknown_station'
                WHEN total_value IS NULL THEN 'no_data'
                WHEN avg_value IS NULL THEN 'no_history'
                WHEN total_value > avg_value THEN 'alert'
                ELSE 'normal' END AS standing
    FROM stations FULL JOIN totals USING (station_id) LEFT JOIN averages USING (station_id)
"""

ALERT_HISTORY_REPLAY = f"""
    WITH {daily()}, {monthly()},
    averages AS (
        SELECT this.station_id, this.month_start,
               {rounded_mean_sql("sum(past.total_mm)", "count(*)")} AS avg_value
        FROM monthly this JOIN monthly past
          ON past.station_id = this.station_id AND past.month_start < this.month_start
         AND month(past.month_start) = month(this.month_start)
        WHERE this.station_id IN (SELECT station_id FROM stations)
        GROUP BY 1, 2
    ),
    calendar AS (
        SELECT *, month_start + unnest(range(day(last_day(month_start))))::INT AS local_day
        FROM averages
    ),
    checks AS (
        SELECT *, sum(total_mm) OVER (PARTITION BY station_id, month_start ORDER BY local_day)
                      AS running_mm
        FROM calendar LEFT JOIN daily USING (station_id, local_day)
    )
    SELECT station_id, month_start, avg_value, min(local_day) AS first_alert_day,
           arg_min(running_mm, local_day)::BIGINT AS total_at_alert, count(*)::INT AS alert_days
    FROM checks WHERE running_mm::BIGINT > avg_value GROUP BY ALL
"""

MONTHLY_ANOMALIES = f"""
    WITH {monthly()}
    SELECT *, avg(total_mm) OVER season AS avg_value, (count(*) OVER season)::INT AS years,
           CASE WHEN avg_value > 0 THEN 100 * total_mm / avg_value END AS percent_of_avg,
           (rank() OVER (season ORDER BY total_mm DESC))::INT AS wet_rank
    FROM monthly WHERE month_start < DATE '2025-05-01'
    WINDOW season AS (PARTITION BY station_id, month(month_start))
"""

MONTH_TO_DATE_CURVE = f"""
    WITH {daily()},
    aprils AS (
        SELECT station_id, year(local_day) AS year_no, day(local_day) AS day_no, total_mm
        FROM daily WHERE month(local_day) = 4 AND year(local_day) <= 2025
    ),
    curves AS (
        SELECT station_id, year_no, through::INT AS through,
               coalesce(sum(total_mm) FILTER (day_no <= through), 0)::BIGINT AS so_far
        FROM (SELECT *, unnest(range(1, 31)) AS through FROM aprils) GROUP BY 1, 2, 3
    )
    SELECT station_id, make_date(2025, 4, through) AS local_day,
           max(so_far) FILTER (year_no = 2025) AS cumulative_mm,
           avg(so_far) FILTER (year_no < 2025) AS usual_mm
    FROM curves GROUP BY 1, 2 HAVING cumulative_mm IS NOT NULL
"""

DAILY_TOTALS = f"""
    SELECT station_id, {local_date_sql("hour_ts")} AS local_day, sum(value_mm)::BIGINT AS total_mm,
           (count(*) FILTER (value_mm > 0))::INT AS wet_hours, max(value_mm) AS peak_mm,
           first(hour_ts ORDER BY value_mm DESC, hour_ts) AS peak_hour_ts
    FROM hourly_totals GROUP BY ALL
"""

CALENDAR_SUBTOTALS = f"""
    WITH hours AS (
        SELECT *, {local_date_sql("hour_ts")} AS local_day, year(local_day)::INT AS year_no,
               month(local_day)::INT AS month_no
        FROM hourly_totals
    )
    SELECT CASE grouping(station_id) WHEN 0 THEN 'station' ELSE 'network' END
               || CASE grouping(year_no, month_no) WHEN 0 THEN '_month' WHEN 1 THEN '_year'
                       ELSE '' END AS grain,
           station_id, year_no, month_no, sum(value_mm)::BIGINT AS total_mm,
           max(value_mm) AS max_hour_mm, count(DISTINCT station_id) AS station_count,
           count(DISTINCT local_day) FILTER (value_mm > 0) AS wet_days
    FROM hours GROUP BY ROLLUP (station_id), ROLLUP (year_no, month_no) HAVING count(*) > 0
"""

WETTEST_STATIONS_PER_DAY = f"""
    WITH {daily()}
    SELECT local_day,
           (row_number() OVER (PARTITION BY local_day ORDER BY total_mm DESC, station_id))::INT
               AS place,
           station_id, station_name, total_mm
    FROM daily LEFT JOIN stations USING (station_id) WHERE total_mm > 0 QUALIFY place <= 5
"""

DIURNAL_PROFILE = f"""
    WITH clock AS (
        SELECT *, unnest(range(24))::INT AS hour_of_day
        FROM (
            SELECT station_id, count(DISTINCT {local_date_sql("hour_ts")}) AS days
            FROM hourly_totals GROUP BY ALL
        )
    ),
    wet AS (
        SELECT *, hour({local_time_sql("hour_ts")}) AS hour_of_day FROM hourly_totals WHERE value_mm > 0
    ),
    profile AS (
        SELECT station_id, hour_of_day, days, count(value_mm) AS wet_hours,
               coalesce(sum(value_mm), 0)::BIGINT AS rain_mm
        FROM clock LEFT JOIN wet USING (station_id, hour_of_day) GROUP BY ALL
    )
    SELECT * EXCLUDE (days), wet_hours / days AS wet_frequency,
           rain_mm / nullif(sum(rain_mm) OVER (PARTITION BY station_id), 0) AS rain_share
    FROM profile
"""
