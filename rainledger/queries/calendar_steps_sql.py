"""DuckDB SQL for the date and calendar queries."""

from rainledger.queries.common_sql import (
    local_date_sql,
    local_hour_sql,
    month_of,
    local_time_sql,
)
from rainledger.queries.feeds_sql import DAILY_RUN_CALENDAR, REQUESTED_DAYS_CTES


def _request_ranges_sql(columns: str) -> str:
    return f"WITH {REQUESTED_DAYS_CTES} SELECT request_id, {columns} FROM ranges"


def _daily_runs_sql(columns: str) -> str:
    return f"SELECT request_id, {columns} FROM ({DAILY_RUN_CALENDAR})"


DATE_PARSE = _request_ranges_sql("start_text, end_text, first_day, last_day")
DATE_FORMAT_ISO = _request_ranges_sql(
    "strftime(first_day, '%Y-%m-%d') AS first_day_text"
)
DATE_SHIFT = _request_ranges_sql(
    "timezone('Asia/Singapore', (last_day + 1)::TIMESTAMP) AS range_end"
)
REQUEST_URL = _request_ranges_sql("endpoint || '?date=' || first_day AS request_url")

BUSINESS_DATE = _daily_runs_sql("processed_day")
MONTH_START = _daily_runs_sql("processed_day, month_start")
NEXT_MONTH_START = _daily_runs_sql("processed_day, next_month_start")
MONTH_LABEL = _daily_runs_sql("processed_day, month_label")
REFRESH_GATE = _daily_runs_sql("processed_day, refreshes_baseline")

LOCAL_TIME = f"""
    SELECT station_id, reading_ts, {local_date_sql("reading_ts")} AS local_day,
           hour({local_time_sql("reading_ts")})::INT AS hour_of_day
    FROM gauge_readings
"""

HOUR_BUCKET = f"""
    SELECT station_id, reading_ts, {local_hour_sql("reading_ts")} AS hour_ts FROM gauge_readings
"""

DATE_PARTS = f"""
    SELECT station_id, hour_ts, year(wall)::INT AS year_no, month(wall)::INT AS month_no,
           day(wall)::INT AS day_no
    FROM (SELECT *, {local_time_sql("hour_ts")} AS wall FROM hourly_totals)
"""

FILTER_DAY_RANGE = f"""
    SELECT station_id, reading_ts, value_mm, extraction_ts
    FROM gauge_readings WHERE {local_date_sql("reading_ts")} BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'
"""

FILTER_CURRENT_MONTH = f"""
    SELECT station_id, hour_ts, value_mm, updated_at
    FROM hourly_totals WHERE {month_of("hour_ts")} = DATE '2025-04-01'
"""

FILTER_COMPLETED_MONTHS = f"""
    SELECT station_id, hour_ts, value_mm, updated_at
    FROM hourly_totals WHERE {month_of("hour_ts")} < DATE '2025-04-01'
"""
