"""DuckDB SQL for the expected output of the batch jobs."""

from rainledger.queries.common_sql import (
    BAD_STATION,
    DELIVERED_READINGS_CTES,
    LISTINGS_CTE,
    PULLS_CTES,
    local_date_sql,
    hourly_rollup_ctes,
    monthly_alert_ctes,
    month_of,
    monthly,
    insert_readings_ctes,
    insert_stations_ctes,
)


def _ingest_ctes(first_day: str, last_day: str) -> str:
    """Build CTEs for the readings, stations and hourly tables after ingesting a feed date range."""
    date_filter = f"BETWEEN DATE '{first_day}' AND DATE '{last_day}'"
    source_template = (
        "FROM {} SEMI JOIN {} USING (pull_id) WHERE feed_date " + date_filter
    )
    readings_sql = source_template.format("page_readings", "reading_pulls")
    stations_sql = source_template.format("page_stations", "station_pulls")
    return f"""{PULLS_CTES},
    {insert_readings_ctes(readings_sql, "feed_date, page_id, group_no, entry_no")},
    {insert_stations_ctes(stations_sql, "feed_date, page_id, entry_no")},
    {hourly_rollup_ctes("all_readings", date_filter)}"""


_MAY_BASELINE_SQL = """
    SELECT station_id, month(month_start)::INT AS month_no, avg(total_mm) AS avg_value,
           TIMESTAMPTZ '2025-05-02 00:15:00+00' AS updated_at
    FROM monthly WHERE month_start < DATE '2025-05-01' GROUP BY 1, 2
"""

DAILY_RUN = f"""
    WITH {_ingest_ctes("2025-04-30", "2025-04-30")},
    {monthly_alert_ctes("2025-04-01", "all_hours", "all_stations")}
    FROM alerts
"""

# The second run aggregates only May hours, which the new baseline excludes.
DAILY_RUN_MONTH_TURN = f"""
    WITH {_ingest_ctes("2025-04-30", "2025-04-30")}, {monthly(hours="all_hours")}
    {_MAY_BASELINE_SQL}
"""

_RETRY_SOURCE_TEMPLATE = (
    "FROM page_{0}s JOIN taken USING (pull_id) SEMI JOIN {0}_pulls USING (pull_id)"
)

DAILY_RUN_RETRY = f"""
    WITH {PULLS_CTES},
    due AS (
        SELECT feed_id, pull_id, row_number() OVER (PARTITION BY feed_id ORDER BY pull_id) AS turn
        FROM feed_pages WHERE feed_date = DATE '2025-04-30' GROUP BY feed_id, pull_id
        HAVING min(fetched_at) >= TIMESTAMPTZ '2025-05-01 00:15:00+00'
    ),
    settled AS (
        SELECT feed_id,
               least(min(turn) FILTER (pull_id IN (SELECT pull_id FROM station_pulls)), 5) AS in_at
        FROM due GROUP BY feed_id
    ),
    taken AS (SELECT pull_id, turn FROM due JOIN settled USING (feed_id) WHERE turn <= in_at),
    {insert_readings_ctes(_RETRY_SOURCE_TEMPLATE.format("reading"), "turn, page_id, group_no, entry_no")},
    {insert_stations_ctes(_RETRY_SOURCE_TEMPLATE.format("station"), "turn, page_id, entry_no")},
    {hourly_rollup_ctes("all_readings", "= DATE '2025-04-30'")},
    {monthly_alert_ctes("2025-04-01", "all_hours", "all_stations")},
    attempts AS (
        SELECT n::INT AS attempt, (SELECT count(*) FROM settled WHERE in_at > n) AS pending_feeds
        FROM range(1, 5) turns(n) WHERE n <= (SELECT coalesce(max(in_at), 1) FROM settled)
    )
    SELECT *,
           coalesce(if(pending_feeds = 0,
               (SELECT sum(value_mm) FROM all_hours WHERE {local_date_sql("hour_ts")} = '2025-04-30'),
               (SELECT sum(value_mm) FROM hourly_totals WHERE {local_date_sql("hour_ts")} = '2025-04-30')
           ), 0)::BIGINT AS hourly_mm,
           if(pending_feeds = 0, (SELECT nullif(count(*), 0) FROM alerts), NULL) AS n_alerts
    FROM attempts
"""


def _run_metrics_sql(
    run_kind: str, first_day: str, last_day: str, alert_count_sql: str
) -> str:
    """Build the query for a run's log rows. Requires the ``loaded`` and ``inserted`` CTEs."""
    day_filter = "WHERE feed_date = day"
    return f"""
    SELECT '{run_kind}' AS run_kind, day::DATE AS feed_date,
           (SELECT count(*) FROM loaded {day_filter}) AS readings,
           (SELECT count(*) FROM page_stations SEMI JOIN reading_pulls USING (pull_id) {day_filter})
               AS stations,
           (SELECT min(reading_ts) FROM loaded {day_filter}) AS first_ts,
           (SELECT max(reading_ts) FROM loaded {day_filter}) AS last_ts,
           (SELECT count(*) FROM inserted {day_filter}) AS new_readings,
           (SELECT count(*) FROM pulls ANTI JOIN reading_pulls USING (pull_id) {day_filter})
               AS rejected_pulls,
           ({alert_count_sql})::BIGINT AS n_alerts
    FROM generate_series(DATE '{first_day}', DATE '{last_day}', INTERVAL 1 DAY) days(day)"""


RUN_FIGURES = f"""
    WITH {_ingest_ctes("2025-04-30", "2025-04-30")},
    {monthly_alert_ctes("2025-04-01", "all_hours", "all_stations")},
    loaded AS (
        FROM page_readings SEMI JOIN reading_pulls USING (pull_id)
        WHERE feed_date = '2025-04-30' OR feed_date BETWEEN '2023-04-01' AND '2023-05-31'
    ),
    inserted AS (
        FROM loaded ANTI JOIN gauge_readings USING (station_id, reading_ts)
        QUALIFY 1 = row_number() OVER (PARTITION BY station_id, reading_ts
            ORDER BY feed_date <> '2025-04-30', feed_date, page_id, group_no, entry_no)
    )
    {_run_metrics_sql("daily", "2025-04-30", "2025-04-30", "SELECT count(*) FROM alerts")}
    UNION ALL {_run_metrics_sql("backfill", "2023-04-01", "2023-05-31", "NULL")}
"""

READINGS_RETENTION = f"""
    WITH {hourly_rollup_ctes("gauge_readings", "< DATE '2025-05-07'")},
    days AS (
        SELECT station_id, {local_date_sql("reading_ts")} AS local_day, count(*) AS readings,
               sum(value_mm)::BIGINT AS reading_mm
        FROM gauge_readings GROUP BY ALL
    ),
    summed AS (
        SELECT station_id, {local_date_sql("hour_ts")} AS local_day, sum(value_mm)::BIGINT AS hourly_mm
        FROM all_hours GROUP BY ALL
    )
    SELECT station_id, local_day, if(local_day < DATE '2025-05-07', 0, readings) AS kept,
           readings - kept AS archived, reading_mm, hourly_mm
    FROM days LEFT JOIN summed USING (station_id, local_day)
"""

BACKFILL_RUN = f"WITH {_ingest_ctes('2023-04-01', '2023-05-31')} FROM all_hours"

BACKFILL_RESTART = f"""
    WITH {_ingest_ctes("2023-04-01", "2023-05-31")},
    entries AS (
        SELECT station_id, {local_date_sql("reading_ts")} AS local_day, value_mm AS raw, NULL AS summed
        FROM all_readings
        UNION ALL
        SELECT station_id, {local_date_sql("hour_ts")}, NULL, value_mm FROM all_hours
    )
    SELECT station_id, local_day,
           count(raw) AS readings, coalesce(sum(raw), 0)::BIGINT AS reading_mm,
           count(summed) AS hours, coalesce(sum(summed), 0)::BIGINT AS hourly_mm
    FROM entries WHERE local_day BETWEEN DATE '2023-04-01' AND DATE '2023-05-31' GROUP BY ALL
"""

INGEST_RANGE = f"WITH {_ingest_ctes('2023-04-01', '2025-05-01')} FROM all_readings"

INGEST_RANGE_STATIONS = (
    f"WITH {_ingest_ctes('2023-04-01', '2025-05-01')} FROM all_stations"
)

HOURLY_ROLLUP = f"""
    WITH {hourly_rollup_ctes("gauge_readings", "BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'")}
    FROM all_hours
"""

BASELINE_REFRESH = f"WITH {monthly()} {_MAY_BASELINE_SQL}"

READINGS_TO_ALERTS = f"""
    WITH {hourly_rollup_ctes("gauge_readings", "IS NOT NULL")}, {monthly_alert_ctes("2025-05-01", "all_hours")}
    FROM alerts
"""

STORE_BOOTSTRAP = f"""
    WITH entries AS (
        SELECT 'gauge_readings' AS table_name, station_id, reading_ts AS instant, value_mm
        FROM gauge_readings
        UNION ALL SELECT 'hourly_totals', station_id, hour_ts, value_mm FROM hourly_totals
        UNION ALL SELECT 'stations', station_id, extraction_ts, NULL FROM stations
    )
    SELECT table_name, {month_of("instant")} AS month_start, count(*) AS row_count,
           count(DISTINCT station_id) AS station_count, min(instant) AS first_ts,
           max(instant) AS last_ts, sum(value_mm)::BIGINT AS total_mm
    FROM entries GROUP BY ALL
"""

READINGS_INSERT_NEW = f"""
    WITH {DELIVERED_READINGS_CTES}, {insert_readings_ctes("FROM accepted", "row_id")}
    FROM all_readings
"""

STATIONS_INSERT_NEW = f"""
    WITH {LISTINGS_CTE},
    accepted AS (
        FROM listings WHERE batch_id NOT IN (SELECT batch_id FROM listings WHERE {BAD_STATION})
    ),
    {insert_stations_ctes("FROM accepted", "row_id")}
    FROM all_stations
"""

LATE_DATA_RECOMPUTE = f"""
    WITH {DELIVERED_READINGS_CTES}, {insert_readings_ctes("FROM accepted", "row_id")},
    touched AS (SELECT {local_date_sql("reading_ts")} FROM accepted),
    {hourly_rollup_ctes("all_readings", "IN (FROM touched)")}
    SELECT station_id, hour_ts, stored.value_mm AS old_mm, sums.value_mm AS new_mm
    FROM sums LEFT JOIN hourly_totals stored USING (station_id, hour_ts)
    WHERE old_mm IS DISTINCT FROM new_mm
"""

READINGS_CORRECTION_MERGE = f"""
    WITH {DELIVERED_READINGS_CTES},
    latest AS (
        FROM accepted QUALIFY row_id = max(row_id) OVER (PARTITION BY station_id, reading_ts)
    )
    SELECT station_id, reading_ts, stored.value_mm AS old_mm,
           TRY_CAST(round(latest.value_mm) AS INT) AS new_mm, row_id
    FROM latest LEFT JOIN gauge_readings stored USING (station_id, reading_ts)
    WHERE old_mm IS DISTINCT FROM new_mm
"""

PARAMETERIZED_REPORT = f"""
    SELECT station_id, station_name, count(*) AS heavy_hours, sum(value_mm)::BIGINT AS heavy_mm,
           'it''s 100% wet; --' AS report_label
    FROM hourly_totals JOIN stations USING (station_id)
    WHERE year({local_date_sql("hour_ts")}) = 2024 AND value_mm >= 10
    GROUP BY station_id, station_name
"""
