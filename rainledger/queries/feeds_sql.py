"""DuckDB SQL for the run request and feed page queries."""

from rainledger.queries.common_sql import (
    PAGES_CTES,
    PULLS_CTES,
    parse_date_sql,
    local_date_sql,
)

REQUESTED_DAYS_CTES = f"""ranges AS (
        SELECT *,
               CASE run_kind WHEN 'daily' THEN {local_date_sql("triggered_at")} - 1
                             WHEN 'backfill' THEN {parse_date_sql("start_text")} END AS first_day,
               CASE run_kind WHEN 'daily' THEN {local_date_sql("triggered_at")} - 1
                             WHEN 'backfill' THEN {parse_date_sql("end_text")} END AS last_day
        FROM run_requests
    ),
    requested AS (
        SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS feed_date FROM ranges
    )"""

DATE_SPINE = f"""
    WITH {REQUESTED_DAYS_CTES}
    SELECT request_id, feed_date, feed_id, endpoint || '?date=' || feed_date AS request_url
    FROM requested WHERE run_kind = 'backfill'
"""

DAILY_RUN_CALENDAR = f"""
    SELECT request_id, {local_date_sql("triggered_at")} - 1 AS processed_day,
           date_trunc('month', processed_day)::DATE AS month_start,
           last_day(processed_day) + 1 AS next_month_start,
           strftime(processed_day, '%B, %Y') AS month_label,
           day(processed_day) = 1 AS refreshes_baseline
    FROM run_requests WHERE run_kind = 'daily'
"""

REQUEST_COVERAGE = f"""
    WITH {PULLS_CTES}, {REQUESTED_DAYS_CTES},
    days AS (SELECT feed_id, feed_date, bool_or(complete) AS fetched FROM pulls GROUP BY ALL),
    asked AS (FROM requested LEFT JOIN days USING (feed_id, feed_date))
    SELECT request_id, count(feed_date) AS days_asked, count(*) FILTER (fetched) AS days_fetched,
           count(*) FILTER (NOT fetched) AS days_failed,
           count(feed_date) FILTER (fetched IS NULL) AS days_untried
    FROM run_requests LEFT JOIN asked USING (request_id) GROUP BY request_id
"""

FETCH_OUTCOMES_CTES = f"""{PULLS_CTES},
    tried AS (
        SELECT *, row_number() OVER (PARTITION BY feed_id, feed_date ORDER BY pull_id) AS attempt
        FROM pulls QUALIFY attempt <= 4
    ),
    outcomes AS (
        SELECT feed_id, feed_date,
               coalesce(min(attempt) FILTER (complete), max(attempt))::INT AS attempts,
               min(pull_id) FILTER (complete) AS pull_id
        FROM tried GROUP BY ALL
    )"""

FEED_EXTRACT = f"""
    WITH {FETCH_OUTCOMES_CTES}
    SELECT *, (SELECT count(*) FROM decoded WHERE pull_id = outcomes.pull_id) AS pages,
           (SELECT count(*) FROM page_readings WHERE pull_id = outcomes.pull_id) AS readings
    FROM outcomes
"""

FETCH_FAILURE_LOG = f"""
    WITH {PULLS_CTES},
    judged AS (
        SELECT *, if(row_number() OVER pull = 1, request_token IS NULL,
                     coalesce(request_token = lag(next_token) OVER pull, false)) AS chains
        FROM decoded WINDOW pull AS (PARTITION BY pull_id ORDER BY page_id)
    ),
    good AS (
        FROM judged
        QUALIFY bool_and(chains AND problem IS NULL) OVER (PARTITION BY pull_id ORDER BY page_id)
    ),
    progress AS (
        SELECT pull_id, count(*) AS good_pages, last(next_token ORDER BY page_id) AS next_token
        FROM good GROUP BY pull_id
    ),
    stops AS (
        SELECT pull_id, problem, http_status, body FROM judged ANTI JOIN good USING (page_id)
        QUALIFY page_id = min(page_id) OVER (PARTITION BY pull_id) AND chains
    ),
    feeds AS (SELECT feed_id, max_by(endpoint, request_id) AS endpoint FROM run_requests GROUP BY 1)
    SELECT pull_id, feed_id, feed_date,
           (row_number() OVER (PARTITION BY feed_id, feed_date ORDER BY pull_id))::INT AS attempt,
           coalesce(good_pages, 0) AS good_pages, endpoint || '?date=' || feed_date AS date_url,
           next_token, coalesce(problem, 'chain') AS reason, http_status, body AS error_body
    FROM pulls LEFT JOIN progress USING (pull_id) LEFT JOIN stops USING (pull_id)
         LEFT JOIN feeds USING (feed_id)
    QUALIFY NOT complete
"""

FEED_PAGINATION = f"""
    WITH RECURSIVE {PAGES_CTES},
    answers AS (
        SELECT pull_id, page_id, request_token, next_token, problem FROM decoded
        QUALIFY page_id = min(page_id) OVER (PARTITION BY pull_id, request_token)
    ),
    walk AS (
        SELECT pull_id, [page_id] AS path, next_token, problem
        FROM answers WHERE request_token IS NULL
        UNION ALL
        SELECT walk.pull_id, list_append(path, page_id), answers.next_token, answers.problem
        FROM walk JOIN answers
          ON answers.pull_id = walk.pull_id AND answers.request_token = walk.next_token
        WHERE walk.problem IS NULL AND NOT list_contains(path, page_id)
    ),
    ends AS (FROM walk QUALIFY len(path) = max(len(path)) OVER (PARTITION BY pull_id)),
    sizes AS (SELECT pull_id, count(*) AS page_count FROM decoded GROUP BY ALL)
    SELECT sizes.pull_id,
           CASE WHEN path IS NULL THEN 'missing_page'
                WHEN ends.problem IS NOT NULL THEN 'bad_page'
                WHEN ends.next_token IS NULL THEN 'finished'
                WHEN answers.page_id IS NULL THEN 'missing_page'
                ELSE 'loop' END AS outcome,
           coalesce(len(path), 0) AS pages_reached, path[-1] AS last_page_id,
           page_count - pages_reached AS pages_unreached
    FROM sizes
    LEFT JOIN ends ON ends.pull_id = sizes.pull_id
    LEFT JOIN answers ON answers.pull_id = ends.pull_id AND request_token = ends.next_token
"""

LANDED_PAGES_FLATTEN = f"""
    WITH {PAGES_CTES}
    SELECT page_id, group_no, entry_no, station_id, value_mm, reading_ts FROM page_readings
"""

PAGE_QUARANTINE = f"""
    WITH {PAGES_CTES}
    SELECT page_id, pull_id, feed_id, feed_date, problem AS reason
    FROM decoded WHERE problem IS NOT NULL
"""

PAGE_STATS = f"""
    WITH {PAGES_CTES}
    SELECT page_id, count(entry_no) AS reading_count, any_value(listed) AS station_count,
           min(reading_ts) AS first_ts, max(reading_ts) AS last_ts
    FROM (SELECT page_id, len(stations) AS listed FROM decoded WHERE problem IS NULL)
    LEFT JOIN page_readings USING (page_id)
    GROUP BY page_id
"""

FEED_SCHEMA_DRIFT = rf"""
    WITH {PAGES_CTES},
    fields AS (
        SELECT page_id, feed_id, feed_date,
               replace(regexp_replace(fullkey[3:], '\[\d+\]', '[]', 'g'), '"', '') AS field_path
        FROM bodies, json_tree(doc)
        WHERE http_status = 200 AND fullkey <> '$' AND NOT ends_with(fullkey, ']')
    )
    SELECT feed_id, field_path, count(DISTINCT page_id) AS pages,
           min(feed_date) AS first_date, max(feed_date) AS last_date
    FROM fields GROUP BY ALL
"""

REFETCH_REVISIONS = f"""
    WITH {PULLS_CTES},
    compared AS (
        SELECT min(pull_id) AS first_pull, max(pull_id) AS last_pull
        FROM reading_pulls GROUP BY feed_id, feed_date HAVING count(*) > 1
    ),
    stated AS (
        FROM page_readings
        QUALIFY row_number() OVER (
            PARTITION BY pull_id, station_id, reading_ts ORDER BY page_id, group_no, entry_no) = 1
    )
    SELECT feed_id, feed_date, station_id, reading_ts,
           early.value_mm AS first_mm, late.value_mm AS last_mm
    FROM (FROM stated WHERE pull_id IN (SELECT first_pull FROM compared)) early
    FULL JOIN (FROM stated WHERE pull_id IN (SELECT last_pull FROM compared)) late
        USING (feed_id, feed_date, station_id, reading_ts)
    WHERE first_mm IS DISTINCT FROM last_mm
"""

PULL_VERDICTS = f"""
    WITH {PULLS_CTES}
    SELECT *, pull_id IN (SELECT pull_id FROM reading_pulls) AS loads_readings,
           pull_id IN (SELECT pull_id FROM station_pulls) AS loads_stations,
           CASE WHEN pull_id IN (SELECT pull_id FROM decoded WHERE problem NOTNULL) THEN 'bad_page'
                WHEN NOT complete THEN 'broken_chain'
                WHEN pull_id NOT IN (SELECT pull_id FROM reading_pulls) THEN 'bad_reading'
                WHEN pull_id NOT IN (SELECT pull_id FROM station_pulls) THEN 'bad_station'
           END AS reason
    FROM pulls
"""

FEED_RELIABILITY = f"""
    SELECT feed_id, count(DISTINCT feed_date) AS days_tried,
           count(DISTINCT feed_date) FILTER (loads_readings) AS days_loaded, count(*) AS pulls,
           count(*) FILTER (reason = 'bad_page') AS bad_page_pulls,
           count(*) FILTER (reason = 'broken_chain') AS broken_chain_pulls,
           count(*) FILTER (reason = 'bad_reading') AS bad_reading_pulls,
           count(*) FILTER (reason = 'bad_station') AS bad_station_pulls
    FROM ({PULL_VERDICTS}) GROUP BY feed_id
"""
