"""DuckDB SQL equivalents of the spatial queries over the gauge network."""

from rainledger.queries.common_sql import (
    NON_NEGATIVE_VALUE_MM,
    daily,
    distance_m_sql,
    monthly,
)

_VALID_COORDINATES_CTE = """placed AS (
        FROM stations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    )"""

_DISTANCES_CTES = f"""{_VALID_COORDINATES_CTE},
    distances AS (
        SELECT one.station_id, other.station_id AS neighbour_id,
               {distance_m_sql("one", "other")} AS distance_m,
               row_number() OVER (PARTITION BY one.station_id ORDER BY distance_m, neighbour_id)
                   AS place
        FROM placed one JOIN placed other ON one.station_id <> other.station_id
    )"""

_NEARBY_DAYS_CTES = f"""{_DISTANCES_CTES}, {daily(NON_NEGATIVE_VALUE_MM)},
    nearby AS (
        SELECT distances.*, local_day, total_mm AS near_mm
        FROM distances JOIN daily ON daily.station_id = neighbour_id WHERE distance_m <= 10000
    )"""

_INVERSE_DISTANCE_WEIGHT = "pow(greatest(distance_m, 1), -2)"

NEAREST_STATIONS = f"""
    WITH {_DISTANCES_CTES}
    SELECT station_id, place::INT AS place, neighbour_id, distance_m
    FROM distances WHERE place <= 3
"""

STATION_POSITION_AUDIT = f"""
    WITH {_DISTANCES_CTES},
    judged AS (
        SELECT station_id, latitude, longitude,
               CASE WHEN station_id NOT IN (SELECT station_id FROM placed)
                    THEN if(isfinite(latitude + longitude) AND abs(longitude) <= 90
                            AND abs(latitude) <= 180, 'swapped', 'off_earth')
                    WHEN distance_m = 0 THEN 'shared_spot'
                    WHEN distance_m IS NULL OR distance_m > 10000 THEN 'isolated' END AS problem,
               neighbour_id, distance_m
        FROM stations LEFT JOIN (FROM distances WHERE place = 1) USING (station_id)
    )
    FROM judged WHERE problem IS NOT NULL
"""

NEIGHBOUR_CHECK = f"""
    WITH {_NEARBY_DAYS_CTES}
    SELECT station_id, local_day, total_mm, count(*)::INT AS neighbours,
           median(near_mm) AS median_mm
    FROM daily JOIN nearby USING (station_id, local_day) GROUP BY 1, 2, 3
    HAVING neighbours >= 3
       AND (total_mm = 0 AND median_mm >= 10 OR total_mm >= 10 AND median_mm = 0)
"""

NEIGHBOUR_REGRESSION = f"""
    WITH {_NEARBY_DAYS_CTES},
    shared AS (FROM daily JOIN nearby USING (station_id, local_day) WHERE place = 1),
    fits AS (
        SELECT station_id, regr_slope(total_mm, near_mm) AS slope,
               regr_intercept(total_mm, near_mm) AS intercept,
               corr(total_mm, near_mm) AS correlation
        FROM shared GROUP BY ALL
        HAVING count(*) >= 30 AND count(DISTINCT total_mm) > 1 AND count(DISTINCT near_mm) > 1
    )
    SELECT station_id, neighbour_id,
           (SELECT count(*) FROM shared WHERE station_id = distances.station_id) AS shared_days,
           slope, intercept, correlation
    FROM distances LEFT JOIN fits USING (station_id) WHERE place = 1 AND distance_m <= 10000
"""

MISSING_DAY_FILL = f"""
    WITH {_NEARBY_DAYS_CTES},
    calendar AS (
        SELECT station_id, first_day + unnest(range(last_day - first_day))::INT AS local_day
        FROM (
            SELECT station_id, min(local_day) AS first_day, max(local_day) AS last_day
            FROM daily SEMI JOIN placed USING (station_id) GROUP BY ALL
        )
    ),
    missing AS (FROM calendar ANTI JOIN daily USING (station_id, local_day))
    SELECT station_id, local_day, count(near_mm)::INT AS donors,
           sum(near_mm * {_INVERSE_DISTANCE_WEIGHT}) / sum({_INVERSE_DISTANCE_WEIGHT}) AS estimate_mm
    FROM missing LEFT JOIN nearby USING (station_id, local_day) GROUP BY ALL
"""

RAIN_MAP_GRID = f"""
    WITH {_VALID_COORDINATES_CTE}, {monthly(NON_NEGATIVE_VALUE_MM)},
    parallels AS (
        SELECT station_id, (round(latitude * 50) + unnest(range(-6, 7)))::INT AS lat_index
        FROM placed
    ),
    points AS (
        SELECT *, lat_index / 50 AS latitude, lon_index / 50 AS longitude
        FROM (SELECT *, unnest(range(-9000, 9000))::INT AS lon_index FROM parallels)
        WHERE abs(lat_index) <= 4500
    ),
    in_reach AS (
        SELECT station_id, lat_index, lon_index, {distance_m_sql("placed", "points")} AS distance_m
        FROM placed JOIN points USING (station_id) WHERE distance_m <= 10000
    )
    SELECT month_start, lat_index, lon_index, count(*)::INT AS station_count,
           sum(total_mm * {_INVERSE_DISTANCE_WEIGHT}) / sum({_INVERSE_DISTANCE_WEIGHT}) AS rain_mm
    FROM in_reach JOIN monthly USING (station_id) GROUP BY ALL
"""
