"""DuckDB SQL equivalents of the individual alert check steps."""

from rainledger.queries.common_sql import hourly_rollup_ctes, monthly, rounded_mean_sql
from rainledger.queries.reports_sql import (
    ALERT_DIGEST,
    APRIL_CHECK,
    EXCEEDANCE_ALERTS,
    RENDERED_ALERTS,
)


def _baseline_sql(mean_expr: str) -> str:
    return f"""
        WITH {monthly()}
        SELECT station_id, month(month_start)::INT AS month_no, {mean_expr} AS avg_value
        FROM monthly WHERE month_start < DATE '2025-04-01' GROUP BY 1, 2
    """


HOURLY_SUM = f"WITH {hourly_rollup_ctes('gauge_readings', 'IS NOT NULL')} FROM sums"
MONTHLY_TOTALS = f"WITH {monthly()} FROM monthly"

MONTHLY_BASELINE = _baseline_sql("avg(total_mm)")
EXACT_DIVIDE = _baseline_sql(
    rounded_mean_sql("sum(total_mm)", "count(*)", digits=38, places=18)
)
ROUND_TWO_PLACES = _baseline_sql(rounded_mean_sql("sum(total_mm)", "count(*)"))

FILTER_BASELINE_MONTH = f"WITH {APRIL_CHECK} FROM averages"
CURRENT_MONTH_TOTALS = f"WITH {APRIL_CHECK} FROM totals"
JOIN_TOTALS_BASELINE = (
    f"WITH {APRIL_CHECK} FROM totals JOIN averages USING (station_id)"
)
FILTER_EXCEEDS = f"{JOIN_TOTALS_BASELINE} WHERE total_value > avg_value"

JOIN_STATION_NAME = f"""
    SELECT station_id, total_value, avg_value, station_name AS location
    FROM ({JOIN_TOTALS_BASELINE}) JOIN stations USING (station_id)
"""

ALERT_PROJECTION = f"WITH {APRIL_CHECK} FROM alerts"
ALERTS_SORTED = f"SELECT alert_no, station_id, total_value FROM ({EXCEEDANCE_ALERTS})"
ALERT_TEXT_BLOCK = f"WITH {RENDERED_ALERTS} SELECT station_id, text_block FROM rendered"
ALERT_LOG_LINE = f"WITH {RENDERED_ALERTS} SELECT station_id, log_line FROM rendered"

ALERT_COUNT = f"SELECT n_alerts FROM ({ALERT_DIGEST})"
ALERT_STRING_AGG = f"SELECT log_text FROM ({ALERT_DIGEST})"
ALERT_HEADINGS = f"SELECT subject, body_text FROM ({ALERT_DIGEST})"

ALERT_HTML = f"""
    SELECT body_text.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
                    .replace(chr(10), '<br>') AS body_html
    FROM ({ALERT_DIGEST})
"""
