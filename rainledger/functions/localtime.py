"""Date and time functions for the gauge network's local time zone.

Spark's ``to_date``, ``hour`` and ``date_trunc`` interpret timestamps in the session time zone.
These functions use epoch seconds instead, so day and month boundaries do not depend on the
session configuration.
"""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    col,
    date_add,
    date_format,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

LOCAL_ZONE = "Asia/Singapore"
# The UTC offset has been constant since this date, and adding it is cheaper than a per-row lookup.
_FIXED_OFFSET_SINCE = datetime(1982, 1, 1, tzinfo=ZoneInfo(LOCAL_ZONE))

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = HOURS_PER_DAY * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# A healthy gauge sends one reading every five minutes.
REPORTING_SECONDS = 300


def _wall_clock_seconds(instant: str) -> Column:
    cutoff = int(_FIXED_OFFSET_SINCE.timestamp())
    offset = _FIXED_OFFSET_SINCE.utcoffset().seconds
    return expr(
        f"if(unix_seconds({instant}) >= {cutoff}, unix_seconds({instant}) + {offset},"
        f" unix_seconds(from_utc_timestamp({instant}, '{LOCAL_ZONE}')))"
    )


def local_day(instant: str) -> Column:
    """Return the local date of a timestamp."""
    return date_from_unix_date(
        floor(_wall_clock_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def local_month(instant: str) -> Column:
    """Return the first day of the local month containing a timestamp."""
    return month_start(local_day(instant))


def hour_of_day(instant: str) -> Column:
    """Return the local hour of a timestamp, from 0 to 23."""
    second_of_day = pmod(_wall_clock_seconds(instant), lit(SECONDS_PER_DAY))
    return floor(second_of_day / SECONDS_PER_HOUR).cast("int")


def _second_of_hour(instant: str) -> Column:
    return pmod(_wall_clock_seconds(instant), lit(SECONDS_PER_HOUR))


def hour_start(instant: str) -> Column:
    """Truncate a timestamp to the start of its local hour."""
    return timestamp_seconds(unix_seconds(instant) - _second_of_hour(instant))


def instant_at(wall_seconds: Column) -> Column:
    """Convert local wall-clock seconds since 1970 to a UTC timestamp."""
    return to_utc_timestamp(timestamp_seconds(wall_seconds), LOCAL_ZONE)


def day_start(day: Column | str) -> Column:
    """Return local midnight. Literal dates are constant-folded, allowing predicate pushdown."""
    return instant_at(unix_date(day).cast("long") * SECONDS_PER_DAY)


def day_end(day: Column | str) -> Column:
    """Return the exclusive end timestamp of a local day."""
    return day_start(date_add(day, 1))


def slot_number(instant: Column | str, slot_seconds: int) -> Column:
    """Return the index of a timestamp's ``slot_seconds``-wide bucket, counted from the epoch."""
    return floor(unix_seconds(instant) / slot_seconds)


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, rounded down using integer arithmetic."""
    micros = unix_micros(end) - unix_micros(start)
    micros_per_second = lit(MICROS_PER_SECOND)
    return call_function(
        "div", micros - pmod(micros, micros_per_second), micros_per_second
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def next_month_start(day: Column | str) -> Column:
    """Return the first day of the following month."""
    return add_months(month_start(day), 1)


def format_iso_date(day: str) -> Column:
    """Format a date as zero-padded year-month-day."""
    return col(day).cast("string")


def month_label(day: Column | str) -> Column:
    """Format a date's month for messages, such as ``April, 2025``."""
    return date_format(month_start(day), "MMMM, yyyy")


def to_bitmask(position: Column) -> Column:
    """Encode a number below 64 as one bit. Use with ``bit_or`` for a single-pass distinct count."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def slot_of_hour(instant: str) -> Column:
    """Return the zero-based index of a timestamp's reporting interval within its hour."""
    return floor(_second_of_hour(instant) / REPORTING_SECONDS)


def before_month_of(instant: str, day: date) -> Column:
    """Check whether a timestamp precedes the local month containing ``day``."""
    return col(instant) < day_start(lit(day.replace(day=1)))


def processed_day(triggered_at: str) -> Column:
    """Return the date that a daily run processes: the local day before it was triggered."""
    return date_sub(local_day(triggered_at), 1)


def today_at(run_time: datetime) -> date:
    """Return the local date of a job's run time, which must be timezone-aware."""
    if run_time.utcoffset() is None:
        raise ValueError(f"run time {run_time} has no time zone")
    return run_time.astimezone(ZoneInfo(LOCAL_ZONE)).date()


def yesterday_at(run_time: datetime) -> date:
    """Return the local day before ``run_time``; the scalar equivalent of :func:`processed_day`."""
    return today_at(run_time) - timedelta(days=1)
