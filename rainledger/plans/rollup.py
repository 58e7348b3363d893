"""Keep the hourly totals and the monthly baseline in sync with the readings."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rainledger.functions.days import Days
from rainledger.functions.localtime import today_at
from rainledger.operators.keyed import incoming
from rainledger.operators.rollups import compute_hourly_values, monthly_baseline
from rainledger.sources.store import Store
from rainledger.workspace import staged


def upsert_hours(
    store: Store, hourly_totals: DataFrame, run_time: datetime, days: Days | None = None
) -> None:
    """Upsert hourly totals. ``updated_at`` is set to ``run_time`` only on inserted rows."""
    updates = hourly_totals.withColumn("updated_at", lit(run_time))
    store.hourly.upsert(updates, {"value_mm": incoming("value_mm")}, days)


def roll_up(store: Store, days: Days, run_time: datetime) -> None:
    """Aggregate the stored readings for ``days`` by hour and upsert the totals.

    Hours without readings are left unchanged. A sum that overflows 32 bits fails the job in the
    stage that computes it, before any file is written.
    """
    upsert_hours(
        store, compute_hourly_values(store.readings.read(days)), run_time, days
    )


def roll_up_all_days(store: Store, run_time: datetime) -> None:
    """Like :func:`roll_up`, but for every day that has readings."""
    with staged(compute_hourly_values(store.readings.read())) as hourly_totals:
        upsert_hours(store, hourly_totals, run_time)


def rebuild_baseline(store: Store, today: date, run_time: datetime) -> None:
    """Rebuild the baseline from all months before the month of ``today``."""
    baseline = monthly_baseline(store.hourly.read(), today)
    store.baseline.replace(
        baseline.withColumn("updated_at", lit(run_time)), run_time, today
    )


def refresh_baseline(store: Store, processed_day: date, run_time: datetime) -> bool:
    """Rebuild the baseline as of ``run_time`` if ``processed_day`` is the first of a month.

    Returns whether the baseline was rebuilt.
    """
    is_due = processed_day.day == 1
    if is_due:
        rebuild_baseline(store, today_at(run_time), run_time)
    return is_due
