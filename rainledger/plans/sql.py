"""Run ad hoc SQL queries against the store."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rainledger.functions.localtime import LOCAL_ZONE, SECONDS_PER_DAY
from rainledger.sources.store import Store

# SQL UDFs for the local calendar, independent of the session time zone.
_CALENDAR_FUNCTIONS = (
    f"""day_start(day DATE) RETURNS TIMESTAMP RETURN
        to_utc_timestamp(timestamp_seconds(unix_date(day) * {SECONDS_PER_DAY}L), '{LOCAL_ZONE}')""",
    f"""local_day(instant TIMESTAMP) RETURNS DATE RETURN date_from_unix_date(int(floor(
        unix_seconds(from_utc_timestamp(instant, '{LOCAL_ZONE}')) / {SECONDS_PER_DAY})))""",
)


def register_views(store: Store) -> None:
    """Register temp views for the stored tables and the UDFs ``day_start`` and ``local_day``."""
    for table in (store.readings, store.hourly, store.stations, store.baseline):
        table.read().createOrReplaceTempView(table.spec.name)
    for definition in _CALENDAR_FUNCTIONS:
        store.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def run_sql(
    store: Store, query: str, params: Mapping[str, object] | Sequence[object] = ()
) -> DataFrame:
    """Run ``query`` with ``params`` bound as literals to its ``:name`` or ``?`` markers."""
    register_views(store)
    return store.spark.sql(
        query, args=dict(params) if isinstance(params, Mapping) else list(params)
    )
