"""Write invalid input, unchanged, to quarantine tables for inspection.

Each job returns the contents of its quarantine table after the write.
"""

from pyspark.sql import DataFrame

from rainledger.operators.deliveries import validate_readings, validate_stations
from rainledger.operators.pages import get_invalid_pages
from rainledger.operators.requests import get_invalid_backfills
from rainledger.sources.store import (
    QUARANTINED_PAGES,
    QUARANTINED_READINGS,
    QUARANTINED_STATIONS,
    UNREADABLE_REQUESTS,
    Store,
)
from rainledger.sources.table import Table


def _quarantine_rows(table: Table, invalid_df: DataFrame) -> DataFrame:
    table.insert_new(invalid_df)
    return table.read()


def quarantine_pages(store: Store, pages: DataFrame) -> DataFrame:
    """Quarantine failed or unparseable responses, along with the failure reason."""
    return _quarantine_rows(store.table(QUARANTINED_PAGES), get_invalid_pages(pages))


def quarantine_readings(store: Store, delivered: DataFrame) -> DataFrame:
    """Quarantine delivered readings that violate the readings table's constraints."""
    invalid_df = validate_readings(delivered).filter("is_bad")
    return _quarantine_rows(store.table(QUARANTINED_READINGS), invalid_df)


def quarantine_stations(store: Store, delivered: DataFrame) -> DataFrame:
    """Quarantine delivered listings that violate the stations table's constraints."""
    invalid_df = validate_stations(delivered).filter("is_bad")
    return _quarantine_rows(store.table(QUARANTINED_STATIONS), invalid_df)


def quarantine_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Quarantine backfill requests whose dates cannot be parsed."""
    return _quarantine_rows(
        store.table(UNREADABLE_REQUESTS), get_invalid_backfills(requests)
    )
