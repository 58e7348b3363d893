"""Strict parsers for date and timestamp strings from feeds and user input.

Spark's casts are lenient about whitespace and partial values, so each parser validates the format
with a regex and relies on the cast only for calendar validation. Invalid input becomes null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from rainledger.functions.localtime import LOCAL_ZONE

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{1,2}-\d{1,2}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def parse_date(text: Column) -> Column:
    """Parse a year-month-day string. Zero-padding is optional for the month and day."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse a timestamp with optional fractional seconds and offset, defaulting to local time."""
    has_offset = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    text_with_zone = when(has_offset, text).otherwise(
        concat(text, lit(f" {LOCAL_ZONE}"))
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp"))
