"""Fetch paginated feeds on the executors.

Spark distributes the (feed, date) pairs across partitions. The pages for each pair are fetched
sequentially, because each request needs the pagination token from the previous page.
"""

import time
from collections.abc import Callable, Generator, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from http.client import HTTPException
from itertools import batched
from urllib.error import HTTPError
from urllib.parse import quote, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructType

from rainledger import schemas
from rainledger.functions.json_text import load_object
from rainledger.operators.attempts import DEFAULT_RETRIES, FEED_DAY
from rainledger.operators.pages import HTTP_OK

TIMEOUT_SECONDS = 60

# Schema for the responses from all attempts, before page and pull IDs are assigned.
RESPONSES = schemas.extend_schema(
    StructType(
        [
            field
            for field in schemas.FEED_PAGES
            if field.name not in ("page_id", "pull_id")
        ]
    ),
    attempt_no=IntegerType(),
    page_no=LongType(),
)

_PAGES_PER_BATCH = 128

HttpGet = Callable[[str], tuple[int | None, str | None]]


def http_get(url: str) -> tuple[int | None, str | None]:
    """Return the status and body of a GET request, or ``(None, None)`` on a transport error."""
    try:
        try:
            response = urlopen(url, timeout=TIMEOUT_SECONDS)
        except HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, HTTPException):
        return None, None


def build_page_url(endpoint: str, day: date, token: str | None) -> str:
    """Build a page URL from the endpoint, date and optional pagination token."""
    query = {"date": day.isoformat()} | (
        {} if token is None else {"paginationToken": token}
    )
    return f"{endpoint}?{urlencode(query, quote_via=quote)}"


def parse_valid_payload(status: int | None, body: str | None) -> dict | None:
    """Return the response's ``data`` object, or ``None`` if the response is invalid."""
    if status == HTTP_OK:
        match load_object(body):
            case {"data": {"readings": list(), "stations": list()} as data}:
                return data
    return None


@dataclass(frozen=True)
class FeedClient:
    """Live feed client with at most ``connections`` concurrent requests and a fixed retry delay."""

    connections: int = 8
    retries: int = DEFAULT_RETRIES
    pause_seconds: float = 30.0
    get: HttpGet = http_get

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch the responses for each ``feed_id``, ``endpoint`` and ``feed_date``.

        Page and pull IDs are not assigned yet. The feeds are called every time the result is
        evaluated, so write it out once before use.
        """
        feed_days_df = requests_df.dropDuplicates(FEED_DAY).select(
            *FEED_DAY, "endpoint"
        )
        return feed_days_df.repartition(self.connections).mapInArrow(
            self._fetch_days, RESPONSES
        )

    def _fetch_days(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        days = (day for batch in batches for day in batch.to_pylist())
        responses = (response for day in days for response in self._fetch_day(day))
        for response_batch in batched(responses, _PAGES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(
                list(response_batch), to_arrow_schema(RESPONSES)
            )

    def _fetch_day(self, day: dict) -> Iterator[dict]:
        """Yield the responses from each attempt until one succeeds or retries are exhausted."""
        for attempt_no in range(1, self.retries + 2):
            if attempt_no > 1:
                time.sleep(self.pause_seconds)
            if (yield from self._follow_tokens(day | {"attempt_no": attempt_no})):
                return

    def _follow_tokens(self, attempt: dict) -> Generator[dict, None, bool]:
        """Yield one attempt's responses and return whether pagination reached the last page."""
        token, seen_tokens = None, set()
        # Stop on a repeated token to avoid an infinite pagination loop.
        while token not in seen_tokens:
            status, body = self.get(
                build_page_url(attempt["endpoint"], attempt["feed_date"], token)
            )
            request = {"page_no": len(seen_tokens), "request_token": token}
            response = {
                "http_status": status,
                "body": body,
                "fetched_at": datetime.now(UTC),
            }
            yield attempt | request | response
            seen_tokens.add(token)
            data = parse_valid_payload(status, body)
            if data is None or data.get("paginationToken") is None:
                return data is not None
            token = str(data["paginationToken"])
        return False
