"""Test feed extraction with fake endpoints, tokens and responses. No network calls are made."""

import io
from datetime import date, timedelta
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from rainledger import schemas
from rainledger.folders import Folder
from rainledger.operators.pages import validate_pages, decode_pages
from rainledger.operators.pagination import traverse_token_chains
from rainledger.operators.pulls import validate_pulls
from rainledger.plans.extract import extract_range, extract_recorded
from rainledger.sources import feed
from rainledger.sources.dataset import Dataset
from rainledger.sources.landing import Landing
from tests.rows import (
    MAY_DAY,
    RUN_TIME,
    body,
    collect_sorted,
    make_df,
    make_page,
    pages,
)


@pytest.fixture
def landing(spark, tmp_path) -> Landing:
    return Landing(Folder(spark, str(tmp_path / "landing")))


def make_stub_client(responses: dict[str, list[tuple]]) -> feed.FeedClient:
    """Create a client that returns each URL's responses in order, then repeats the last one."""

    def fake_get(url):
        queue = responses.get(url, [(404, "no such page")])
        return queue.pop(0) if len(queue) > 1 else queue[0]

    return feed.FeedClient(connections=2, pause_seconds=0, get=fake_get)


def test_dates_paginate_retry_and_fail_independently(spark, landing):
    url_prefix = "https://feed.invalid/rain?date=2025-05-0"
    responses = {
        f"{url_prefix}1": [
            (200, body({"2025-05-01T00:00:00": {"A": 1, "B": 2}}, token="a+b="))
        ],
        f"{url_prefix}1&paginationToken=a%2Bb%3D": [
            (None, None),
            (500, body()),
            (200, body(token="")),
        ],
        f"{url_prefix}1&paginationToken=": [
            (200, body({"2025-05-01T00:05:00": {"A": 1}}))
        ],
        f"{url_prefix}2": [(200, body(token="again"))],
        f"{url_prefix}2&paginationToken=again": [(200, body(token="again"))],
        f"{url_prefix}3": [(200, "<html>")] * 4 + [(200, body())],
        f"{url_prefix}4": [(200, body())],
    }
    feeds_df = make_df(spark, schemas.FEEDS, [(7, "https://feed.invalid/rain")])
    report_df = extract_range(
        make_stub_client(responses),
        feeds_df,
        landing,
        MAY_DAY,
        date(2025, 5, 4),
        RUN_TIME,
    )

    outcomes = [
        row[1:]
        for row in collect_sorted(
            report_df, "feed_date", "attempts", "pages", "readings"
        )
    ]
    assert outcomes == [(3, 3, 3), (4, 0, 0), (4, 0, 0), (1, 1, 0)]
    assert sorted(landing.folder.partition_values("date")) == [
        "2025-05-01",
        "2025-05-04",
    ]
    tokens = [
        token for _, token in collect_sorted(landing.read(), "page_id", "request_token")
    ]
    assert tokens == [None, "a+b=", "", None]
    loadable_df = validate_pulls(validate_pages(landing.read())).filter(
        "loads_stations"
    )
    assert collect_sorted(loadable_df, "pull_id") == collect_sorted(
        report_df.dropna(), "pull_id"
    )


def test_later_fetch_gets_higher_ids(spark, landing):
    client = make_stub_client({"https://feed.invalid?date=2025-05-01": [(200, body())]})
    feeds_df = make_df(spark, schemas.FEEDS, [(7, "https://feed.invalid")])
    earlier_id, later_id = (
        extract_range(client, feeds_df, landing, MAY_DAY, MAY_DAY, started_at)
        .first()
        .pull_id
        for started_at in (RUN_TIME, RUN_TIME + timedelta(seconds=1))
    )
    assert collect_sorted(landing.read(), "page_id") == [(earlier_id,), (later_id,)]


def test_recorded_pages_land_unchanged_from_first_successful_pull_only(spark, landing):
    valid_page = make_page(
        3, body(listing=[{"name": 'two\nlines, "quoted" 🌧'}]) + "\n", pull_id=2
    )
    failed_pull = [
        make_page(1, body(token="t")),
        make_page(2, None, request_token="t", status=500),
    ]
    recorded_pages = [
        *failed_pull,
        valid_page,
        valid_page,
        make_page(4, body(), pull_id=3),
    ]
    extract_recorded(pages(spark, recorded_pages), landing)
    assert collect_sorted(landing.read()) == [valid_page]


def test_client_and_loader_agree_on_payload_validity(spark):
    payload = '{"data":{"stations":[],"readings":[]}}'
    valid = [
        payload,
        f" {payload}\n",
        payload[:-1] + ',"extra":' + "[" * 1100 + "]" * 1100 + "}",
    ]
    # These payloads are intentionally malformed.
    invalid = [
        f'{payload}],"x":[1',
        f"{payload}]}}",
        f"{payload},{payload}",
        f"{payload},",
    ]
    invalid += [f"[{payload}]", payload[:-1], ""]
    pages_df = pages(
        spark, [make_page(n, text) for n, text in enumerate(valid + invalid)]
    )
    problems = [
        problem
        for _, problem in collect_sorted(decode_pages(pages_df), "page_id", "problem")
    ]
    assert problems == [None] * len(valid) + ["json"] * len(invalid)
    assert [
        text for text in valid + invalid if feed.parse_valid_payload(200, text)
    ] == valid


def test_landing_does_not_truncate_large_body(spark, landing):
    text = body() + " " * 21_000_000
    landing.append(pages(spark, [make_page(1, text)]))
    assert landing.read().selectExpr("length(body)").first() == (len(text),)


@pytest.mark.parametrize(
    ("outcome", "expected"),
    [
        (addinfourl(io.BytesIO("é".encode()), {}, "", 200), (200, "é")),
        (HTTPError("", 429, "", {}, io.BytesIO(b"slow down")), (429, "slow down")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_errors_and_timeouts_become_responses(monkeypatch, outcome, expected):
    def fake_urlopen(url, timeout):
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(feed, "urlopen", fake_urlopen)
    assert feed.http_get("https://feed.invalid") == expected


def test_pointer_doubling_matches_single_row_traversal(spark, awkward_dir):
    pages_df = Dataset(spark, awkward_dir).feed_pages
    single_row_result = collect_sorted(traverse_token_chains(pages_df))
    assert {row[1] for row in single_row_result} == {
        "finished",
        "bad_page",
        "missing_page",
        "loop",
    }
    assert (
        collect_sorted(traverse_token_chains(pages_df, max_pages_in_one_row=1))
        == single_row_result
    )


@pytest.mark.parametrize("id_step", [100, -1], ids=["in id order", "against id order"])
def test_chain_exceeding_single_row_limit_is_fully_traversed(spark, id_step):
    tokens = [None, *map(str, range(699)), "123"]
    chain = [
        make_page(n * id_step, body(token=tokens[n + 1]), 1, tokens[n])
        for n in range(700)
    ]
    orphan_page = make_page(1, body(token="400"), request_token="never sent")
    result_df = traverse_token_chains(pages(spark, [*chain, orphan_page]))
    assert collect_sorted(result_df) == [(1, "loop", 700, 699 * id_step, 1)]
