"""Generate a small dataset consisting mostly of edge cases.

All data is synthetic, including the deliberately malformed JSON and text.
"""

import json
import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

from tests.rows import (
    OLD_TIMESTAMP,
    SINGAPORE,
    body,
    make_feed_station,
    local,
    make_page,
    write_dataset,
)

SITES = {
    # Co-located stations and their neighbours, two of which are less than a metre apart.
    **dict.fromkeys(["A", "a", " A", "", "🌧🌧🌧🌧", "Ａ"], (1.3, 103.8)),
    "B": (1.31, 103.81),
    "C": (1.310001, 103.81),
    "D": (1.3, 103.889955),
    # Near the antimeridian and the poles.
    "E": (-16.0, 179.99),
    "F": (-16.0, -179.98),
    "G": (-16.01, 180.0),
    "H": (-16.02, -180.0),
    "N": (89.999, 10.0),
    "P": (89.97, -170.0),
    "Q": (-90.0, 0.0),
    "Z": (-0.0, 0.0),
    "Y": (0.0, -0.0),
    # Invalid coordinates.
    "X": (103.8, 1.3),
    "W": (math.nan, 1.0),
}
REPORTING_STATIONS = [name for name in SITES if name not in {"N", "P", "Q"}] + ["GHST"]

BAD_TIMES = [
    None,
    "",
    "2025-02-30T00:00:00",
    "2025-05-01T24:00:00",
    "2025-05-01T00:00:60",
    "2025-05-01T00:00:00+18:01",
    "2025-05-01T00:00:00+0800",
    "2025-05-01T00:00:00.1234567",
    "2025-05-01T00:00:00\n",
    " 2025-05-01T00:00:00",
    "2025-5-1T00:00:00",
    "2025-05-01",
    "２０２５-05-01T00:00:00",
]
BAD_VALUES = [None, math.nan, math.inf, -math.inf, 2147483647.5, -2147483648.5]
VALUES = [0.0, 0.0, -0.0, 0.2, 0.49999999999999994, 0.5, 1.5, 2.5, -0.5, -99.0, 30.4]
BAD_BODIES = [
    None,
    "",
    " \n",
    "null",
    "[]",
    "7",
    "<html>try later</html>",
    "{}",
    '{"data": null}',
    '{"Data": {"readings": [], "stations": []}}',
    '{"data": {"readings": []}}',
    '{"data": {"stations": [], "readings": null}, "deep": [[{"a": [{"B": null}]}, 1], []]}',
    "{'data': {'readings': [], 'stations': []}}",
    body()[:-1],
    body() + "}",
    body() + " trailing",
    body() + body(),
    f"[{body()}]",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write all input tables to ``output_dir``."""
    rng = random.Random(seed)
    return write_dataset(
        output_dir,
        stations=[
            (key, f"<{key}> & %s\n'{key}' ", *coords, OLD_TIMESTAMP)
            for key, coords in SITES.items()
        ],
        hourly_totals=_generate_hourly_totals(rng),
        gauge_readings=_generate_gauge_readings(rng),
        incoming_readings=_add_duplicates(rng, _generate_incoming_readings(rng)),
        incoming_stations=_add_duplicates(rng, _generate_incoming_stations(rng)),
        feed_pages=_add_duplicates(rng, _generate_feed_pages(rng)),
        run_requests=_generate_run_requests(rng),
    )


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_hourly_totals(rng: random.Random) -> list[tuple]:
    days = [
        local(f"{year}-{month:02}-01") + timedelta(days=offset)
        for year in range(2019, 2026)
        for month in range(1, 13 if year < 2025 else 7)
        for offset in (-3, -2, -1, 0, 1, 14, 15)
    ]
    # Limit the polar station to one month, since it is near roughly 100,000 map grid points.
    rows = [("P", local("2024-04-01"), 7, OLD_TIMESTAMP)]
    for station in REPORTING_STATIONS:
        amounts = [0] if station == "Y" else [0, 0, 0, 0, 1, 2, 5, 12, 25, -9]
        for day in rng.sample(days, k=rng.choice([30, 450, 500, 530])):
            for hour in rng.sample([0, 1, 6, 7, 8, 14, 22, 23], k=rng.randint(1, 3)):
                rows.append(
                    (
                        station,
                        day + timedelta(hours=hour),
                        rng.choice(amounts),
                        OLD_TIMESTAMP,
                    )
                )
    return rows


def _generate_gauge_readings(rng: random.Random) -> list[tuple]:
    five_minutes = 300_000_000
    irregular_intervals = [
        1,
        five_minutes - 1,
        five_minutes + 1,
        6 * five_minutes,
        6 * five_minutes + 1,
    ]
    rows = []
    for station in REPORTING_STATIONS[::2]:
        default_interval = 7_000_003 if station == "A" else five_minutes
        for start in ("2023-04-30 22:00", "2025-04-30 20:00"):
            event_time = local(start)
            for _ in range(60 if station == "A" else 12):
                value = (
                    rng.choice([0, 0, 0, 1, 1, 3, 50, 51, -99]) if station != "B" else 0
                )
                for _ in range(rng.choice([1, 2, 11, 12, 13, 30])):
                    delay = timedelta(
                        seconds=rng.choice([-0.5, 0, 60, rng.uniform(0, 3e5)])
                    )
                    rows.append((station, event_time, value, event_time + delay))
                    interval = (
                        rng.choice(irregular_intervals)
                        if rng.random() < 0.03
                        else default_interval
                    )
                    event_time += timedelta(microseconds=interval)
    duplicate_station_rows = [("TWIN", *row[1:]) for row in rows if row[0] == " A"]
    return rows + duplicate_station_rows[20:]


def _generate_timestamp_string(rng: random.Random, day: date) -> str:
    """Return a timestamp near the start or end of ``day`` in a randomly chosen format."""
    minutes = rng.choice([0, 1440]) + 5 * rng.randint(-3, 3)
    timestamp = local(day.isoformat()) + timedelta(
        minutes=minutes, seconds=rng.choice([0, 0, 0.25])
    )
    local_time = timestamp.astimezone(SINGAPORE).replace(tzinfo=None)
    offset = timezone(timedelta(hours=rng.choice([-18, -3.5, 0, 8, 18])))
    utc = timestamp.isoformat().replace("+00:00", "Z").replace(".250000", ".25")
    return rng.choice(
        [
            local_time.isoformat(),
            str(local_time),
            timestamp.astimezone(offset).isoformat(),
            utc,
        ]
    )


def _generate_incoming_readings(rng: random.Random) -> list[tuple]:
    days = [date(2023, 4, 30), date(2025, 4, 30), date(2025, 5, 31), date(1969, 12, 31)]
    rows = [
        (
            rng.randint(1, 9),
            rng.choice(REPORTING_STATIONS),
            rng.choice(VALUES),
            _generate_timestamp_string(rng, day),
        )
        for day in rng.choices(days, k=900)
    ]
    valid_ts = "2025-05-01T00:00:00"
    rows += [(10, "BIG", 2147483647.4, valid_ts), (10, "LOW", -2147483648.4, valid_ts)]
    invalid_rows = [
        (station, 1.0, valid_ts) for station in (None, "S0001", "🌧🌧🌧🌧🌧", "AAAA ")
    ]
    invalid_rows += [("A", value, valid_ts) for value in BAD_VALUES]
    invalid_rows += [("A", 1.0, invalid_ts) for invalid_ts in BAD_TIMES]
    for batch_id, invalid_row in enumerate(invalid_rows, start=11):
        rows += [
            (batch_id, *invalid_row),
            (batch_id, "B", 4.0, _generate_timestamp_string(rng, days[1])),
        ]
    rng.shuffle(rows)
    return [(row_id, *row, OLD_TIMESTAMP) for row_id, row in enumerate(rows, start=-5)]


def _generate_incoming_stations(rng: random.Random) -> list[tuple]:
    rows = []
    for row_id in range(400):
        station = rng.choice(["A", "A", "A", "B", " A", "NEW", "new", "GHST"])
        name = rng.choice(["Quay"] * 4 + ["quay", ""])
        location = {
            "latitude": rng.choice([1.0, 1.0, 1.0, 2.0, math.nan]),
            "longitude": 500.0,
        }
        if rng.random() < 0.03:
            station, name, location = rng.choice(
                [
                    (None, name, location),
                    ("TOOLONG", None, location),
                    (station, name, None),
                    (station, name, location | {"longitude": None}),
                ]
            )
        received_at = local("2025-04-30 20:30") + timedelta(
            minutes=25 * rng.randint(0, 40)
        )
        rows.append(
            (row_id, rng.randint(1, 30), station, None, name, location, received_at)
        )
    return rows


def _generate_feed_pages(rng: random.Random) -> list[tuple]:
    days = [
        "2023-03-31",
        "2023-04-30",
        "2023-05-01",
        "2023-05-31",
        "2025-04-30",
        "2025-05-01",
    ]
    # Use large id gaps so that a pull's pages span multiple buckets when grouped by id.
    page_ids = count(-20_000, 5_001)
    rows = [
        make_page(next(page_ids), payload, -i)
        for i, payload in enumerate(BAD_BODIES, start=1)
    ]
    for pull_id in range(90):
        feed_id = rng.randint(1, 3)
        day = date.fromisoformat(rng.choice(days))
        tokens = [
            None,
            *rng.choices(["", "a", "b+/ =", "c", "é"], k=rng.randint(0, 4)),
            None,
        ]
        for request_token, next_token in zip(tokens, tokens[1:]):
            failure_mode = rng.choice(
                ["lost", "status", "token", "reading", "station", *[None] * 20]
            )
            if failure_mode == "lost":
                continue
            payload = _generate_page_body(
                rng, day, "a" if failure_mode == "token" else next_token, failure_mode
            )
            status = rng.choice([None, 204, 500]) if failure_mode == "status" else 200
            rows.append(
                make_page(
                    next(page_ids),
                    payload,
                    pull_id,
                    request_token,
                    status,
                    feed_id,
                    day,
                )
            )
        if rng.random() < 0.05:
            rows.append(
                make_page(next(page_ids), body(), pull_id, None, 200, feed_id, day)
            )
    return rows


def _generate_page_body(
    rng: random.Random, day: date, token: str | None, failure_mode: str | None
) -> str:
    station_ids = [*REPORTING_STATIONS[:5], "GHST", "NEW", "new"]

    def generate_entries() -> list[dict]:
        return [
            {"value": rng.choice(VALUES), "stationId": key}
            for key in rng.choices(station_ids, k=5)
        ]

    readings = [
        {"data": generate_entries(), "timestamp": _generate_timestamp_string(rng, day)}
        for _ in range(3)
    ]
    readings += [
        None,
        {"timestamp": "never", "data": []},
        {"timestamp": "1999-01-01 00:00:00"},
    ]
    readings = rng.sample(readings, k=rng.randint(0, 6))
    stations = [
        make_feed_station(key, f"Name {rng.random()}", 1, 2.5)
        for key in rng.choices(station_ids, k=2)
    ]
    if failure_mode == "reading":
        entry = rng.choice([None, {}, {"stationId": "A", "value": 1e30}])
        readings.append(
            {
                "timestamp": rng.choice([None, _generate_timestamp_string(rng, day)]),
                "data": [entry],
            }
        )
    if failure_mode == "station":
        stations.append(
            rng.choice(
                [None, make_feed_station("A", None), {"id": "A", "name": "Nowhere"}]
            )
        )
    data = {
        "paginationToken": token,
        "readings": readings,
        "stations": stations,
        "unit": "mm",
    }
    return "\n " + json.dumps({"data": data}, indent=rng.choice([None, 1])) + "\t"


def _generate_run_requests(rng: random.Random) -> list[tuple]:
    date_strings = [
        None,
        "",
        "2023-4-1",
        "2023-05-31",
        "2024-02-29",
        "2025-02-29",
        "2025-4-30",
    ]
    date_strings += [
        "2025-05-01",
        "2019-12-31",
        " 2023-04-01",
        "2023-04-01\n",
        "0000-01-01",
        "23-04-01",
    ]
    midnight = datetime(2025, 5, 1, 16, tzinfo=UTC)
    trigger_times = [
        midnight,
        midnight - timedelta(microseconds=1),
        local("2025-01-01 08:15"),
    ]
    rows = [
        (
            rng.randint(1, 4),
            run_type,
            rng.choice(trigger_times),
            rng.choice(date_strings),
            rng.choice(date_strings),
        )
        for run_type in rng.choices(["daily", "backfill", "Daily"], [2, 7, 1], k=150)
    ]
    rows += [(1, "backfill", midnight, "0001-1-1", "0001-1-3")]
    rows += [(1, "backfill", midnight, "1582-10-03", "1582-10-16")]
    return [
        (request_id, feed_id, run_type, "https://feed.invalid/rain", *rest)
        for request_id, (feed_id, run_type, *rest) in enumerate(rows)
    ]
