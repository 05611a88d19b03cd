"""Generators for a small test archive dominated by edge cases.

All data is synthetic, including the corrupted responses and polygon WKT. Timestamps fall on window
boundaries, coordinates fall on sector edges, and fields often hold null, extreme or invalid values.
"""

from __future__ import annotations

import json
from datetime import timedelta
from random import Random

from tests.support import (
    INF,
    NAN,
    Record,
    at,
    box,
    event,
    poll,
    position,
    make_ring,
    sector,
    slots,
)

# In seconds from now: before 1970, midnight, the retention cutoff, the hold-out split, and around now.
_START_OFFSETS = (-1_773_231_700, -44_500, -86_480, -12_100, -400, -200, -90)
_GAPS = (1e-6, 0.5, 1, 5, 10, 10, 10, 10, 15, 25, 25.000001, 30, 30.000001, 60, 85, 300)
_DELAYS = (0, 0, 0, 1, 4, 10, 20, 45, 75, 85, 85.000001, 200, -5, -4000)
_ADDRESSES = (
    "a1",
    "A1",
    " a1",
    "b2",
    "c3",
    "é",
    "￿",
    "😀",
    "0123456789",
    "01234567890",
    "",
)
_CALLSIGNS = (
    "TST1",
    "TST1",
    "TST1",
    "tst1",
    "TST2",
    "",
    None,
    'Q"\\é',
    " X\t\x1f",
    " " * 30 + "Y",
    "Z" * 21,
)
_EDGE_CASE_NUMBERS = (None, None, NAN, INF, -INF, 0.0, -0.0, -40.0, 1e19, 1e150)
# DuckDB gets the digits of larger numbers wrong, so test_functions checks those against Python instead.
_EDGE_CASE_METRICS = (NAN, INF, -INF, 0.0, -0.0, -40.0, 2.25, 2.15, 10.5, -0.04, 1e19)
_INVALID_FIELD_VALUES = ("12", 12, 1.5, True, [], [1, "2"], {}, None, -1, 1e15, "")

SECTORS = [
    sector(7, "BOX", box(-75, 40, -74, 41)),
    sector(3, "box", box(-74.5, 40.5, -73.5, 41.5), name=""),
    sector(
        9,
        "HOLED",
        box(-76, 39, -73, 42),
        box(-75.5, 39.5, -74.75, 40.25),
        box(-75, 40, -74.25, 40.75),
    ),
    sector(
        -2,
        "BOW",
        make_ring((-75, 39), (-74, 40), (-74, 39), (-75, 40)),
        name='Tie "é" \\ 😀',
    ),
    sector(11, "", make_ring((-77, 41), (-76, 43), (-75, 41), (-76, 42))),
    sector(12, "FLAT", make_ring((-75, 40), (-74, 40), (-73, 40))),
    sector(13, "POLE/=", box(170, 80, 400, 95)),
    sector(14, "NONE"),
]

_SQUARE = "POLYGON((-73 39, -71 39, -71 41, -73 41, -73 39))"
_SECTOR_DRAFTS = [
    ("NEW", "First", "POLYGON((0 0, 1 1, 0 0))"),
    ("NEW", "Second", _SQUARE),
    ("NEW", "Third", "POLYGON((-78 38, -70 38, -70 43, -78 38))"),
    ("BOX", "Registered", _SQUARE),
    (
        "new ",
        "",
        " polygon\n( ( -7.8e1 38 , -76. 38 ,-76 +4E1,\t-78.0 .38e2 ) , (0 0,1 0,1 1,-0 0) ) ",
    ),
    (None, "No code", _SQUARE),
    ("C" * 11, "Long code", _SQUARE),
    ("NAME", None, _SQUARE),
    ("NAME", "n" * 81, _SQUARE),
    ("OPEN", "Open", "POLYGON((0 0, 1 0, 1 1, 0 1))"),
    *(
        ("BAD", "Bad", wkt)
        for wkt in (
            None,
            "",
            "POLYGON EMPTY",
            "POLYGON(())",
            "POINT(1 2)",
            _SQUARE[:-1],
        )
    ),
    *(
        ("BAD", "Bad", _SQUARE.replace("-71 39", point))
        for point in ("NaN 1", "1e999 1", "1 2 3", "1d 2", "1 2")
    ),
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[Record]]:
    rng = Random(seed)
    positions = _generate_tracks(rng)
    new_positions = _generate_tracks(rng)
    events = _generate_events(rng, positions)
    legacy_positions = [
        {**rng.choice(positions), "id": i, "velocity": float(i)} for i in range(300)
    ]
    reviews = [
        {
            "review_id": i,
            "event_id": row["id"],
            "reviewed_at": at(i % 3),
            "verdict": verdict,
        }
        for i, row in enumerate(rng.choices(events, k=300))
        for verdict in [rng.choice(("glitch", "real", "Real", "unsure", None))]
    ]
    return {
        "flight_positions": positions,
        "legacy_positions": legacy_positions,
        "anomaly_events": events,
        "event_reviews": reviews,
        "shown_alerts": rng.choices(events, k=len(events) // 3),
        "state_vectors": _generate_vectors(
            rng, new_positions + rng.sample(positions, 100)
        ),
        "poll_snapshots": _generate_polls(
            rng, _generate_vectors(rng, new_positions + rng.sample(positions, 100))
        ),
        "sectors": SECTORS,
        "sector_drafts": [
            dict(zip(("draft_id", "code", "name", "wkt"), (n, *row)))
            for n, row in enumerate(_SECTOR_DRAFTS)
        ],
    }


def _maybe_edge_case(
    rng: Random, probability: float, edge_cases: tuple, default: object
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_tracks(rng: Random) -> list[Record]:
    """Generate random walks on a coordinate grid, skewed so that address ``relay`` has about a third of the rows."""
    flights = [
        (address, start, 14, _GAPS)
        for address in _ADDRESSES
        for start in rng.sample(_START_OFFSETS, 4)
    ]
    flights += [(f"f{i}", -35, 4, (10,)) for i in range(30)]
    flights += [("relay", -250, 380, (1e-6, 0.25, 0.5, 1, 2))]
    rows = {}
    for address, seconds, num_points, gaps in flights:
        x = -76 + rng.randrange(28) / 8
        y = 39 + rng.randrange(20) / 8
        speed = 100.0
        heading = 350.0
        callsign = rng.choice(_CALLSIGNS)
        for _ in range(num_points):
            gap = rng.choice(gaps)
            seconds += gap
            speed = abs(
                speed
                + rng.choice(
                    (0, 0, 0.125, -1, 2 * gap, -2 * gap, 22.5, -26.75, 60, -60)
                )
            )
            heading = (heading + rng.choice((0, 0, 2, -30, 180))) % 360
            callsign = _maybe_edge_case(rng, 0.1, _CALLSIGNS, callsign)
            if rng.random() < 0.5:
                x = x + rng.randint(-2, 2) / 32
                y = y + rng.randint(-2, 2) / 32
            row = position(
                seconds,
                _maybe_edge_case(rng, 0.1, _EDGE_CASE_NUMBERS, speed),
                icao24=address,
                callsign=callsign,
            )
            row["heading"] = _maybe_edge_case(
                rng, 0.1, (*_EDGE_CASE_NUMBERS, 360.0), heading
            )
            edge_coords = (
                (NAN, y),
                (x, INF),
                (1e300, y),
                (0.0, -0.0),
                (180.0, 90.0),
                (-180.0, 89.99),
                (181.0, 85.0),
            )
            row["longitude"], row["latitude"] = _maybe_edge_case(
                rng, 0.06, edge_coords, (x, y)
            )
            rows[address, row["last_contact"]] = row
    return rng.sample(list(rows.values()), len(rows))


def _generate_events(rng: Random, positions: list[Record]) -> list[Record]:
    rows = {}
    for pos in rng.sample(positions, len(positions) // 4):
        last_contact = pos["last_contact"] + timedelta(
            seconds=rng.choice((0, 0, 0, 0, 3, 25, 26))
        )
        metrics = {
            name: _maybe_edge_case(rng, 0.3, _EDGE_CASE_METRICS, 100.0)
            for name in (
                "prev_velocity",
                "new_velocity",
                "delta_v",
                "time_gap_seconds",
                "implied_accel",
                "threshold",
            )
        }
        detected_at = last_contact + timedelta(seconds=rng.choice(_DELAYS))
        detected_at = _maybe_edge_case(
            rng, 0.2, (at(-300), at(-300.000001), at(-10), at(0)), detected_at
        )
        id_fields = {
            "icao24": pos["icao24"],
            "callsign": pos["callsign"],
            "last_contact": last_contact,
        }
        rows[pos["icao24"], last_contact] = event(
            0, **id_fields, **metrics, detected_at=detected_at
        )
    return list(rows.values())


def _generate_vectors(rng: Random, positions: list[Record]) -> list[Record]:
    """Generate one to three state vectors per position, plus duplicates.

    Some arrive late, report a different velocity or have a null field.
    """
    rows = []
    for pos in positions:
        for _ in range(rng.choice((1, 1, 2, 3))):
            row = {
                **pos,
                "sensors": [1, None],
                "squawk": "1000",
                "position_source": rng.choice((0, 1, None)),
            }
            row["poll_time"] = pos["last_contact"] + timedelta(
                seconds=rng.choice(_DELAYS)
            )
            row["time_position"] = pos["last_contact"] - timedelta(
                seconds=rng.choice((0, 25, 26))
            )
            row["velocity"] = _maybe_edge_case(
                rng, 0.2, (55.0, None, NAN), row["velocity"]
            )
            row["on_ground"] = _maybe_edge_case(rng, 0.2, (True, None), False)
            row[
                _maybe_edge_case(
                    rng, 0.1, ("icao24", "last_contact", "longitude", "latitude"), "spi"
                )
            ] = None
            rows.append(row)
    vectors = [
        {**row, "vector_id": i} for i, row in enumerate(rng.sample(rows, len(rows)))
    ]
    return vectors + rng.choices(vectors, k=100)


def _generate_polls(rng: Random, vectors: list[Record]) -> list[Record]:
    batches: dict[tuple, list] = {}
    for row in vectors:
        state = [
            None if value != value or value in (INF, -INF) else value
            for value in slots(row)
        ]
        if rng.random() < 0.2:
            state[rng.randrange(len(state))] = rng.choice(_INVALID_FIELD_VALUES)
        state = _maybe_edge_case(
            rng,
            0.05,
            (state[:16], [*state, 1], [], None, 5, json.dumps(state), {"a": 1}),
            state,
        )
        seconds = (row["poll_time"] - at(0)).total_seconds() // 5 * 5
        batches.setdefault((seconds, rng.randrange(2)), []).append(state)
    rows = [
        poll(seconds, states, feed_id=feed_id)
        for (seconds, feed_id), states in batches.items()
    ]
    for row in rows:
        body = row["body"]
        malformed = (
            None,
            "",
            "null",
            "[]",
            "7",
            body[:-1],
            body[:60],
            f"{body} x",
            f"[{body}]",
            f"{body},{body}",
        )
        well_formed = (
            "{}",
            '{"states": null}',
            '{"states": []}',
            '{"states": "[[1]]"}',
            '{"states": {}}',
            f" {body}\n",
        )
        row["body"] = _maybe_edge_case(
            rng,
            0.25,
            (*malformed, *well_formed, f"{body}]", body.replace('"', "'")),
            body,
        )
        row["http_status"] = _maybe_edge_case(rng, 0.15, (429, 503, None), 200)
    return rows + rng.choices(rows, k=20)
