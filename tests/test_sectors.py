"""Test point-in-polygon containment, sector registration and derived tables."""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    box,
    crash_before,
    make_dataframe,
    position,
    collect_records,
    make_ring,
    sector,
    create_session_with_config,
    values,
    make_vector,
)
from trackwatch.jobs import sectors as jobs
from trackwatch.jobs.ingest import append_vectors
from trackwatch.operators.spatial import BROADCAST_BYTES, SectorIndex
from trackwatch.schemas import SECTOR, SECTOR_DRAFT, VECTOR
from trackwatch.sources import extracts, wkt


def points(spark, coords):
    return make_dataframe(
        spark,
        [position(n, id=n, longitude=x, latitude=y) for n, (x, y) in enumerate(coords)],
    )


def drafts(spark, *polygons):
    rows = [
        {"draft_id": n, "code": code, "name": code, "wkt": wkt_text}
        for n, (code, wkt_text) in enumerate(polygons)
    ]
    return make_dataframe(spark, rows, SECTOR_DRAFT)


def square(west, south, side):
    return f"POLYGON(({', '.join('{x} {y}'.format(**p) for p in box(west, south, west + side, south + side))}))"


def classify_point_exact(ring, x, y):
    """Classify a point as inside, outside or on a ring using northward ray casting and exact arithmetic."""
    x, y, crossings = Fraction(x), Fraction(y), 0
    for edge in pairwise(
        (Fraction(vertex["x"]), Fraction(vertex["y"])) for vertex in ring
    ):
        (x0, y0), (x1, y1) = sorted(edge)
        if x0 == x == x1 and y0 <= y <= y1:
            return "edge"
        if x0 <= x <= x1 and x0 < x1:
            intersection_y = y0 + (y1 - y0) * (x - x0) / (x1 - x0)
            if intersection_y == y:
                return "edge"
            crossings += x < x1 and intersection_y > y
    return "inside" if crossings % 2 else "outside"


def contains(polygon, x, y):
    locations = [classify_point_exact(ring, x, y) for ring in polygon["rings"]]
    return locations == ["inside"] + ["outside"] * (len(locations) - 1)


@pytest.mark.parametrize(
    "broadcast_bytes", [BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
@pytest.mark.parametrize("origin", [-1, 179], ids=["around zero", "beyond the globe"])
def test_containment_is_exact_for_self_intersecting_polygons(
    spark, broadcast_bytes, origin
):
    rng = Random(3)

    def make_random_point(steps):
        return (
            origin + rng.randint(0, 2 * steps) / steps,
            origin + rng.randint(0, 2 * steps) / steps,
        )

    def make_random_ring():
        return make_ring(*(make_random_point(8) for _ in range(rng.randint(3, 9))))

    polygons = [
        sector(n, f"S{n}", *(make_random_ring() for _ in range(rng.choice((1, 1, 3)))))
        for n in range(12)
    ]
    coords = [make_random_point(rng.choice((8, 32, 1024))) for _ in range(1200)]
    index = SectorIndex(make_dataframe(spark, polygons[::-1], SECTOR), broadcast_bytes)
    expected = [
        (n, polygon["code"])
        for n, point in enumerate(coords)
        for polygon in polygons
        if contains(polygon, *point)
    ]
    assert values(
        index.memberships(points(spark, coords)), "id", "sector_code"
    ) == sorted(expected)
    first_matches = dict(reversed(expected))
    assert values(index.inside(points(spark, coords)), "id", "sector_code") == sorted(
        first_matches.items()
    )


def test_classify_prefers_lowest_sector_id_and_excludes_boundaries(store):
    jobs.register_sectors(store, wkt.create_default_drafts(store.spark))
    jobs.register_sectors(store, drafts(store.spark, ("AAA", square(-74, 40.8, 1))))
    expected = {
        (-73.9, 40.75): "N90",
        (-71.01, 42.37): "A90",
        (-75.24, 39.87): "PHL",
        (-77.0, 38.95): "PCT",
        (-73.9, 40.9): "N90",
        (-73.1, 40.9): "AAA",
        (-73.18, 40.75): None,
        (-74.7, 40.75): None,
        (-73.0, 41.0): None,
        (NAN, 40.75): None,
        (-73.9, INF): None,
    }
    labelled_df = SectorIndex(store.sectors.read()).classify(
        points(store.spark, expected)
    )
    assert [row["sector_code"] for row in collect_records(labelled_df, "id")] == list(
        expected.values()
    )


def test_nearest_sector_matches_for_broadcast_and_shuffle_joins(awkward):
    broadcast_index, shuffle_index = (
        SectorIndex(awkward.sectors, threshold) for threshold in (BROADCAST_BYTES, 0)
    )
    assert_same_rows(
        shuffle_index.nearest(awkward.positions),
        broadcast_index.nearest(awkward.positions),
    )


def test_shuffle_join_distributes_hot_cell_across_partitions(spark):
    session = create_session_with_config(spark, {"spark.sql.adaptive.enabled": "false"})
    skewed_df = session.range(600_000).selectExpr(
        "string(id) AS icao24", "0.5d AS longitude", "0.5d AS latitude"
    )
    index = SectorIndex(
        make_dataframe(session, [sector(1, "S", box(-1, -1, 2, 2))], SECTOR),
        broadcast_bytes=0,
    )
    partition_sizes = values(
        index.inside(skewed_df).groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 600_000 > max(partition_sizes)


def test_large_polygon_is_parsed_without_truncation(spark):
    circle = make_ring(
        *((math.cos(step / 4000), math.sin(step / 4000)) for step in range(20_000))
    )
    wkt_text = f"POLYGON(({', '.join('{x} {y}'.format(**point) for point in circle)}))"
    complete, truncated = collect_records(
        wkt.load_sectors(drafts(spark, ("A", wkt_text), ("B", wkt_text[:-1]))), "code"
    )
    assert (complete["reason"], complete["rings"]) == (None, [circle])
    assert (truncated["reason"], truncated["rings"]) == ("bad_wkt", None)


def test_registration_preserves_existing_sectors_and_appends_new_ids(store):
    store.sectors.append(
        make_dataframe(store.spark, [sector(40, "OLD", box(0, 0, 1, 1))], SECTOR)
    )
    polygons = [
        ("Z", "POLYGON"),
        ("OLD", square(5, 5, 1)),
        ("Z", square(2, 2, 1)),
        ("A", square(3, 3, 1)),
    ]
    drafts_df = drafts(store.spark, *polygons, ("Z", square(4, 4, 1)))
    assert values(
        jobs.register_sectors(store, drafts_df), "id", "code", "draft_id"
    ) == [(41, "Z", 2), (42, "A", 3)]
    parts_after_registration = store.sectors.parts()
    assert jobs.register_sectors(store, drafts_df).isEmpty()
    assert store.sectors.parts() == parts_after_registration
    assert values(store.sectors.read(), "id", "name") == [
        (40, "Sector OLD"),
        (41, "Z"),
        (42, "A"),
    ]


def test_sector_grid_is_persisted_and_updated_for_new_sectors(store):
    positions = make_dataframe(
        store.spark, [position(0, longitude=x, latitude=x) for x in (2.5, 3.5)]
    )
    for code, corner, expected in (("A", 2, [None, "A"]), ("B", 3, ["A", "B"])):
        jobs.register_sectors(
            store, drafts(store.spark, (code, square(corner, corner, 1)))
        )
        labelled_df = jobs.load_sector_index(store).classify(positions)
        assert values(labelled_df, "sector_code") == expected
        assert all("/sector_grids/" in path for path in labelled_df.inputFiles())


def test_reclassified_history_matches_full_recomputation(sample):
    store = sample.working_store("sectors")
    jobs.label_history(store, sample.positions)
    jobs.register_sectors(store, sample.drafts)
    with crash_before(store.labelled_positions):
        jobs.reclassify_positions(store)
    assert [jobs.reclassify_positions(store).isEmpty() for _ in range(2)] == [
        False,
        True,
    ]
    expected_df = (
        SectorIndex(store.sectors.read()).classify(sample.positions).drop("sector_name")
    )
    assert_same_rows(store.labelled_positions.read(), expected_df)


def test_sector_hours_backfill_is_idempotent(store):
    index = SectorIndex(
        make_dataframe(store.spark, [sector(1, "S", box(-75, 40, -74, 41))], SECTOR)
    )
    store.positions.append(make_dataframe(store.spark, [position(-7200), position(0)]))
    jobs.refresh_sector_hours(store, index)
    backfill_df = make_dataframe(
        store.spark,
        [make_vector(-3600), make_vector(1), make_vector(2, icao24="b2")],
        VECTOR,
    )

    def apply_backfill():
        append_vectors(store, backfill_df)
        rows = collect_records(jobs.refresh_sector_hours(store, index), "hour_start")
        return [
            (row["positions"], row["added"], row["aircraft"], row["action"])
            for row in rows
        ]

    assert apply_backfill() == [
        (1, 0, 1, "unchanged"),
        (1, 1, 1, "inserted"),
        (3, 2, 2, "updated"),
    ]
    assert apply_backfill() == [
        (1, 0, 1, "unchanged"),
        (1, 0, 1, "unchanged"),
        (3, 0, 2, "unchanged"),
    ]


def test_read_sector_extract_returns_only_requested_sector(spark, tmp_path):
    codes = ["a", "A", "", "x/=y"]
    path = str(tmp_path / "extract")
    index = SectorIndex(
        make_dataframe(
            spark,
            [sector(n, code, box(0, 0, n + 1, 1)) for n, code in enumerate(codes)],
            SECTOR,
        )
    )
    extracts.write_sector_extract(
        index.memberships(points(spark, [(n + 0.5, 0.5) for n in range(5)])), path
    )
    for sector_id, code in enumerate(codes):
        assert values(extracts.read_sector_extract(spark, path, code), "id") == list(
            range(sector_id + 1)
        )
