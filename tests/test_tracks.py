"""Tests for whole-track jobs that have no SQL equivalent or need long or skewed input."""

from __future__ import annotations

import json
import math
from collections import Counter
from datetime import timedelta
from itertools import pairwise
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    make_dataframe,
    position,
    collect_records,
    run_query,
    create_session_with_config,
    run_duckdb_query,
    values,
    write_archive,
)
from trackwatch.functions.geo import has_valid_coordinates
from trackwatch.jobs.detection import store_despiked
from trackwatch.operators import addresses, despiking, simplification, smoothing, tracks
from trackwatch.operators.detection import detect_anomalies
from trackwatch.operators.groups import map_groups
from trackwatch.operators.sequences import SLICE_ROWS_CONF, SLICE
from trackwatch.plans import tracks as plans
from trackwatch.plans import tracks_sql
from trackwatch.schemas import OBSERVATION_KEY, POSITION

TOLERANCE = 0.005
MAX_GAP = timedelta(seconds=30)


def split_into_legs(positions):
    legs, prev = [], None
    for row in collect_records(
        positions.filter(has_valid_coordinates()), *OBSERVATION_KEY
    ):
        if (
            not prev
            or prev["icao24"] != row["icao24"]
            or row["last_contact"] - prev["last_contact"] > MAX_GAP
        ):
            legs.append([])
        legs[-1].append(prev := row)
    return legs


def distance_to_segment(row, first, last):
    point, start, end = (
        complex(pos["longitude"], pos["latitude"]) for pos in (row, first, last)
    )
    fraction = (
        min(max(((point - start) / (end - start)).real, 0), 1) if start != end else 0
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker_size(leg):
    distance, split = max(
        ((distance_to_segment(row, leg[0], leg[-1]), -n) for n, row in enumerate(leg))
    )
    if distance <= TOLERANCE:
        return min(len(leg), 2)
    return (
        douglas_peucker_size(leg[: 1 - split]) + douglas_peucker_size(leg[-split:]) - 1
    )


def assert_shape_preserved(positions, retained_ids):
    unique_ids = set(retained_ids)
    assert len(unique_ids) == len(retained_ids)
    for leg in split_into_legs(positions):
        vertex_indices = [n for n, row in enumerate(leg) if row["id"] in unique_ids]
        assert (vertex_indices[0], vertex_indices[-1]) == (0, len(leg) - 1)
        for first, last in pairwise(vertex_indices):
            assert all(
                distance_to_segment(row, leg[first], leg[last]) <= TOLERANCE
                for row in leg[first:last]
            )


def make_circular_track(count, **overrides):
    points = (
        {"longitude": math.cos(step / 200), "latitude": math.sin(step / 200)}
        for step in range(count)
    )
    return [position(step, **point, **overrides) for step, point in enumerate(points)]


def test_simplification_preserves_shape_with_few_points(archive):
    retained_ids = values(run_query(plans.simplify_tracks, archive), "id")
    assert_shape_preserved(archive.positions, retained_ids)
    assert len(retained_ids) == pytest.approx(
        sum(map(douglas_peucker_size, split_into_legs(archive.positions))), rel=0.02
    )


def test_splitting_long_legs_by_aggregation_matches_douglas_peucker(spark):
    straight_track = [position(n, icao24="b2", longitude=n / 100) for n in range(1000)]
    positions = make_dataframe(
        spark,
        make_circular_track(1001)
        + straight_track
        + make_circular_track(50, icao24="c3"),
    )
    retained_ids = values(
        simplification.simplify_tracks(positions, piece_rows=333), "id"
    )
    assert_shape_preserved(positions, retained_ids)
    assert len(retained_ids) == sum(
        map(douglas_peucker_size, split_into_legs(positions))
    )


def test_leg_with_unbalanced_splits_is_still_simplified(spark, monkeypatch):
    monkeypatch.setattr(simplification, "_HALVING_FROM", 1)
    points = (
        0.9995**step * complex(math.cos(step / 30), math.sin(step / 30))
        for step in range(3000)
    )
    positions = make_dataframe(
        spark,
        [position(n, longitude=z.real, latitude=z.imag) for n, z in enumerate(points)],
    )
    retained_ids = values(
        simplification.simplify_tracks(positions, piece_rows=800), "id"
    )
    assert_shape_preserved(positions, retained_ids)
    assert len(retained_ids) <= 1.3 * douglas_peucker_size(*split_into_legs(positions))


def assert_lines_match(spark, archive_dir):
    exported = collect_records(
        plans.tracks_geojson(spark, archive_dir), "icao24", "started_at"
    )
    for row in exported:
        feature = json.loads(row.pop("feature"))
        times = {name: row[name].isoformat() for name in ("started_at", "ended_at")}
        assert (feature["type"], feature["geometry"]["type"]) == (
            "Feature",
            "LineString",
        )
        assert feature["properties"] == {"icao24": row["icao24"], **times}
        row["coordinates"] = feature["geometry"]["coordinates"]
    assert exported == collect_records(
        run_duckdb_query(tracks_sql.EXPORTED_TRACKS, archive_dir),
        "icao24",
        "started_at",
    )
    return [row["points"] for row in exported]


def test_geojson_export_includes_every_leg(archive):
    assert_lines_match(archive.spark, archive.path)


def test_long_legs_are_exported_as_linestrings_with_shared_endpoints(spark, tmp_path):
    rows = [
        row
        for count in (1, 1000, 1001, 1999, 2000)
        for row in make_circular_track(count, icao24=str(count))
    ]
    sizes = assert_lines_match(spark, write_archive(tmp_path, flight_positions=rows))
    assert sizes == [1000, 1000, 2, 1000, 1000, 1000, 1000, 2]


def test_despiking_removes_anomalies_and_accounts_for_every_row(awkward):
    store = awkward.working_store()
    dropped_df = store_despiked(store, awkward.positions)
    despiked_df = store.despiked_positions.read()
    assert sorted(values(despiked_df, "id") + values(dropped_df, "id")) == values(
        awkward.positions, "id"
    )
    assert despiked_df.exceptAll(awkward.positions).isEmpty()
    assert detect_anomalies(despiked_df).isEmpty()


@pytest.mark.parametrize("name", ["despike_tracks", "smooth_speeds"])
def test_recurrences_match_sql_on_long_continuous_track(strained, tmp_path, name):
    rng = Random(6)
    rows = [
        position(3 * step + rng.random(), rng.choice((100, 103, 130, 160, 400)))
        for step in range(700)
    ]
    archive_dir = write_archive(tmp_path, flight_positions=rows)
    assert_same_rows(
        getattr(plans, name)(strained, archive_dir),
        run_duckdb_query(getattr(tracks_sql, name.upper()), archive_dir),
    )


def test_smoothing_balances_skewed_aircraft_across_partitions(spark):
    session = create_session_with_config(
        spark, {"spark.sql.adaptive.enabled": "false", SLICE_ROWS_CONF: "50"}
    )
    skewed_df = session.range(12_000).selectExpr(
        "'relay' AS icao24",
        "timestamp_millis(200000 + 13 * id + 26000 * (id div 5000)) AS last_contact",
        "double(100 + pmod(xxhash64(id div 300), 200)) AS velocity",
    )
    smoothed = smoothing.smooth_speeds(skewed_df).withColumn(
        "task", spark_partition_id()
    )
    rows = collect_records(smoothed, "last_contact")
    expected = [rows[0]["velocity"]]
    for prev, row in pairwise(rows):
        gap = (row["last_contact"] - prev["last_contact"]).total_seconds()
        weight = math.exp(-gap / 10) if gap <= 25 else 0
        expected.append(weight * expected[-1] + (1 - weight) * row["velocity"])
    assert [row["smoothed"] for row in rows] == pytest.approx(expected, rel=1e-9)
    sizes = Counter(row["task"] for row in rows).values()
    assert sum(sizes) == 12_000
    assert max(sizes) < 1.5 * sum(sizes) / int(
        session.conf.get("spark.sql.shuffle.partitions")
    )


def test_callsign_conflicts_match_sql_when_hundreds_of_aircraft_share_a_callsign(
    spark, tmp_path
):
    rng = Random(7)
    rows = [
        position(s, icao24=f"a{n}")
        for n in range(300)
        for s in rng.sample(range(100), 2)
    ]
    archive_dir = write_archive(tmp_path, flight_positions=rows)
    assert_same_rows(
        plans.callsign_conflicts(spark, archive_dir),
        run_duckdb_query(tracks_sql.CALLSIGN_CONFLICTS, archive_dir),
    )


def test_aircraft_sharing_an_address_are_split_into_separate_tracks(strained):
    def make_flight(first_second, speed, latitude, **overrides):
        seconds = range(first_second, 600, 10)
        return [
            position(
                s,
                speed,
                longitude=-76 + s * speed / 85_000,
                latitude=latitude,
                **overrides,
            )
            for s in seconds
        ]

    slow = make_flight(0, 80, 40.0)
    fast = make_flight(4, 240, 40.5)
    unshared = make_flight(0, 200, 41.0, icao24="b2")
    unshared[20]["latitude"], unshared[40]["velocity"] = 42.0, 260.0
    results_by_id = {
        row["id"]: row
        for row in collect_records(
            addresses.split_shared_addresses(
                make_dataframe(strained, slow + fast + unshared)
            )
        )
    }

    def get_labels(rows):
        return {
            itemgetter("track", "role", "false_anomaly")(results_by_id[row["id"]])
            for row in rows
        }

    assert get_labels(slow[1:]) == {(1, "shared", True)}
    assert get_labels(fast) == {(2, "shared", True)}
    assert get_labels(unshared[:20] + unshared[21:]) == {(1, "sole", False)}
    assert get_labels(unshared[20:21]) == {(2, "stray", False)}


@pytest.mark.parametrize(
    "job", [despiking.find_spikes, addresses.split_shared_addresses]
)
def test_skewed_address_gives_same_result_with_small_slices(spark, monkeypatch, job):
    def make_shared_address_positions(session):
        return session.range(40_000).selectExpr(
            "id",
            "'relay' AS icao24",
            "'TST1' AS callsign",
            "100 + pmod(xxhash64(id), 100) / 100d + if(id % 997 = 0, 30, 0) AS velocity",
            "90d AS heading",
            "timestamp_micros(1500 * id) AS last_contact",
            "-75 + id / 6e5 AS longitude",
            "40d + id div 50 % 2 AS latitude",
        )

    def map_groups_spy(df, key, *args):
        if SLICE in key:
            sizes.extend(values(df.groupBy(*key).count(), "count"))
        return map_groups(df, key, *args)

    expected = job(make_shared_address_positions(spark)).toArrow()
    sizes = []
    monkeypatch.setattr(f"{job.__module__}.map_groups", map_groups_spy)
    assert_same_rows(
        job(
            make_shared_address_positions(
                create_session_with_config(spark, {SLICE_ROWS_CONF: "2000"})
            )
        ),
        expected,
    )
    assert 2000 < max(sizes) < 2400


def test_splitting_addresses_keeps_every_valid_position(archive):
    split_df = run_query(plans.split_shared_addresses, archive).filter(
        "track >= 1 AND role IS NOT NULL"
    )
    assert_same_rows(
        split_df.select(*POSITION.names),
        archive.positions.filter(has_valid_coordinates()),
    )


def test_sampling_selects_whole_tracks_independently_of_other_aircraft(spark):
    def count_sampled_rows(aircraft_count):
        df = spark.range(3 * aircraft_count).selectExpr("hex(id div 3) AS icao24")
        return dict(
            values(
                tracks.sample_tracks(df).groupBy("icao24").count(), "icao24", "count"
            )
        )

    small_sample = count_sampled_rows(400)
    large_sample = count_sampled_rows(10_000)
    assert set(large_sample.values()) == {3}
    assert small_sample.keys() == {
        address for address in large_sample if int(address, 16) < 400
    }
    assert abs(len(large_sample) - 1000) <= 120
