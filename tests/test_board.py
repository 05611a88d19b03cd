"""Tests for the flight board and its exports."""

from __future__ import annotations

import json
from pathlib import Path
from random import Random

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    at,
    box,
    crash_before,
    event,
    make_dataframe,
    poll,
    position,
    collect_records,
    run_query,
    sector,
    create_session_with_config,
    slots,
    run_duckdb_query,
    values,
    make_vector,
    write_archive,
)
from trackwatch.jobs.reporting import replay_archive
from trackwatch.operators import board
from trackwatch.operators.spatial import SectorIndex
from trackwatch.plans import board as plans
from trackwatch.plans import board_sql, sectors, sectors_sql
from trackwatch.schemas import EVENT, ANOMALY_DETAILS, POLL, SECTOR
from trackwatch.sources import geojson


@pytest.fixture(scope="module")
def flights(spark):
    positions = [
        position(-30, icao24="edge", callsign=None, longitude=-70.0),
        position(-30.000001, icao24="gone"),
        position(-20, icao24="flagged"),
        position(-1.5, None, icao24="flagged", callsign='Q"é', heading=NAN),
        position(5, 2.25, icao24="tied"),
    ]
    events = [
        event(-310, -300.000001, icao24="edge"),
        event(-5, icao24="gone"),
        event(-320, -300, icao24="flagged", implied_accel=9.0),
        event(-310, -300, icao24="flagged", implied_accel=2.25),
        event(-400, -300, icao24="tied"),
    ]
    index = SectorIndex(
        make_dataframe(spark, [sector(1, "S", box(-75, 40, -74, 41))], SECTOR)
    )
    return board.flight_board(
        make_dataframe(spark, positions),
        make_dataframe(spark, events, EVENT),
        index,
        at(0),
    ).cache()


def read_text_output(output_dir: Path) -> str:
    return "".join(
        part.read_text("utf-8") for part in sorted(output_dir.glob("part-*"))
    )


def read_json_output(output_dir: Path) -> dict:
    return json.loads(read_text_output(output_dir))


def test_position_and_event_windows_have_inclusive_start_and_no_upper_bound(flights):
    assert values(
        flights, "icao24", "callsign", "velocity", "sector_code", "implied_accel"
    ) == [
        ("edge", "UNKNOWN", 100.0, None, None),
        ("flagged", 'Q"é', None, "S", 2.25),
        ("tied", "TST1", 2.25, "S", 5.0),
    ]


def test_report_rounds_half_up_and_labels_missing_values(flights):
    assert values(
        board.flight_report(flights),
        "icao24",
        "speed",
        "heading",
        "sector",
        "acceleration",
    ) == [
        ("edge", "100.0 m/s", "90.0°", "En route", None),
        ("flagged", "N/A", "N/A", "Sector S (S)", "2.3 m/s²"),
        ("tied", "2.3 m/s", "90.0°", "Sector S (S)", "5.0 m/s²"),
    ]


def test_only_top_ranked_anomaly_is_announced(spark, flights):
    def get_unannounced(displayed_icao24):
        alerts = make_dataframe(spark, [event(0, -300, icao24=displayed_icao24)], EVENT)
        return values(board.unannounced_anomaly(flights, alerts), "icao24")

    assert get_unannounced("flagged") == ["tied"]
    assert get_unannounced("tied") == []


def test_only_flagged_features_have_an_anomaly_and_nulls_are_serialized(flights):
    collection = json.loads(
        "".join(
            geojson.iter_collection_lines(geojson.flight_features(flights), "icao24")
        )
    )
    unflagged, flagged, _ = collection["features"]
    assert unflagged == {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [-70.0, 40.5]},
        "properties": {
            "icao24": "edge",
            "callsign": "UNKNOWN",
            "velocity": 100.0,
            "heading": 90.0,
            "last_contact": "2026-03-11T12:19:30+00:00",
            "sector": None,
            "sector_code": None,
            "is_anomaly": False,
        },
    }
    properties = flagged["properties"]
    assert (properties["callsign"], properties["heading"], properties["sector"]) == (
        'Q"é',
        None,
        "Sector S",
    )
    assert properties["last_contact"] == "2026-03-11T12:19:58.500000+00:00"
    assert list(properties["anomaly"]) == ANOMALY_DETAILS.names


def test_empty_board_exports_empty_feature_collection(flights, tmp_path):
    geojson.write_flights(flights.limit(0), str(tmp_path))
    text = "".join(
        geojson.iter_collection_lines(
            geojson.flight_features(flights.limit(0)), "icao24"
        )
    )
    assert (
        read_json_output(tmp_path / "collection")
        == json.loads(text)
        == {"type": "FeatureCollection", "features": []}
    )


def test_json_lines_and_collection_contain_same_features_sorted_by_icao24(
    flights, tmp_path
):
    geojson.write_flights(flights, str(tmp_path))
    features = [
        json.loads(line) for line in read_text_output(tmp_path / "lines").splitlines()
    ]
    assert [feature["properties"]["icao24"] for feature in features] == [
        "edge",
        "flagged",
        "tied",
    ]
    assert read_json_output(tmp_path / "collection")["features"] == features


def test_export_path_can_contain_glob_characters(spark, flights, tmp_path):
    path = str(tmp_path / "a[1] {b}*")
    geojson.write_flights(flights, path)
    assert values(geojson.read_flights(spark, path), "icao24") == [
        "edge",
        "flagged",
        "tied",
    ]


def test_iter_collection_lines_has_no_row_limit(spark):
    features = spark.range(120_000).selectExpr("-id AS place", "string(id) AS feature")
    assert (
        json.loads("".join(geojson.iter_collection_lines(features, "place")))[
            "features"
        ]
        == [*range(120_000)][::-1]
    )


def test_multi_partition_collection_forms_one_sorted_document(spark, tmp_path):
    no_coalesce_session = create_session_with_config(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    sector_rows = [
        sector(n, f"S{n}", box(n, 0, n + 0.123456789, 1), name='"\n\\é')
        for n in range(50)
    ]
    geojson.write_collection(
        geojson.sector_features(
            make_dataframe(no_coalesce_session, sector_rows, SECTOR)
        ),
        str(tmp_path / "out"),
        "code",
    )
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_json_output(tmp_path / "out")["features"] == [
        {
            "type": "Feature",
            "geometry": {
                "type": "Polygon",
                "coordinates": [[[p["x"], p["y"]] for p in row["rings"][0]]],
            },
            "properties": {"code": row["code"], "name": row["name"]},
        }
        for row in sorted(sector_rows, key=lambda row: row["code"])
    ]


def test_exports_match_source_tables(archive):
    for query, statement in (
        (plans.flights_geojson, board_sql.EXPORTED_FLIGHTS),
        (sectors.sectors_geojson, sectors_sql.EXPORTED_SECTORS),
    ):
        assert_same_rows(
            run_query(query, archive).drop("feature"),
            run_duckdb_query(statement, archive.path),
        )


def test_nearest_aircraft_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, tmp_path
):
    rng, positions = Random(5), []
    for x, y, spread in [
        (-74, 40, 0),
        (-74, 40, 1e-5),
        (-74, 40, 1e-3),
        (-74, 40, 1),
        (180, 0, 0.3),
        (0, 90, 0.2),
    ]:
        for _ in range(60):
            longitude = (
                x + rng.uniform(-1, 1) * (180 if y == 90 else spread) + 180
            ) % 360 - 180
            location = {"longitude": longitude, "latitude": y - rng.random() * spread}
            positions.append(position(0, icao24=f"{rng.getrandbits(32):x}", **location))
    archive_dir = write_archive(tmp_path, flight_positions=positions)
    assert_same_rows(
        plans.nearest_aircraft(spark, archive_dir),
        run_duckdb_query(board_sql.NEAREST_AIRCRAFT, archive_dir),
    )


def test_nearest_aircraft_in_dense_clusters_where_distances_round_to_zero(
    spark, tmp_path
):
    rng, positions = Random(8), []
    for cluster_id, spread in enumerate((1e-9, 3e-6, 2e-5, 1e-4)):
        for i in range(300):
            location = {
                "longitude": cluster_id + rng.uniform(-1, 1) * spread,
                "latitude": 40 + i / 300 * spread,
            }
            icao24 = f"{cluster_id}-{i:03}" if i % 2 else f"{rng.getrandbits(32):x}"
            positions.append(position(0, icao24=icao24, **location))
    archive_dir = write_archive(tmp_path, flight_positions=positions)
    assert_same_rows(
        plans.nearest_aircraft(spark, archive_dir),
        run_duckdb_query(board_sql.NEAREST_AIRCRAFT, archive_dir),
    )


def test_replay_is_idempotent_after_crash_at_each_stage(store):
    polls = make_dataframe(
        store.spark,
        [
            poll(-10, [slots(make_vector(-12, 100))]),
            poll(0, [slots(make_vector(-2, 150))]),
        ],
        POLL,
    )
    store.positions.create()
    store.events.create()
    for table in (store.positions, store.events, store.board):
        with crash_before(table):
            replay_archive(store, polls, at(0))
    for _ in range(2):
        (exported,) = collect_records(
            geojson.read_flights(store.spark, replay_archive(store, polls, at(0)))
        )
        assert (exported["is_anomaly"], exported["detected_at"]) == (
            True,
            at(0).isoformat(),
        )
    assert [
        table.read().count() for table in (store.positions, store.events, store.board)
    ] == [2, 1, 1]
