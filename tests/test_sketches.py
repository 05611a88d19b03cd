"""Tests that sketch estimates stay within their error bounds of the exact results."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tests.support import (
    make_dataframe,
    position,
    collect_records,
    run_query,
    run_duckdb_query,
    values,
)
from trackwatch.functions.times import HOUR
from trackwatch.jobs.sectors import store_aircraft_sketches
from trackwatch.operators import sketches
from trackwatch.operators.spatial import SectorIndex
from trackwatch.plans import ingest, ingest_sql, sectors, sectors_sql
from trackwatch.schemas import SECTOR


def assert_heavy_hitters(estimates_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row["icao24"]: row for row in collect_records(estimates_df)}
    assert {
        address for address, count in exact_counts.items() if count >= 0.001 * total
    } <= estimates.keys()
    for address, row in estimates.items():
        assert exact_counts[address] >= 0.0005 * total
        assert abs(row["vectors"] - exact_counts[address]) <= 0.0005 * total
        assert row["total"] == total


def test_archive_heavy_hitters_are_within_error_bounds(archive):
    exact_counts = {
        row["icao24"]: row["vectors"]
        for row in collect_records(
            run_duckdb_query(ingest_sql.VECTORS_PER_ADDRESS, archive.path)
        )
    }
    assert_heavy_hitters(
        run_query(ingest.approx_heavy_addresses, archive), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    vectors = spark.range(300_000).selectExpr(
        "string(if(id % 3 = 0, -floor(sqrt(id / 3)), id)) AS icao24"
    )
    assert_heavy_hitters(
        sketches.heavy_hitter_addresses(vectors),
        dict(values(vectors.groupBy("icao24").count(), "icao24", "count")),
    )


def test_approx_aircraft_counts_are_within_tolerance_at_every_level(archive):
    key = ["level", "sector_code", "hour_start"]
    exact_counts = collect_records(
        run_duckdb_query(sectors_sql.EXACT_AIRCRAFT_COUNTS, archive.path), *key
    )
    expected = [
        {**row, "aircraft": pytest.approx(row["aircraft"], rel=0.05, abs=2)}
        for row in exact_counts
    ]
    assert (
        collect_records(run_query(sectors.approx_aircraft_counts, archive), *key)
        == expected
    )


def test_hourly_sketches_are_retained_without_their_source_positions(store):
    empty_index = SectorIndex(make_dataframe(store.spark, [], SECTOR))
    for seconds, aircraft in ((0, range(30_000)), (HOUR, range(20_000, 50_000))):
        positions = make_dataframe(
            store.spark, [position(seconds, icao24=str(number)) for number in aircraft]
        )
        store_aircraft_sketches(store, positions, empty_index)
    total = sketches.aircraft_counts(store.aircraft_sketches.read()).filter(
        "level = 'total'"
    )
    assert values(total, "positions", "aircraft") == [
        (60_000, pytest.approx(50_000, rel=0.05))
    ]


def test_approx_quantiles_are_within_rank_error(archive):
    accels_by_sector = defaultdict(list)
    for row in collect_records(
        run_duckdb_query(sectors_sql.SECTOR_ACCELERATIONS, archive.path), "accel"
    ):
        accels_by_sector[row["sector_code"]].append(row["accel"])
    estimates = collect_records(run_query(sectors.approx_accel_quantiles, archive))
    assert len(estimates) == 4 * len(accels_by_sector)
    for row in estimates:
        sorted_accels = accels_by_sector[row["sector_code"]]
        quantile = row["quantile"]
        min_rank = max(math.floor((quantile - 0.0005) * len(sorted_accels)), 1)
        max_rank = min(
            math.ceil((quantile + 0.0005) * len(sorted_accels)) + 1, len(sorted_accels)
        )
        assert row["pairs"] == len(sorted_accels)
        assert (
            sorted_accels[min_rank - 1]
            <= row["acceleration"]
            <= sorted_accels[max_rank - 1]
        )
