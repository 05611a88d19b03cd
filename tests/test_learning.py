"""Test models for holdout quality, data leakage and handling of invalid or missing input."""

from __future__ import annotations

import json
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, median, when

from tests.support import (
    assert_same_rows,
    make_dataframe,
    position,
    collect_records,
    run_query,
    values,
)
from trackwatch.functions.geo import has_valid_coordinates, great_circle_metres_from
from trackwatch.functions.numbers import is_finite
from trackwatch.functions.times import EPOCH
from trackwatch.learning import boundaries, centres, forecast, routes, speeds, verdicts
from trackwatch.operators.spatial import SectorIndex
from trackwatch.plans import HELD_OUT_FROM, learning
from trackwatch.schemas import COORDINATE_COLUMNS


@pytest.fixture(params=["awkward", "empty"])
def unruly(request):
    return request.getfixturevalue(request.param)


def collect_arrays(df, *columns):
    table = df.select(*columns).toArrow()
    return [table[column].to_numpy() for column in columns]


def test_glitches_score_higher_without_holdout_label_leakage(sample, tmp_path):
    def score_with_reviews(reviews, model_subdir):
        return verdicts.score_events(
            sample.events,
            reviews,
            sample.positions,
            HELD_OUT_FROM,
            str(tmp_path / model_subdir),
        )

    scored_df = score_with_reviews(sample.reviews, "all")
    (glitch_scores,), (real_scores,) = (
        collect_arrays(
            scored_df.filter(f"held_out AND label = '{label}'"), "glitch_score"
        )
        for label in ("glitch", "real")
    )
    auc = (np.sign(glitch_scores[:, None] - real_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert json.loads((tmp_path / "all/quality.json").read_text())[
        "area_under_roc"
    ] == pytest.approx(auc)
    rescored_df = score_with_reviews(
        sample.reviews.join(scored_df.filter("held_out"), "event_id", "left_anti"),
        "blind",
    )
    assert_same_rows(rescored_df.drop("label"), scored_df.drop("label"))


def test_speed_estimates_are_accurate_without_target_leakage(sample, tmp_path):
    estimates_df = run_query(learning.learn_missing_speeds, sample)
    holdout_df = estimates_df.filter(col("held_out") & is_finite("velocity"))
    ids, estimate, velocity = collect_arrays(holdout_df, "id", "estimate", "velocity")
    assert np.median(np.abs(estimate - velocity)) <= 5
    is_selected = col("id") == int(ids[len(ids) // 2])
    perturbed_df = sample.positions.withColumn(
        "velocity", when(is_selected, 999.0).otherwise(col("velocity"))
    )
    reestimated_df = speeds.estimate_speeds(perturbed_df, HELD_OUT_FROM, str(tmp_path))
    assert values(reestimated_df.filter(is_selected), "estimate") == pytest.approx(
        values(estimates_df.filter(is_selected), "estimate")
    )


def test_forecast_error_is_at_most_one_fifth_of_stationary_baseline(sample):
    origins = sample.positions.selectExpr(
        "id", "icao24", *(f"{name} AS origin_{name}" for name in COORDINATE_COLUMNS)
    )
    targets = sample.positions.selectExpr(
        "icao24", "last_contact AS target_contact", *COORDINATE_COLUMNS
    )
    forecasts = run_query(learning.learn_next_position, sample).filter("held_out")
    joined_df = forecasts.join(origins, "id").join(
        targets, ["icao24", "target_contact"]
    )
    forecast_error, baseline_error = joined_df.agg(
        median(great_circle_metres_from("predicted_")),
        median(great_circle_metres_from("origin_")),
    ).first()
    assert forecast_error <= baseline_error / 5


def test_forecast_targets_first_position_in_horizon_without_leakage(spark, tmp_path):
    future_points = {
        "near": [(59.999999, 0), (60, 0), (70, 0)],
        "far": [(60, 9)],
        "last": [(85, 0)],
        "none": [(85.000001, 0)],
    }
    rows = [
        position(0, id=position_id, icao24=name)
        for position_id, name in enumerate(future_points, start=-4)
    ]
    rows += [
        position(s, None, icao24=name, latitude=float(y))
        for name, points in future_points.items()
        for s, y in points
    ]
    near, far, last = collect_records(
        forecast.forecast_positions(
            make_dataframe(spark, rows), HELD_OUT_FROM, str(tmp_path)
        ),
        "id",
    )
    assert {**near, "id": far["id"]} == far
    assert (last["target_contact"] - near["target_contact"]).total_seconds() == 25


def test_ground_state_recall_is_high_for_both_classes(sample):
    predictions = run_query(learning.learn_ground_state, sample).filter(
        "held_out AND on_ground IS NOT NULL"
    )
    recalls = predictions.groupBy("on_ground").agg(
        expr("avg(int(predicted_ground = on_ground)) AS recall")
    )
    assert [recall >= 0.85 for recall in values(recalls, "recall")] == [True, True]


@pytest.mark.parametrize(
    "query", [learning.learn_ground_state, learning.learn_missing_speeds]
)
def test_saved_model_scores_without_training_data(sample, tmp_path, query):
    expected = (
        run_query(query, sample, model_dir=str(tmp_path)).drop("held_out").toArrow()
    )
    assert_same_rows(
        run_query(query, sample, model_dir=str(tmp_path), held_out_from=EPOCH).drop(
            "held_out"
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("name", "table", "key", "is_sound"),
    [
        ("learn_event_verdicts", "events", "id", "glitch_score BETWEEN 0 AND 1"),
        (
            "learn_missing_speeds",
            "positions",
            "id",
            "estimate >= 0 AND estimate < double('inf')",
        ),
        ("learn_ground_state", "vectors", "vector_id", "predicted_ground IS NOT NULL"),
    ],
)
def test_every_row_gets_one_valid_score(unruly, name, table, key, is_sound):
    valid_df = run_query(getattr(learning, name), unruly).filter(is_sound)
    assert values(valid_df, valid_df.columns[0]) == sorted(
        set(values(getattr(unruly, table), key))
    )


def test_forecasts_and_route_scores_are_always_finite(unruly):
    assert np.isfinite(
        collect_arrays(
            run_query(learning.learn_next_position, unruly),
            *(f"predicted_{n}" for n in COORDINATE_COLUMNS),
        )
    ).all()
    assert np.isfinite(
        collect_arrays(run_query(learning.learn_route_patterns, unruly), "stray_score")
    ).all()


def test_centres_match_cluster_means_with_error_bounded_by_grid_baseline(archive):
    clusters = collect_records(
        run_query(learning.learn_traffic_centres, archive), "centre"
    )
    low_speed_df = archive.positions.filter(
        has_valid_coordinates() & col("velocity").between(0, 120)
    )
    points = np.column_stack(collect_arrays(low_speed_df, *COORDINATE_COLUMNS))
    assert [row["centre"] for row in clusters] == list(
        range(1, min(len(np.unique(points, axis=0)), 16) + 1)
    )
    if not clusters:
        return
    centroids = [(row["longitude"], row["latitude"]) for row in clusters]
    assert centroids == sorted(centroids)
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for i, row in enumerate(clusters):
        is_member = squared_distances.argmin(axis=1) == i
        assert row["positions"] == is_member.sum()
        assert row["squared_error"] == pytest.approx(
            squared_distances[is_member, i].sum()
        )
        assert np.hypot(*(points[is_member].mean(axis=0) - centroids[i])) <= 0.01
    cells = np.minimum(
        (points - points.min(axis=0)) / np.ptp(points, axis=0) * 4, 3
    ).astype(int) @ [4, 1]
    grid_error = sum(
        points[cells == cell].var(axis=0).sum() * (cells == cell).sum()
        for cell in set(cells)
    )
    assert sum(row["squared_error"] for row in clusters) <= 1.2 * grid_error


def test_few_distinct_points_yield_one_centre_each(spark):
    longitudes = [-75.0, -75.0, -75.000001, -71.0]
    centres_df = centres.traffic_centres(
        make_dataframe(
            spark, [position(n, longitude=x) for n, x in enumerate(longitudes)]
        )
    )
    assert values(centres_df, "centre", "positions") == [(1, 1), (2, 2), (3, 1)]


def test_off_route_flight_has_highest_outlier_score(spark, tmp_path):
    rng = Random(8)

    def make_flight(icao24, latitude, detour=0.0):
        latitude += rng.uniform(-0.01, 0.01)
        coords = [
            (-77 + step / 20, latitude + detour * min(step, 60 - step) / 30)
            for step in range(61)
        ]
        return [
            position(20 * n, icao24=icao24, longitude=x, latitude=y)
            for n, (x, y) in enumerate(coords)
        ]

    on_route_rows = [
        row
        for n in range(20)
        for corridor, y in (("north", 42), ("south", 39))
        for row in make_flight(f"{corridor}{n}", y)
    ]
    positions = make_dataframe(spark, on_route_rows + make_flight("stray", 39, 0.6))
    scored = collect_records(
        routes.route_patterns(positions, str(tmp_path)), "stray_score"
    )
    north_routes, south_routes = (
        {row["route"] for row in scored if corridor in row["icao24"]}
        for corridor in ("north", "south")
    )
    assert len(scored) == 41 and north_routes.isdisjoint(south_routes)
    assert scored[-1]["icao24"] == "stray"
    assert scored[-1]["stray_score"] > 5 * scored[-2]["stray_score"]


def test_finds_100_routes_and_scores_short_detour_highest(spark, tmp_path):
    rng = Random(9)

    def make_flight(icao24, corridor, detour_minutes=()):
        latitude = 30 + corridor / 10 + rng.uniform(-0.01, 0.01)
        coords = [
            (-77 + minute / 20, latitude + (minute in detour_minutes))
            for minute in range(100)
        ]
        return [
            position(60 * n, icao24=icao24, longitude=x, latitude=y)
            for n, (x, y) in enumerate(coords)
        ]

    on_route_rows = [
        row
        for corridor in range(100)
        for n in range(4)
        for row in make_flight(f"{corridor}-{n}", corridor)
    ]
    positions = make_dataframe(spark, on_route_rows + make_flight("stray", 50, [9]))
    scored = collect_records(
        routes.route_patterns(positions, str(tmp_path)), "stray_score"
    )
    route_corridor_pairs = {(row["route"], row["icao24"][:-2]) for row in scored[:-1]}
    assert (
        len(route_corridor_pairs)
        == len({route for route, _ in route_corridor_pairs})
        == 100
    )
    assert (scored[-1]["icao24"], scored[-1]["deviation_km"]) == (
        "stray",
        pytest.approx(111, abs=3),
    )


def make_shapes_df(spark, points, id_column):
    schema = ", ".join(
        [f"{id_column} long", *(f"{axis} double" for axis in routes._SHAPE)]
    )
    return spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points.tolist())], schema
    )


def test_nearest_route_search_is_exact_and_prunes_candidates(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_within = routes._within
    pair_counts = []
    cells = rng.uniform(-25, 25, (2500, 6))
    route_shapes = rng.uniform(-25, 25, (1000, 6))
    cells[0] = 9000

    def within_spy(*args):
        pair_counts.append((pairs_df := original_within(*args)).count())
        return pairs_df

    monkeypatch.setattr(routes, "_within", within_spy)
    nearest_df = routes._nearest_routes(
        make_shapes_df(spark, cells, "cell"),
        make_shapes_df(spark, route_shapes, "route"),
        5,
    )
    distances = np.array(
        [np.sqrt(((route_shapes - cell) ** 2).sum(axis=1) / 3) for cell in cells]
    )
    expected = [
        (cell_id, row.argmin(), row.min() <= 5) for cell_id, row in enumerate(distances)
    ]
    assert values(nearest_df, "cell", "route", "is_own") == expected
    assert sum(pair_counts) < distances.size / 10


def test_flights_sharing_only_a_midpoint_are_not_candidate_pairs(spark):
    trajectories = np.array(
        [(-x, 0, x, -y, 0, y) for x in range(0, 600, 30) for y in range(0, 600, 30)],
        float,
    )
    cells = make_shapes_df(spark, trajectories, "cell")
    assert values(routes._candidates(cells, cells, 5), "cell") == list(
        range(len(trajectories))
    )


def test_single_flight_forms_its_own_route(spark, tmp_path):
    scored_df = routes.route_patterns(
        make_dataframe(spark, [position(0)]), str(tmp_path)
    )
    assert values(scored_df, "route", "route_flights", "stray_score") == [(1, 1, 0.0)]


@pytest.mark.parametrize("cells", [35, 50])
def test_overlapping_sectors_get_distinct_seed_cells_while_available(spark, cells):
    cell_exprs = f"id % {cells} AS column", "0L AS row"
    sector_cells = spark.range(40 * cells).selectExpr(
        f"string(id div {cells}) AS code", *cell_exprs, "1L AS own", "0L AS won"
    )
    seed_cells = boundaries._assign_seed_cells(sector_cells)
    assert len(seed_cells) == len({*seed_cells.values()}) == min(40, cells)


def test_redrawn_sectors_overlap_originals_and_improve_load_balance(archive):
    proposals = run_query(learning.learn_sector_boundaries, archive).cache()
    assert values(proposals, "code") == values(archive.sectors, "code")
    redrawn_df = proposals.filter("redrawn")
    index = SectorIndex(redrawn_df.withColumn("id", lit(0)))
    actual_counts = (
        index.memberships(archive.positions.filter(has_valid_coordinates()))
        .groupBy("sector_code")
        .count()
    )
    reported_counts = values(
        redrawn_df.filter("positions_after > 0"), "code", "positions_after"
    )
    assert values(actual_counts, "sector_code", "count") == reported_counts
    before, after = collect_arrays(redrawn_df, "positions_before", "positions_after")
    assert (
        not len(after) or after.std() / after.mean() < before.std() / before.mean() / 2
    )
    old_df, new_df = (
        sector_index.memberships(archive.positions)
        for sector_index in (SectorIndex(archive.sectors), index)
    )
    assert {*values(old_df.join(new_df, ["id", "sector_code"]), "sector_code")} == {
        *values(redrawn_df, "code")
    }
