"""Cluster flights into common routes and measure how far each flight deviates from its route.

A flight's *shape* is the centroids of its first, middle and last third, so every minute contributes. Flights with
similar shapes are clustered into a route; the number of routes is not fixed in advance. Each minute of a flight is
then compared with the centreline of its nearest route.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    lag,
    lead,
    least,
    lit,
    percent_rank,
    sqrt,
    struct,
    transform,
    when,
)

from trackwatch.functions.geo import (
    METRES_PER_DEGREE,
    has_valid_coordinates,
    segment_distance,
)
from trackwatch.functions.times import MINUTE, gap_seconds, period_number
from trackwatch.learning.models import approx_median
from trackwatch.operators.keys import first_per_key, with_group_stats, with_rank
from trackwatch.operators.sequences import cumulative_frame
from trackwatch.session import checkpoint
from trackwatch.sources.files import escape_glob

_KM_PER_DEGREE = METRES_PER_DEGREE / 1000
_PARTS = 3
_SHAPE = [f"{axis}{part}" for axis in "xy" for part in range(_PARTS)]
_FLIGHT = ["icao24", "flight"]
# Minimum number of flights for a path to count as a route.
_LEAST_FLIGHTS = 3
# Minutes a flight may run ahead of or behind its route's typical progress without counting as a deviation.
_SLACK_MINUTES = 30
_BOX = [f"box{dim}" for dim in range(len(_SHAPE))]
# Comparing this many shape pairs costs no more than another search iteration.
_FEW_PAIRS = 1_000_000
# Upper bound on the distance between any two shapes.
_WORLD_KM = math.hypot(360, 180) * _KM_PER_DEGREE


def flight_minutes(positions: DataFrame, max_gap_seconds: float = 300) -> DataFrame:
    """Downsample to one mean position per aircraft and minute, with its ``flight`` and ``progress`` from 0 to 1.

    A gap longer than ``max_gap_seconds`` starts a new flight. Each aircraft's window partition holds at most
    1,440 rows per day, regardless of its reporting rate.
    """
    minutes = (
        positions.filter(has_valid_coordinates())
        .groupBy("icao24", period_number("last_contact", MINUTE).alias("minute"))
        .agg(
            avg("longitude").alias("x"),
            avg("latitude").alias("y"),
            F.min("last_contact").alias("first_contact"),
            F.max("last_contact").alias("last_contact"),
            count("*").alias("positions"),
        )
    )
    aircraft_window = Window.partitionBy("icao24").orderBy("minute")
    return (
        minutes.withColumn(
            "takes_off",
            gap_seconds(lag("last_contact").over(aircraft_window), "first_contact")
            > max_gap_seconds,
        )
        .withColumn(
            "flight", count_if("takes_off").over(cumulative_frame(aircraft_window))
        )
        .withColumn(
            "progress",
            percent_rank().over(Window.partitionBy(*_FLIGHT).orderBy("minute")),
        )
    )


def route_patterns(
    positions: DataFrame, folder: str, route_radius_km: float = 5
) -> DataFrame:
    """Assign each flight to its nearest ``route`` and score its deviation from that route.

    Shapes within ``route_radius_km`` of each other belong to one route. Routes are ranked by descending traffic, and
    their centrelines are saved in a new ``folder``. ``deviation_km`` is the maximum per-minute distance from the
    centreline. ``stray_score`` divides it by the median deviation of the route's member flights, floored at 1 km.
    """
    minutes = checkpoint(flight_minutes(positions))
    km_per_lon_degree = _KM_PER_DEGREE * max(
        math.cos(math.radians(round(minutes.agg(avg("y")).first()[0] or 0))), 0.01
    )
    minutes = minutes.withColumns(
        {"x": col("x") * km_per_lon_degree, "y": col("y") * _KM_PER_DEGREE}
    )
    cell_key = array(*(floor(col(name) / route_radius_km) for name in _SHAPE))
    flights = checkpoint(_shapes(minutes).withColumn("cell", cell_key))
    cells = checkpoint(
        flights.groupBy("cell").agg(count("*").alias("flights"), *_per_dimension(avg))
    )
    flights = with_group_stats(
        flights,
        _nearest_routes(
            cells, _select_route_cells(cells, route_radius_km), route_radius_km
        ),
        ["cell"],
    )

    route_minutes = minutes.join(
        flights.select(*_FLIGHT, "minutes", "route", "is_own"), _FLIGHT
    )
    route_durations = (
        flights.filter("is_own")
        .groupBy("route")
        .agg(approx_median(col("minutes")).alias("steps"))
    )
    step = F.round(col("progress") * (col("steps") - 1)).cast("long")
    route_minutes = checkpoint(
        with_group_stats(route_minutes, route_durations, ["route"]).withColumn(
            "step", step
        )
    )
    median_coords = approx_median(col("x") / km_per_lon_degree).alias(
        "longitude"
    ), approx_median(col("y") / _KM_PER_DEGREE).alias("latitude")
    centrelines = (
        route_minutes.filter("is_own").groupBy("route", "step").agg(*median_coords)
    )
    centrelines.write.parquet(f"{folder}/routes")
    centrelines = positions.sparkSession.read.schema(centrelines.schema).parquet(
        escape_glob(f"{folder}/routes")
    )
    centrelines = centrelines.withColumns(
        {
            "x": col("longitude") * km_per_lon_degree,
            "y": col("latitude") * _KM_PER_DEGREE,
        }
    )

    scored = checkpoint(
        flights.join(_compute_route_deviations(route_minutes, centrelines), _FLIGHT)
    )
    route_stats = (
        scored.filter("is_own")
        .groupBy("route")
        .agg(count("*"), approx_median(col("deviation_km")))
    )
    return with_group_stats(
        scored, route_stats.toDF("route", "route_flights", "usual_km"), ["route"]
    ).selectExpr(
        "icao24",
        "started_at",
        "ended_at",
        "positions",
        "route",
        "deviation_km",
        "route_flights",
        "deviation_km / greatest(usual_km, 1) AS stray_score",
    )


def _per_dimension(agg_func: Callable[[str], Column]) -> list[Column]:
    return [agg_func(name).alias(name) for name in _SHAPE]


def _shapes(minutes: DataFrame) -> DataFrame:
    """Aggregate to one shape per flight. An empty third falls back to the centroid of the whole flight."""
    part_index = least(floor(col("progress") * _PARTS), lit(_PARTS - 1))
    return minutes.groupBy(*_FLIGHT).agg(
        F.min("first_contact").alias("started_at"),
        F.max("last_contact").alias("ended_at"),
        F.sum("positions").alias("positions"),
        count("*").alias("minutes"),
        *_per_dimension(
            lambda name: coalesce(
                avg(when(part_index == int(name[1]), col(name[0]))), avg(name[0])
            )
        ),
    )


def _grid_dimensions(reach: float) -> list[tuple[Column, float]]:
    """Return (coordinate, bucket width) pairs for a shape's centre, direction and curvature along each axis.

    These are a rotation of the shape's coordinates, so none differs between two shapes by more than their distance.
    Most flights have near-zero curvature and fall well inside a single wide bucket.
    """
    dimensions = []
    for axis in "xy":
        first, middle, last = (col(f"{axis}{part}") for part in range(_PARTS))
        dimensions += [
            ((first + middle + last) / 3, 2 * reach),
            ((last - first) / math.sqrt(6), 2 * reach),
            ((first - 2 * middle + last) / math.sqrt(18), 4 * reach),
        ]
    return dimensions


def _candidates(cells: DataFrame, others: DataFrame, reach: float) -> DataFrame:
    """Generate candidate pairs by joining each cell to every ``other`` within ``reach`` of the cell's grid bucket.

    Buckets are bounded in all six dimensions, which caps the cells per bucket even where many routes cross. The join
    inputs are small relative to its output, so the partition count is set explicitly instead of estimated from size.
    """
    # The margin prevents rounding errors from dropping a pair that is exactly ``reach`` apart.
    bucket_cols = {}
    replicated = others.withColumn("other", struct("*"))
    margin = reach * 1.000001
    for name, (coord, width) in zip(_BOX, _grid_dimensions(reach)):
        min_bucket, bucket_cols[name], max_bucket = (
            floor((coord + offset) / width + 0.5) for offset in (-margin, 0, margin)
        )
        replicated = replicated.withColumn(
            name, explode(array(min_bucket, min_bucket + 1, min_bucket + 2))
        ).filter(col(name) <= max_bucket)
    spark = cells.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    bucketed = (
        cells.withColumns(bucket_cols)
        .repartition(num_partitions, *_BOX)
        .hint("shuffle_hash")
    )
    return bucketed.join(
        replicated.select(*_BOX, "other").repartition(num_partitions, *_BOX), _BOX
    ).drop(*_BOX)


def _within(cells: DataFrame, others: DataFrame, reach: float) -> DataFrame:
    """Join each cell to every ``other`` whose shape is within ``reach`` by root mean square ``distance``."""
    sum_squares_sql = " + ".join(
        f"({name} - other.{name}) * ({name} - other.{name})" for name in _SHAPE
    )
    pairs = _candidates(cells, others, reach).withColumn(
        "distance", sqrt(expr(sum_squares_sql) / _PARTS)
    )
    return pairs.filter(col("distance") <= reach)


def _select_route_cells(cells: DataFrame, reach: float) -> DataFrame:
    """Select the cells that are density peaks within ``reach`` and have enough flights in that neighbourhood."""
    other_is_denser = expr(
        "other.flights > flights OR other.flights = flights AND other.cell > cell"
    )
    agg_cols = bool_or(other_is_denser).alias("outdone"), F.sum("other.flights").alias(
        "near"
    )
    peaks = checkpoint(
        _within(cells, cells, reach)
        .groupBy(*cells.columns)
        .agg(*agg_cols)
        .filter("NOT outdone")
    )
    min_flights = min(_LEAST_FLIGHTS, peaks.agg(F.max("near")).first()[0] or 0)
    route_cells = peaks.filter(col("near") >= min_flights).withColumn(
        "quiet", -col("near")
    )
    return with_rank(route_cells, ["quiet", "cell"], "route").select("route", *_SHAPE)


def _nearest_routes(
    cells: DataFrame, routes: DataFrame, route_radius_km: float
) -> DataFrame:
    """Find each cell's nearest ``route``, setting ``is_own`` if it is within ``route_radius_km``.

    Unmatched cells are retried with a larger radius. While many pairs remain, the radius only doubles, so that each
    cell is compared with few routes beyond its nearest.
    """
    search_radius = route_radius_km
    matches = []
    unmatched_count = 0
    route_count = routes.count()
    while not matches or unmatched_count:
        pairs = _within(cells, routes, search_radius).select(
            "cell", "distance", "other.route"
        )
        matches.append(
            checkpoint(first_per_key(pairs, ["cell"], ["distance", "route"]))
        )
        cells = checkpoint(cells.join(matches[-1], "cell", "left_anti"))
        unmatched_count = cells.count()
        search_radius = 2 * (
            search_radius if unmatched_count * route_count > _FEW_PAIRS else _WORLD_KM
        )
    return reduce(DataFrame.union, matches).select(
        "cell", "route", (col("distance") <= route_radius_km).alias("is_own")
    )


def _compute_route_deviations(minutes: DataFrame, centrelines: DataFrame) -> DataFrame:
    """Compute each flight's maximum distance from the centreline segments around its expected progress."""
    route_window = Window.partitionBy("route").orderBy("step")
    end_coords = (
        coalesce(lead(axis).over(route_window), axis).alias(f"next_{axis}")
        for axis in "xy"
    )
    nearby_segments = (
        collect_list("segment")
        .over(route_window.rowsBetween(-_SLACK_MINUTES, _SLACK_MINUTES))
        .alias("stretch")
    )
    segments_by_step = centrelines.withColumn(
        "segment", struct("x", "y", *end_coords)
    ).select("route", "step", nearby_segments)
    point = col("x"), col("y")
    distances = transform(
        "stretch", lambda s: segment_distance(point, (s.x, s.y), (s.next_x, s.next_y))
    )
    joined = with_group_stats(minutes, segments_by_step, ["route", "step"])
    return joined.groupBy(*_FLIGHT).agg(
        F.round(F.max(array_min(distances)), 6).alias("deviation_km")
    )
