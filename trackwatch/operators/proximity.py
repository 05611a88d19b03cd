"""Nearest-neighbour search and callsign conflict detection for aircraft."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from trackwatch.functions.geo import (
    EARTH_RADIUS_M,
    has_valid_coordinates,
    great_circle_metres_from,
)
from trackwatch.functions.times import period_number, add_seconds
from trackwatch.operators.keys import with_group_stats
from trackwatch.operators.sequences import asof_join, positions_near
from trackwatch.schemas import COORDINATE_COLUMNS
from trackwatch.session import checkpoint

_POINT_COLUMNS = ["icao24", *COORDINATE_COLUMNS]
_CUBE_KEY = ["cube_x", "cube_y", "cube_z"]
# The grids use cubes in Earth-centred coordinates (metres) to avoid discontinuities at the poles and the
# antimeridian. Each level's cubes are a quarter as wide as those of the previous level.
_GRID_LEVELS = 7
_AXES = {
    "x": f"{EARTH_RADIUS_M}d * cos(radians(latitude)) * cos(radians(longitude))",
    "y": f"{EARTH_RADIUS_M}d * cos(radians(latitude)) * sin(radians(longitude))",
    "z": f"{EARTH_RADIUS_M}d * sin(radians(latitude))",
}
# Points in the same cube of this width form a cluster. The cube's diagonal is under half a metre.
_CLUSTER_WIDTH_M = 0.25
# Number of aircraft sharing a hot callsign that one task compares with the rest.
_AIRCRAFT_PER_TILE = 256


def nearest_aircraft(aircraft: DataFrame, max_distance: float = 10_000) -> DataFrame:
    """Add the nearest other aircraft within ``max_distance`` metres as ``neighbour`` and ``distance_m``.

    Distances are rounded to whole metres, and ties are broken by lowest address. Among aircraft with identical
    coordinates, the search runs only for the first two, because all others share the second one's result.
    """
    rank = row_number().over(Window.partitionBy(*COORDINATE_COLUMNS).orderBy("icao24"))
    points = aircraft.filter(has_valid_coordinates()).select(
        "icao24", *COORDINATE_COLUMNS
    )
    nearest_by_location = (
        _closest(
            checkpoint(
                points.withColumn("rank", rank).filter("rank <= 2").drop("rank")
            ),
            max_distance,
        )
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.min("icao24").alias("first"),
            min_by("closest", "icao24").alias("for_first"),
            max_by("closest", "icao24").alias("for_others"),
        )
    )
    nearest = expr("if(icao24 = first, for_first, for_others)")
    return with_group_stats(aircraft, nearest_by_location, COORDINATE_COLUMNS).select(
        *aircraft.columns,
        nearest["neighbour"].alias("neighbour"),
        nearest["distance_m"].alias("distance_m"),
    )


def _closest(points: DataFrame, max_distance: float) -> DataFrame:
    """Find each point's ``closest`` neighbour within ``max_distance``, dropping points that have none.

    Distances within a cluster all round to zero. Only its leader, the point with the lowest address, gets a
    full search, which bounds the searches per area regardless of point density. The candidates for the other
    members are the leader and those of its neighbours with an even lower address.
    """
    clustered = _with_cube(points, f"{_CLUSTER_WIDTH_M}d").select(
        *_POINT_COLUMNS, struct(*_CUBE_KEY).alias("huddle")
    )
    leaders = checkpoint(
        clustered.groupBy("huddle")
        .agg(
            F.min(struct(*_POINT_COLUMNS)).alias("leader"), count("*").alias("members")
        )
        .select("huddle", "members", "leader.*")
    )
    member_candidates = clustered.join(
        checkpoint(_find_tie_candidates(leaders.filter("members > 1"), points)),
        "huddle",
    )
    leader_candidates = _find_neighbour_candidates(leaders, points, max_distance)
    return (
        leader_candidates.unionByName(
            member_candidates.select(*leader_candidates.columns)
        )
        .filter("other.icao24 != icao24")
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min(_neighbour_candidate()).alias("closest"))
        .filter(col("closest.distance_m") <= max_distance)
    )


def _neighbour_candidate() -> Column:
    """Build a (distance, address) struct for the point ``other``. The minimum is the nearest neighbour."""
    return struct(
        floor(great_circle_metres_from("other.") + 0.5).alias("distance_m"),
        col("other.icao24").alias("neighbour"),
    )


def _find_tie_candidates(leaders: DataFrame, points: DataFrame) -> DataFrame:
    """Return, per cluster, each ``other`` point within a metre of the leader with an equal or lower address."""
    candidates = _with_cube(points, "1d").select(
        *_CUBE_KEY, struct(*_POINT_COLUMNS).alias("other")
    )
    nearby = _explode_to_nearby_cubes(
        leaders.withColumn("radius", lit(1.0)), "1d"
    ).join(candidates, _CUBE_KEY)
    return nearby.filter(
        expr("other.icao24 <= icao24") & (great_circle_metres_from("other.") < 1)
    ).select("huddle", "other")


def _find_neighbour_candidates(
    probes: DataFrame, points: DataFrame, max_distance: float
) -> DataFrame:
    """Pair each probe with every ``other`` point that could be its nearest neighbour.

    Any other probe in the same cube gives an upper bound on the nearest-neighbour distance. Each probe
    searches only that radius, at the matching grid level, so dense areas use a fine grid and the number of
    comparisons grows linearly rather than quadratically with the number of points.
    """
    width = f"({max_distance + 1}d / pow(4, level))"
    join_key = ["level", *_CUBE_KEY]
    other = struct(*_POINT_COLUMNS).alias("other")
    levels = expr(f"explode(sequence(0, {_GRID_LEVELS - 1}))")
    probes, points = (
        _with_cube(df.withColumn("level", levels), width) for df in (probes, points)
    )
    cube_min_max = probes.groupBy(*join_key).agg(
        F.min(other).alias("least"), F.max(other).alias("greatest")
    )
    bounded_probes = (
        with_group_stats(probes, cube_min_max.filter("least != greatest"), join_key)
        .withColumn("other", expr("if(least.icao24 != icao24, least, greatest)"))
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min(when(isnotnull("other"), _neighbour_candidate())).alias("bound"))
        .withColumn("radius", least("bound.distance_m", lit(float(max_distance))) + 1)
        .withColumn(
            "level",
            expr(
                f"least(int(log(4, {max_distance + 1}d / radius)), {_GRID_LEVELS - 1})"
            ),
        )
    )
    # Force a sort-merge join: Spark's size estimate ignores the per-level explode, so it might broadcast this side.
    candidates = points.select(*join_key, other).hint("merge")
    return (
        _explode_to_nearby_cubes(bounded_probes, width)
        .join(candidates, join_key)
        .filter(
            "bound IS NULL OR bound.distance_m > 0 OR other.icao24 <= bound.neighbour"
        )
        .filter(isnull("bound") | (_neighbour_candidate() <= col("bound")))
        .select(*_POINT_COLUMNS, "other")
    )


def _with_cube(points: DataFrame, width: str) -> DataFrame:
    """Add each point's cube coordinates. ``width`` is a SQL expression for the cube width in metres."""
    return points.withColumns(
        {
            f"cube_{axis}": expr(f"floor({metres} / {width})")
            for axis, metres in _AXES.items()
        }
    )


def _explode_to_nearby_cubes(points: DataFrame, width: str) -> DataFrame:
    """Explode each point into one row per cube within its ``radius`` along each axis."""
    for axis, metres in _AXES.items():
        cubes = f"sequence(floor(({metres} - radius) / {width}), floor(({metres} + radius) / {width}))"
        points = points.withColumn(f"cube_{axis}", explode(expr(cubes)))
    return points


def callsign_conflicts(positions: DataFrame, max_gap: float) -> DataFrame:
    """Return aircraft pairs that used the same callsign at most ``max_gap`` seconds apart, with the time range.

    To avoid a self-join of positions, each aircraft's use of a callsign is aggregated to its first and
    last timestamp per period of ``max_gap`` seconds. These spans identify the conflicts and bound their
    times, and as-of joins then find the exact first and last position involved.
    """
    with_callsign = positions.filter(col("callsign") != "").select(
        "callsign", "icao24", "last_contact"
    )
    usage_key = ["callsign", "icao24"]
    pair_key = ["callsign", "icao24_a", "icao24_b"]

    def build_overlap(side: str, other_side: str) -> Column:
        return struct(
            col(f"{side}.icao24"),
            greatest(
                f"{side}.first", add_seconds(f"{other_side}.first", -max_gap)
            ).alias("since"),
            least(f"{side}.last", add_seconds(f"{other_side}.last", max_gap)).alias(
                "until"
            ),
        )

    bounds = checkpoint(
        _join_adjacent_spans(with_callsign, max_gap)
        .select(
            "callsign",
            least("a.icao24", "b.icao24").alias("icao24_a"),
            greatest("a.icao24", "b.icao24").alias("icao24_b"),
            inline(array(build_overlap("a", "b"), build_overlap("b", "a"))),
        )
        .filter("since <= until")
        .groupBy(*pair_key, "icao24")
        .agg(F.min("since").alias("since"), F.max("until").alias("until"))
    )
    endpoints = bounds.select(*usage_key, explode(array("since", "until")).alias("end"))
    nearby = checkpoint(
        positions_near(
            with_callsign, endpoints, col("end"), max_gap, max_gap, usage_key
        )
    )
    with_first = asof_join(
        bounds, nearby, col("since"), max_gap, key=usage_key, forward=True
    )
    matched = asof_join(
        with_first.withColumnRenamed("match", "first"),
        nearby,
        col("until"),
        max_gap,
        key=usage_key,
    )
    return matched.groupBy(*pair_key).agg(
        F.min("first.last_contact").alias("first_at"),
        F.max("match.last_contact").alias("last_at"),
    )


def _join_adjacent_spans(positions: DataFrame, period_seconds: float) -> DataFrame:
    """Pair spans ``a`` and ``b`` of different aircraft that share a callsign in the same or consecutive periods."""
    spans = positions.groupBy(
        "callsign",
        "icao24",
        period_number("last_contact", period_seconds).alias("period"),
    ).agg(F.min("last_contact").alias("first"), F.max("last_contact").alias("last"))
    bucket_window = Window.partitionBy("callsign", "meeting")
    shared_spans = (
        spans.withColumn("meeting", expr("explode(array(period, period + 1))"))
        .withColumn(
            "shared",
            F.min("icao24").over(bucket_window) != F.max("icao24").over(bucket_window),
        )
        .withColumn("tiles", ceil(count("*").over(bucket_window) / _AIRCRAFT_PER_TILE))
        .filter("shared")
        .withColumn("span", struct("period", "icao24", "first", "last"))
    )
    earlier = shared_spans.selectExpr(
        "callsign", "meeting", "explode(sequence(0, tiles - 1)) AS tile", "span AS a"
    )
    later = shared_spans.filter("period = meeting").selectExpr(
        "callsign", "meeting", "pmod(xxhash64(icao24), tiles) AS tile", "span AS b"
    )
    return earlier.join(later, ["callsign", "meeting", "tile"]).filter(
        "a < b AND a.icao24 != b.icao24"
    )
