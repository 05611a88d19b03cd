"""The geometry behind ``SectorIndex``: what each grid cell holds, and how a point is tested against it.

A point is tested with a ray to the east. Each edge gives -1 if the ray crosses it, 0 if the point lies
on it, and otherwise 1. The product over a ring is therefore -1 inside, 0 on the boundary and 1 outside.
Most rings do not touch a given cell, so their product is worked out once for the whole cell.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    pmod,
    xxhash64,
)

from trackwatch.functions.evaluation import prevent_pushdown
from trackwatch.schemas import OBSERVATION_KEY, COORDINATE_COLUMNS

# Powers of two, finest first, so that dividing a coordinate by the size never rounds.
_CELL_SIZES = (0.0625, 0.125, 0.25, 1.0)
_CELL_KEY = ["_cell_x", "_cell_y"]
_POINTS_PER_SALT = 100_000
# Upper bounds on the bytes that an edge and any other record take in a cell's row, apart from text.
_EDGE_BYTES, _RECORD_BYTES = 80, 64


@dataclass(frozen=True)
class Grid:
    """Square cells of ``size`` degrees. ``small`` says that a table of them fits a broadcast.

    Coordinates beyond the globe share the outermost cells, which bounds the number of cells.
    """

    size: float
    small: bool

    @classmethod
    def fitting(cls, footprint: DataFrame, limit: int) -> Grid:
        """The finest grid within ``limit`` bytes, if each row adds ``bytes`` over a ``width`` and ``height``."""
        total = "sum(bytes * (least(width, 360) / {0}d + 2) * (least(height, 360) / {0}d + 2))"
        totals = footprint.selectExpr(*map(total.format, _CELL_SIZES)).first()
        sizes = [
            size for size, needed in zip(_CELL_SIZES, totals) if (needed or 0) <= limit
        ]
        return cls(min(sizes, default=_CELL_SIZES[-1]), bool(sizes))

    def cell(self, degrees: str) -> str:
        return f"int(floor(least(greatest({degrees}, -180d), 180d) / {self.size}d))"

    def spread(self, rows: DataFrame, axis: str, low: str, high: str) -> DataFrame:
        """Copy rows into the cells from ``low`` to ``high`` along an axis, with each cell's limits and middle."""
        start = f"_cell_{axis} * {self.size}d"
        copies = rows.selectExpr(
            "*",
            f"explode(sequence({self.cell(low)}, {self.cell(high)})) AS _cell_{axis}",
        )
        return copies.selectExpr(
            "*",
            f"if({start} > -180, {start}, double('-inf')) AS min_{axis}",
            f"if({start} < 180, {start} + {self.size}d, double('inf')) AS max_{axis}",
            f"{start} + {self.size / 2}d AS mid_{axis}",
        )

    def join(self, points: DataFrame, cells: DataFrame) -> DataFrame:
        """Add the columns of each point's cell; null if that has no row or the point is not finite."""
        finite = "abs(longitude) < double('inf') AND abs(latitude) < double('inf')"
        placed = points.selectExpr(
            "*",
            f"if({finite}, {self.cell('longitude')}, NULL) AS _cell_x",
            f"{self.cell('latitude')} AS _cell_y",
        )
        if self.small:
            return placed.join(broadcast(cells), _CELL_KEY, "left")
        # This is the coarsest grid, so its 361 by 361 cells bound the broadcast of their loads.
        loads = broadcast(
            placed.groupBy(*_CELL_KEY).agg(
                ceil(count("*") / _POINTS_PER_SALT).alias("_salts")
            )
        )
        varying = xxhash64(
            *(
                name
                for name in (*COORDINATE_COLUMNS, *OBSERVATION_KEY)
                if name in points.columns
            )
        )
        salted = placed.join(loads, _CELL_KEY, "left").withColumn(
            "_salt", coalesce(pmod(varying, "_salts"), varying)
        )
        copies = cells.join(loads, _CELL_KEY).selectExpr(
            *cells.columns, "explode(sequence(0, _salts - 1)) AS _salt"
        )
        return salted.join(copies.hint("merge"), [*_CELL_KEY, "_salt"], "left")


def with_edges(sectors: DataFrame) -> DataFrame:
    """Turn each ring into its ``edges``, all leading north, and the ``sign`` that it has within the sector."""
    ends = "transform(slice(ring, 2, size(ring)), (p, i) -> sort_array(array((p.y, p.x), (ring[i].y, ring[i].x))))"
    edges = f"transform({ends}, e -> (e[0].x AS x0, e[0].y AS y0, e[1].x AS x1, e[1].y AS y1))"
    rings = f"transform(rings, (ring, number) -> (if(number = 0, -1d, 1d) AS sign, {edges} AS edges))"
    return sectors.withColumn("rings", expr(rings))


def _edge_side_sql(x: str, y: str) -> str:
    """Negative if the point is west of the line through the edge ``e``, and zero if it is on it."""
    return f"(({x} - e.x0) * (e.y1 - e.y0) - (e.x1 - e.x0) * ({y} - e.y0))"


def _ring_test_sql(x: str, y: str) -> str:
    """1 if the point is on the side of the ring ``r`` where its sector is; otherwise 0 or -1."""
    return f"""
        aggregate(r.edges, r.sign, (product, e) -> CASE
            WHEN {y} < e.y0 OR {y} > e.y1 THEN product
            WHEN {y} < e.y1 THEN product * signum({_edge_side_sql(x, y)})
            WHEN {x} <= e.x1 AND {x} >= if(e.y0 = e.y1, e.x0, e.x1) THEN 0d
            ELSE product END)"""


def estimate_containment_size(shapes: DataFrame) -> DataFrame:
    """A bound on what ``containment_cells`` holds, for ``Grid.fitting``."""
    records = (
        f"{_RECORD_BYTES} * (size(rings) + 2) + octet_length(concat_ws('', code, name))"
    )
    edges = f"transform(flatten(rings.edges), e -> (e.y1 - e.y0 AS height, {_EDGE_BYTES} AS bytes))"
    parts = (
        f"inline(array_append({edges}, (north - south AS height, {records} AS bytes)))"
    )
    return shapes.selectExpr("east - west AS width", parts)


def containment_cells(shapes: DataFrame, grid: Grid) -> DataFrame:
    """Per cell and by id, the ``_sectors`` that reach into it, each with the rings that are undecided there."""
    in_row = "transform(rings, r -> (r.sign, filter(r.edges, e -> e.y0 <= max_y AND e.y1 >= min_y) AS edges))"
    rows = grid.spread(shapes, "y", "south", "north").withColumn("rings", expr(in_row))
    rows = rows.repartition(
        shapes.sparkSession.sparkContext.defaultParallelism, "_cell_y"
    )

    not_behind = "greatest(e.x0, e.x1) >= min_x"
    # A little more than half a cell from the middle, so that rounding cannot hide an edge.
    reach = (
        "0.51d * ((max_x - min_x) * (e.y1 - e.y0) + (max_y - min_y) * abs(e.x1 - e.x0))"
    )
    touches = f"{not_behind} AND least(e.x0, e.x1) <= max_x AND abs({_edge_side_sql('mid_x', 'mid_y')}) <= {reach}"
    always_crossed = "(least(e.x0, e.x1) > max_x AND e.y0 <= min_y AND e.y1 >= max_y)"
    rings = f"""
        transform(rings, r -> if(
            exists(r.edges, e -> {touches}),
            (r.sign * pow(-1, size(filter(r.edges, e -> {always_crossed}))) AS sign,
             filter(r.edges, e -> {not_behind} AND NOT {always_crossed}) AS edges),
            ({_ring_test_sql('mid_x', 'mid_y')} AS sign, slice(r.edges, 1, 0) AS edges)))"""
    undecided = expr(f"filter({rings}, r -> r.sign < 1 OR size(r.edges) > 0)")
    return (
        grid.spread(rows, "x", "west", "east")
        .select(
            *_CELL_KEY, "id", "code", "name", prevent_pushdown(undecided).alias("rings")
        )
        .filter("forall(rings, r -> size(r.edges) > 0)")
        .groupBy(*_CELL_KEY)
        .agg(expr("sort_array(collect_list((id, code, name, rings))) AS _sectors"))
    )


def prune_shadowed_sectors(cells: DataFrame) -> DataFrame:
    """``containment_cells`` without the sectors that rank behind one which covers the whole cell."""
    first_cover = (
        "nullif(int(array_position(transform(_sectors, s -> size(s.rings)), 0)), 0)"
    )
    return cells.withColumn(
        "_sectors", expr(f"slice(_sectors, 1, coalesce({first_cover}, size(_sectors)))")
    )


def containing_sectors() -> Column:
    """The sectors that contain a point which is joined to its row of ``containment_cells``.

    Lambdas are interpreted, so the common cell, which one sector covers, is answered without any.
    """
    tested = f"filter(_sectors, s -> forall(s.rings, r -> {_ring_test_sql('longitude', 'latitude')} = 1))"
    return expr(
        f"if(size(_sectors) = 1 AND size(get(_sectors, 0).rings) = 0, _sectors, {tested})"
    )


def estimate_boundary_size(shapes: DataFrame, reach: float) -> DataFrame:
    """A bound on what ``boundary_cells`` holds, for ``Grid.fitting``."""
    return shapes.selectExpr("code", "inline(flatten(rings.edges))").selectExpr(
        f"abs(x1 - x0) + {2 * reach}d AS width",
        f"y1 - y0 + {2 * reach}d AS height",
        f"{_EDGE_BYTES} + octet_length(code) AS bytes",
    )


def boundary_cells(shapes: DataFrame, grid: Grid, reach: float) -> DataFrame:
    """Per cell, the ``_edges`` that can be the closest within ``reach`` for some point of it."""
    edges = shapes.selectExpr("id", "code", "inline(flatten(rings.edges))")
    edges = edges.selectExpr("*", "x1 - x0 AS dx", "y1 - y0 AS dy")
    for axis in "xy":
        ends = f"{axis}0, {axis}1"
        edges = grid.spread(
            edges, axis, f"least({ends}) - {reach}d", f"greatest({ends}) + {reach}d"
        )
    radius = grid.size / math.sqrt(2) + 1e-6
    return (
        edges.selectExpr(
            "*",
            "(id, code, x0, y0, dx, dy, nullif(dx * dx + dy * dy, 0) AS square) AS e",
        )
        .selectExpr(
            *_CELL_KEY, "e", f"{_edge_distance_sql('mid_x', 'mid_y')} AS distance"
        )
        .filter(col("distance") <= reach + radius)
        .withColumn("best", F.min("distance").over(Window.partitionBy(*_CELL_KEY)))
        .filter(col("distance") <= col("best") + 2 * radius)
        .groupBy(*_CELL_KEY)
        .agg(collect_list("e").alias("_edges"))
    )


def _edge_distance_sql(x: str, y: str) -> str:
    """The distance from a point to the edge ``e``, which leads from x0, y0 by dx, dy."""
    along = f"least(greatest((({x} - e.x0) * e.dx + ({y} - e.y0) * e.dy) / e.square, 0d), 1d)"
    return f"sqrt(pow({x} - (e.x0 + {along} * e.dx), 2) + pow({y} - (e.y0 + {along} * e.dy), 2))"


def closest_edge() -> Column:
    """``distance`` to six decimals, and ``code``, for a point that is joined to its row of ``boundary_cells``."""
    distance = (
        f"floor({_edge_distance_sql('longitude', 'latitude')} * 1e6 + 0.5d) / 1e6"
    )
    return expr(
        f"array_min(transform(_edges, e -> ({distance} AS distance, e.id, e.code)))"
    )
