"""Redraw sector boundaries to fit the traffic and balance load, keeping each sector near its current location."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    hypot,
    percentile_approx,
    row_number,
    sort_array,
    struct,
)

from trackwatch.functions.geo import has_valid_coordinates
from trackwatch.operators.spatial import SectorIndex, sector_extents
from trackwatch.schemas import COORDINATE_COLUMNS
from trackwatch.session import checkpoint

# Maximum columns and rows in the grid used to choose boundaries. Each is a quantile bucket of the traffic.
_GRID_SIZE = 256
_CELL_KEY = ["column", "row"]
# Candidate seed cells per sector per round. If other sectors take them all, the next round fetches more.
_MAX_SEED_CANDIDATES = 16
# Offset in degrees between a boundary and the positions that define it, since points on an edge match no sector.
_EDGE_EPSILON = 1e-7
# Padding in degrees around a new sector's traffic, where neighbouring sectors allow.
_MARGIN = 0.02

# Maps each bounding box corner to its two adjacent sides and the signs of their inward directions.
_CORNERS = {
    "sw": ("west", "south", 1, 1),
    "se": ("east", "south", -1, 1),
    "ne": ("east", "north", -1, -1),
    "nw": ("west", "north", 1, -1),
}
# A bounding box with its four corners clipped diagonally by the lengths sw, se, ne and nw.
_OCTAGON_SQL = """
    array(transform(
        array(array(west + sw, south), array(east - se, south), array(east, south + se),
              array(east, north - ne), array(east - ne, north), array(west + nw, north),
              array(west, north - nw), array(west, south + sw), array(west + sw, south)),
        p -> struct(p[0] AS x, p[1] AS y)))
"""


def redraw_sectors(positions: DataFrame, sectors: DataFrame) -> DataFrame:
    """Propose new ``rings`` for each sector that has traffic, with its load before and after.

    Each sector is assigned a seed cell near the centroid of its traffic. The grid is recursively bisected so that
    the load on each side best matches its number of seeds, until every tile has one seed. Each tile is then clipped
    to the bounding octagon of its traffic. A sector with no traffic, or no available seed cell, keeps its
    geometry. ``moved_degrees`` is the distance the sector's centre would move.
    """
    points = positions.filter(has_valid_coordinates()).select(*COORDINATE_COLUMNS)
    probs = [i / _GRID_SIZE for i in range(1, _GRID_SIZE)]
    quantiles = points.agg(
        *(
            percentile_approx(axis, probs, 10 * _GRID_SIZE)
            for axis in COORDINATE_COLUMNS
        )
    ).first()
    edges = [
        [-np.inf, *sorted({q + _EDGE_EPSILON for q in values or [0.0]}), np.inf]
        for values in quantiles
    ]
    binned = Bucketizer(
        splitsArray=edges, inputCols=COORDINATE_COLUMNS, outputCols=_CELL_KEY
    ).transform(points)
    binned = binned.withColumns({name: col(name).cast("long") for name in _CELL_KEY})

    counts = (
        SectorIndex(sectors)
        .memberships(binned)
        .groupBy(col("sector_code").alias("code"), *_CELL_KEY)
    )
    counts = checkpoint(
        counts.agg(
            F.count("*").alias("own"),
            expr("count_if(sector_code = winner_code) AS won"),
        )
    )
    density = np.zeros([len(axis_edges) - 1 for axis_edges in edges])
    for column, row, count in binned.groupBy(*_CELL_KEY).count().collect():
        density[column, row] = count
    seeds = _assign_seed_cells(counts)
    tiles = _split_into_tiles(density, np.array(list(seeds))) if seeds else ()
    outlines = _compute_tile_outlines(
        binned, {seeds[seed]: bounds for seed, bounds in tiles}, edges
    )

    loads = counts.groupBy("code").agg(F.sum("won").alias("positions_before"))
    centres = sector_extents(sectors).select(
        "code", "label_longitude", "label_latitude"
    )
    return (
        sectors.join(centres, "code")
        .join(loads, "code", "left")
        .join(outlines, "code", "left")
        .selectExpr(
            "code",
            "name",
            "new_rings IS NOT NULL AS redrawn",
            "coalesce(positions_before, 0) AS positions_before",
            "coalesce(positions_after, 0) AS positions_after",
            "hypot((west + east) / 2 - label_longitude, (south + north) / 2 - label_latitude) AS moved_degrees",
            "coalesce(new_rings, rings) AS rings",
        )
    )


def _assign_seed_cells(counts: DataFrame) -> dict[tuple[int, int], str]:
    """Greedily assign each sector a seed cell and return a mapping from cell to sector code.

    Sectors with the fewest candidates go first, and prefer cells with traffic that is currently assigned to them.
    """
    window = Window.partitionBy("code")
    centroid = (
        F.sum(col(name) * col("own")).over(window) / F.sum("own").over(window)
        for name in _CELL_KEY
    )
    scored = counts.withColumn(
        "off_middle",
        hypot(*(col(name) - mean for name, mean in zip(_CELL_KEY, centroid))),
    )
    rank = row_number().over(window.orderBy(col("won") == 0, "off_middle", *_CELL_KEY))
    choices = sort_array(collect_list(struct("choice", *_CELL_KEY))).alias("choices")
    unassigned, seeds = scored, {}
    while True:
        ranked = unassigned.withColumn("choice", rank)
        candidates = (
            ranked.filter(col("choice") <= _MAX_SEED_CANDIDATES)
            .groupBy("code")
            .agg(choices)
            .collect()
        )
        num_assigned = 0
        for code, cells in sorted(
            candidates, key=lambda sector: (len(sector.choices), sector.code)
        ):
            if free_cells := [
                (column, row) for _, column, row in cells if (column, row) not in seeds
            ]:
                seeds[free_cells[0]] = code
                num_assigned += 1
        if num_assigned == len(candidates):
            return seeds
        seed_rows = [
            {"column": column, "row": row, "code": code}
            for (column, row), code in seeds.items()
        ]
        assigned = broadcast(
            counts.sparkSession.createDataFrame(pa.Table.from_pylist(seed_rows))
        )
        unassigned = scored.join(assigned, "code", "left_anti").join(
            assigned, _CELL_KEY, "left_anti"
        )


def _split_into_tiles(
    density: np.ndarray, seeds: np.ndarray
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield each seed cell with its tile's bounds, as start (inclusive) and end (exclusive) cells."""
    stack = [(seeds, np.array([(0, 0), density.shape]))]
    while stack:
        seeds, bounds = stack.pop()
        if len(seeds) == 1:
            yield tuple(seeds[0].tolist()), bounds
            continue
        tile_density = density[bounds[0, 0] : bounds[1, 0], bounds[0, 1] : bounds[1, 1]]
        _, axis, split_index = min(
            _find_best_split(tile_density, seeds - bounds[0], axis) for axis in (0, 1)
        )
        low, high = bounds.copy(), bounds.copy()
        low[1, axis] = high[0, axis] = bounds[0, axis] + split_index
        stack += [
            (seeds[seeds[:, axis] < low[1, axis]], low),
            (seeds[seeds[:, axis] >= low[1, axis]], high),
        ]


def _find_best_split(
    density: np.ndarray, seeds: np.ndarray, axis: int
) -> tuple[float, int, int]:
    """Return the cost, axis and index of the best split with seeds on both sides.

    The cost is the fraction of the load on the wrong side, divided by the smaller fraction of seeds.
    This favours splits near the middle, which keep tiles compact.
    """
    load_cdf = np.cumsum(density.sum(axis=1 - axis)) / density.sum()
    seed_cdf = np.cumsum(np.bincount(seeds[:, axis], minlength=len(load_cdf))) / len(
        seeds
    )
    with np.errstate(divide="ignore"):
        costs = (np.abs(load_cdf - seed_cdf) + 0.01) / np.minimum(
            seed_cdf, 1 - seed_cdf
        )
    return costs.min(), axis, int(costs.argmin()) + 1


def _compute_tile_outlines(
    binned: DataFrame, tiles: dict[str, np.ndarray], edges: list[list[float]]
) -> DataFrame:
    """Compute the position count, bounding box and outline of the traffic in each tile."""
    cells = [
        {
            "column": column,
            "row": row,
            "code": code,
            "limits": [edges[0][x0], edges[0][x1], edges[1][y0], edges[1][y1]],
        }
        for code, ((x0, y0), (x1, y1)) in tiles.items()
        for column, row in product(range(x0, x1), range(y0, y1))
    ]
    schema = pa.schema(
        {
            "column": pa.int64(),
            "row": pa.int64(),
            "code": pa.string(),
            "limits": pa.list_(pa.float64()),
        }
    )
    # Safe to broadcast: the lookup has one row per grid cell, and the grid size is bounded.
    extents = (
        binned.join(
            broadcast(
                binned.sparkSession.createDataFrame(pa.Table.from_pylist(cells, schema))
            ),
            _CELL_KEY,
        )
        .groupBy("code")
        .agg(
            F.count("*").alias("positions_after"),
            expr(f"greatest(min(longitude) - {_MARGIN}, min(limits[0])) AS west"),
            expr(f"least(max(longitude) + {_MARGIN}, min(limits[1])) AS east"),
            expr(f"greatest(min(latitude) - {_MARGIN}, min(limits[2])) AS south"),
            expr(f"least(max(latitude) + {_MARGIN}, min(limits[3])) AS north"),
            *(
                expr(f"min({a} * longitude + {b} * latitude) AS {name}")
                for name, (_, _, a, b) in _CORNERS.items()
            ),
        )
    )
    max_corner_offset = "least(east - west, north - south) / 2"
    corner_offsets = {
        name: expr(
            f"greatest(least({name} - ({a} * {x} + {b} * {y}) - {_MARGIN}, {max_corner_offset}), 0)"
        )
        for name, (x, y, a, b) in _CORNERS.items()
    }
    return (
        extents.withColumns(corner_offsets)
        .withColumn("new_rings", expr(_OCTAGON_SQL))
        .drop(*_CORNERS)
    )
