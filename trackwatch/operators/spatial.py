"""Point-in-polygon and nearest-boundary joins between positions and sectors.

Coordinates are treated as planar degrees. A sector contains a point that lies inside its exterior ring,
outside its holes and not on any edge. Ring interiors follow the even-odd rule.

Sectors are indexed on a grid with one row per cell (see ``sector_grid``). Each point therefore matches
exactly one row in an equi-join, so no aggregation is needed afterwards.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from trackwatch.functions.geo import has_valid_coordinates, in_box
from trackwatch.operators import sector_grid
from trackwatch.operators.sector_grid import Grid
from trackwatch.session import new_scratch_path
from trackwatch.settings import BoundingBox
from trackwatch.sources.files import Folder, escape_glob

BROADCAST_BYTES = 128 * 2**20
_GRID_METADATA_FILE = "_grid.json"


def with_extents(sectors: DataFrame) -> DataFrame:
    """Add the bounding box of each sector's exterior ring: ``west``, ``east``, ``south`` and ``north``."""
    return sectors.selectExpr(
        "*",
        "array_min(get(rings, 0).x) AS west",
        "array_max(get(rings, 0).x) AS east",
        "array_min(get(rings, 0).y) AS south",
        "array_max(get(rings, 0).y) AS north",
    )


def sector_extents(sectors: DataFrame) -> DataFrame:
    """Return each sector's bounding box, with its centre as the label position."""
    label_exprs = [
        "(west + east) / 2 AS label_longitude",
        "(south + north) / 2 AS label_latitude",
    ]
    return with_extents(sectors).selectExpr(
        "code", "west", "east", "south", "north", *label_exprs
    )


class SectorIndex:
    """Spatial index for looking up the sectors of rows with ``longitude`` and ``latitude`` columns.

    Uses the finest grid guaranteed to fit within ``broadcast_bytes``, which avoids shuffling the points.
    If no grid fits, it falls back to a shuffle join and salts the hot cells.
    """

    def __init__(
        self, sectors: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> None:
        self._shapes = sector_grid.with_edges(
            with_extents(sectors).filter("west IS NOT NULL")
        )
        self._broadcast_bytes = broadcast_bytes

    def prepared(self) -> SectorIndex:
        """Materialise the grid cells and return this index, for jobs that use it repeatedly."""
        path = new_scratch_path(self._shapes.sparkSession, "sector-grid")
        self.save_grid(path)
        return self.on_saved_grid(path)

    def save_grid(self, path: str) -> None:
        """Write the grid metadata and cells to a new folder."""
        self._cells.write.parquet(path)
        metadata = {
            "grid": asdict(self._grid),
            "schema": self._cells.schema.jsonValue(),
        }
        Folder(self._shapes.sparkSession, path).write_json(
            _GRID_METADATA_FILE, metadata
        )

    def on_saved_grid(self, path: str) -> SectorIndex:
        """Load a grid written by ``save_grid`` for the same sectors and return this index."""
        spark = self._shapes.sparkSession
        metadata = Folder(spark, path).read_json(_GRID_METADATA_FILE)
        self._grid = Grid(**metadata["grid"])
        self._cells = spark.read.schema(
            StructType.fromJson(metadata["schema"])
        ).parquet(escape_glob(path))
        return self

    def classify(self, points: DataFrame) -> DataFrame:
        """Add ``sector_code`` and ``sector_name`` of the containing sector with the lowest id, if any."""
        sector_columns = (
            expr(f"get(_found, 0).{name} AS sector_{name}") for name in ("code", "name")
        )
        return self._winning(points).select(*points.columns, *sector_columns)

    def inside(self, points: DataFrame) -> DataFrame:
        """Return only the points inside a sector, with the ``sector_code`` that ``classify`` would assign."""
        return self._winning(points).select(
            *points.columns, expr("explode(slice(_found.code, 1, 1)) sector_code")
        )

    def memberships(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing sector, with ``sector_code`` and the point's ``winner_code``."""
        # With a plain explode, Spark would infer a filter that evaluates the containment test a second time.
        code_exprs = (
            "explode_outer(_found.code) AS sector_code",
            "get(_found, 0).code AS winner_code",
        )
        joined = self._containing(points.filter(self._in_bounds), self._cells)
        return joined.select(*points.columns, *map(expr, code_exprs)).filter(
            "sector_code IS NOT NULL"
        )

    def within(self, points: DataFrame) -> DataFrame:
        """Return the points inside any sector. The overall bounding box filter is pushed down to the scan."""
        return (
            self._winning(points.filter(self._in_bounds))
            .filter("size(_found) > 0")
            .select(*points.columns)
        )

    def nearest(self, points: DataFrame, max_distance: float = 0.25) -> DataFrame:
        """Find the nearest sector boundary within ``max_distance`` degrees for valid points outside all sectors.

        ``distance_degrees`` is rounded to six decimals, and ties are broken by lowest id.
        """
        margin = max_distance + 1e-6
        grid = Grid.fitting(
            sector_grid.estimate_boundary_size(self._shapes, margin),
            self._broadcast_bytes,
        )
        unmatched = self.classify(points.filter(has_valid_coordinates())).filter(
            "sector_code IS NULL"
        )
        joined = grid.join(
            unmatched, sector_grid.boundary_cells(self._shapes, grid, margin)
        )
        in_range = col("_closest.distance") <= max_distance
        return joined.withColumn("_closest", sector_grid.closest_edge()).select(
            *points.columns,
            when(in_range, col("_closest.code")).alias("sector_code"),
            when(in_range, col("_closest.distance")).alias("distance_degrees"),
        )

    @cached_property
    def _in_bounds(self) -> Column:
        bounds = self._shapes.selectExpr(
            "min(west)", "min(south)", "max(east)", "max(north)"
        ).first()
        return lit(False) if None in tuple(bounds) else in_box(BoundingBox(*bounds))

    @cached_property
    def _grid(self) -> Grid:
        return Grid.fitting(
            sector_grid.estimate_containment_size(self._shapes), self._broadcast_bytes
        )

    @cached_property
    def _cells(self) -> DataFrame:
        return sector_grid.containment_cells(self._shapes, self._grid)

    def _containing(self, points: DataFrame, cells: DataFrame) -> DataFrame:
        return self._grid.join(points, cells).withColumn(
            "_found", sector_grid.containing_sectors()
        )

    def _winning(self, points: DataFrame) -> DataFrame:
        """Like ``_containing``, for callers that need only the first matching sector."""
        return self._containing(points, sector_grid.prune_shadowed_sectors(self._cells))
