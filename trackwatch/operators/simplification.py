"""Thinning tracks by the method of Douglas and Peucker (1973)."""

from __future__ import annotations

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from trackwatch.functions.geo import has_valid_coordinates, segment_distance
from trackwatch.operators.groups import map_groups
from trackwatch.operators.keys import with_group_stats
from trackwatch.operators.sequences import Runs
from trackwatch.schemas import COORDINATE_COLUMNS
from trackwatch.session import checkpoint
from trackwatch.settings import DEFAULTS, Settings

# A piece of a leg is named by the index of its first position, which is also the last of the piece before.
_PIECE = ["icao24", "run_started_at", "piece"]
# A spiral is always split near one end. From this turn on pieces are halved as well, which bounds the turns.
_HALVING_FROM = 8


def simplify_tracks(
    positions: DataFrame,
    settings: Settings = DEFAULTS,
    tolerance: float = 0.005,
    piece_rows: int = 100_000,
) -> DataFrame:
    """The positions that keep each leg within ``tolerance`` planar degrees of all its others.

    A task thins at most ``piece_rows`` positions at once. The first splits of a longer leg are found by aggregates.
    """
    legs = Runs(max_gap=settings.active_window).label(
        positions.filter(has_valid_coordinates())
    )
    rows = checkpoint(legs.withColumn("piece", lit(0).cast("long")))
    short = []
    point = struct("run_index", *COORDINATE_COLUMNS)
    for turn in count():
        sizes = rows.groupBy(*_PIECE).count()
        long = checkpoint(sizes.filter(col("count") > max(piece_rows, 2)))
        if long.isEmpty():
            break
        short.append(rows.join(long, _PIECE, "left_anti"))
        rows = rows.join(long, _PIECE, "left_semi")
        ends = rows.groupBy(*_PIECE).agg(
            F.min(point).alias("start"), F.max(point).alias("end")
        )
        rows = checkpoint(
            _split_at_farthest_point(
                with_group_stats(rows, ends, _PIECE), tolerance, turn
            ).select(*rows.columns)
        )
    thin = partial(_douglas_peucker, tolerance, positions.columns)
    return map_groups(
        reduce(DataFrame.unionByName, short, rows),
        _PIECE,
        ["last_contact"],
        thin,
        positions.schema,
    )


def _split_at_farthest_point(rows: DataFrame, tolerance: float, turn: int) -> DataFrame:
    """Cut each piece at its farthest point from ``start`` to ``end``. Of a straight one only those two remain."""
    places = (
        [col(prefix + name) for name in COORDINATE_COLUMNS]
        for prefix in ("", "start.", "end.")
    )
    farthest = F.min(
        struct((-segment_distance(*places)).alias("nearness"), "run_index")
    ).alias("farthest")
    judged = with_group_stats(rows, rows.groupBy(*_PIECE).agg(farthest), _PIECE)
    middle = (
        "(start.run_index + end.run_index) div 2" if turn >= _HALVING_FROM else "piece"
    )
    cuts = f"array_distinct(sort_array(array(piece, farthest.run_index, {middle})))"
    pieces = f"""explode(CASE
        WHEN -farthest.nearness > {tolerance}d
        THEN filter(cuts, (cut, n) -> run_index >= cut AND (run_index > get(cuts, n + 1)) IS NOT TRUE)
        WHEN run_index IN (start.run_index, end.run_index) THEN array(piece) END)"""
    return judged.withColumn("cuts", expr(cuts)).withColumn("piece", expr(pieces))


def _douglas_peucker(
    tolerance: float, columns: list[str], rows: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Split every segment of every group at its farthest point, until all points are close enough."""
    points = rows["longitude"].to_numpy() + 1j * rows["latitude"].to_numpy()
    kept = np.zeros(len(rows), dtype=bool)
    kept[bounds[:-1]] = kept[bounds[1:] - 1] = True
    undecided = np.flatnonzero(~kept)
    while len(undecided):
        corners = np.flatnonzero(kept)
        segment = np.searchsorted(corners, undecided)
        distance = _segment_distance(
            points[undecided], points[corners[segment - 1]], points[corners[segment]]
        )
        firsts = np.flatnonzero(np.diff(segment, prepend=-1))
        worst = np.repeat(
            np.maximum.reduceat(distance, firsts), np.diff(firsts, append=len(segment))
        )
        farthest = np.flatnonzero((distance == worst) & (worst > tolerance))
        kept[undecided[farthest[np.diff(segment[farthest], prepend=-1) != 0]]] = True
        undecided = undecided[(worst > tolerance) & ~kept[undecided]]
    kept[bounds[:-1]] = rows["piece"].to_numpy()[bounds[:-1]] == 0
    return rows.select(columns).filter(kept)


def _segment_distance(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Distances between points and segments in the complex plane."""
    offset, span = point - start, end - start
    length = span.real**2 + span.imag**2
    along = (offset * span.conj()).real / np.where(length > 0, length, 1)
    return np.abs(offset - np.clip(along, 0, 1) * span)
