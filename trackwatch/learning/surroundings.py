"""Derive features from the observations just before and after each position in a track."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, try_divide, when

from trackwatch.functions.geo import has_valid_coordinates, great_circle_metres_from
from trackwatch.functions.times import gap_seconds
from trackwatch.operators.sequences import OWN, overlapping_slices, track_window

NEIGHBOUR_WINDOW_SECONDS = 60
MAX_PLAUSIBLE_SPEED = 1000.0
# Over shorter intervals, coordinate rounding error dominates the distance flown.
_MIN_MOVE_SECONDS = 2


def with_neighbour_features(positions: DataFrame) -> DataFrame:
    """Add three features per side (``before``, ``after``) from the aircraft's positions in the neighbour window.

    ``speed_<side>`` is the nearest plausible reported speed and ``wait_<side>`` is the gap to it in seconds.
    ``moved_<side>`` is the speed derived from the distance to the adjacent position. None of the features
    depends on the position's own reported speed.
    """
    window = track_window()
    sliced = overlapping_slices(
        positions, back=NEIGHBOUR_WINDOW_SECONDS, ahead=NEIGHBOUR_WINDOW_SECONDS
    ).withColumns(
        {
            "reading": when(
                col("velocity").between(0, MAX_PLAUSIBLE_SPEED),
                struct("last_contact", "velocity"),
            ),
            "fix": when(
                has_valid_coordinates(), struct("last_contact", "longitude", "latitude")
            ),
        }
    )
    neighbour_cols, feature_cols = {}, []
    for side, window_func in (("before", "lag"), ("after", "lead")):
        neighbour_cols[f"reading_{side}"] = expr(
            f"{window_func}(reading) IGNORE NULLS"
        ).over(window)
        neighbour_cols[f"fix_{side}"] = expr(f"{window_func}(fix)").over(window)
        reading_gap = F.abs(gap_seconds(f"reading_{side}.last_contact", "last_contact"))
        fix_gap = F.abs(gap_seconds(f"fix_{side}.last_contact", "fix.last_contact"))
        implied_speed = try_divide(great_circle_metres_from(f"fix_{side}."), fix_gap)
        feature_cols += [
            when(
                reading_gap <= NEIGHBOUR_WINDOW_SECONDS, col(f"reading_{side}.velocity")
            ).alias(f"speed_{side}"),
            when(reading_gap <= NEIGHBOUR_WINDOW_SECONDS, reading_gap).alias(
                f"wait_{side}"
            ),
            when(
                fix_gap.between(_MIN_MOVE_SECONDS, NEIGHBOUR_WINDOW_SECONDS)
                & (implied_speed <= MAX_PLAUSIBLE_SPEED),
                implied_speed,
            ).alias(f"moved_{side}"),
        ]
    return (
        sliced.withColumns(neighbour_cols)
        .filter(OWN)
        .select(*positions.columns, *feature_cols)
    )
