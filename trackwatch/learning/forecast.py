"""Forecast aircraft positions one minute ahead to fill reporting gaps on the flight board."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    expr,
    greatest,
    inline,
    lit,
    radians,
    sin,
    struct,
    try_divide,
    when,
)

from trackwatch.functions.geo import (
    METRES_PER_DEGREE,
    has_valid_coordinates,
    great_circle_metres_from,
    signed_angle,
)
from trackwatch.functions.numbers import clamp, is_finite
from trackwatch.functions.times import gap_seconds, timestamp_literal, add_seconds
from trackwatch.learning.models import (
    approx_median,
    report_model_metrics,
    load_or_fit_weights,
)
from trackwatch.learning.surroundings import (
    MAX_PLAUSIBLE_SPEED,
    NEIGHBOUR_WINDOW_SECONDS,
)
from trackwatch.operators.sequences import asof_join, with_previous
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.session import checkpoint

# Acceleration (m/s^2) and turn rate (degrees/s) above these limits are treated as noise.
_HARDEST_ACCELERATION, _HARDEST_TURN = 1.5, 3.0
# Clip residuals to this many metres so that coordinate outliers cannot dominate the fit.
_MAX_RESIDUAL = 3000.0

# Corrections to a constant-velocity track, as (along-track, rightward cross-track) offsets in metres:
# bias in the reported speed, constant acceleration, and a constant-rate turn through ``angle`` radians.
_CORRECTION_TERMS = {
    "speed_bias": ("straight", "0d"),
    "accelerating": ("acceleration * seconds * seconds / 2", "0d"),
    "turning": (
        "straight * coalesce(try_divide(sin(angle), angle) - 1, 0)",
        "straight * coalesce(try_divide(1 - cos(angle), angle), 0)",
    ),
}


def _build_examples(
    positions: DataFrame, horizon: float, tolerance: float
) -> DataFrame:
    """Return positions with finite speed and heading, with their acceleration, turn rate and target ``match``."""
    valid_positions = positions.filter(has_valid_coordinates())
    normalized = valid_positions.filter(
        is_finite("velocity") & is_finite("heading")
    ).withColumns(
        {
            "velocity": clamp(col("velocity"), 0.0, MAX_PLAUSIBLE_SPEED),
            "heading": col("heading") % 360,
        }
    )

    def to_rate(delta: Column, limit: float) -> Column:
        rate = try_divide(delta, "time_gap_seconds")
        return when(
            (F.abs(rate) <= limit) & (col("time_gap_seconds") >= 1), rate
        ).otherwise(0.0)

    features = with_previous(
        normalized, ["velocity", "heading"], NEIGHBOUR_WINDOW_SECONDS
    ).select(
        "id",
        *OBSERVATION_KEY,
        "longitude",
        "latitude",
        "velocity",
        radians("heading").alias("course"),
        to_rate(col("velocity") - col("prev_velocity"), _HARDEST_ACCELERATION).alias(
            "acceleration"
        ),
        radians(
            to_rate(signed_angle(col("heading") - col("prev_heading")), _HARDEST_TURN)
        ).alias("turn"),
    )
    targets = valid_positions.select(*OBSERVATION_KEY, "longitude", "latitude")
    matched = asof_join(
        features, targets, add_seconds("last_contact", horizon), tolerance, forward=True
    )
    return matched.filter("match IS NOT NULL").drop("icao24")


def forecast_positions(
    positions: DataFrame,
    holdout_start: datetime,
    model_dir: str,
    horizon: float = 60,
    tolerance: float = 25,
) -> DataFrame:
    """Predict the first position reported ``horizon`` to ``horizon + tolerance`` seconds after each position.

    The forecast is dead reckoning plus a learned weighted sum of correction terms. A single linear model covers
    both along-track and cross-track offsets, so it is independent of the training flights' headings.
    """
    examples = (
        checkpoint(_build_examples(positions, horizon, tolerance))
        .withColumn("seconds", gap_seconds("last_contact", "match.last_contact"))
        .withColumns(
            {
                "held_out": col("match.last_contact")
                >= timestamp_literal(holdout_start),
                "straight": expr("velocity * seconds"),
                "angle": expr("turn * seconds"),
            }
        )
    )
    east_scale = greatest(cos(radians("latitude")), lit(1e-3)) * METRES_PER_DEGREE
    sin_course = sin("course")
    cos_course = cos("course")

    east = signed_angle(col("match.longitude") - col("longitude")) * east_scale
    north = (col("match.latitude") - col("latitude")) * METRES_PER_DEGREE
    residuals = (
        east * sin_course + north * cos_course - col("straight"),
        east * cos_course - north * sin_course,
    )
    terms_by_axis = [
        {name: expr(terms[axis]) for name, terms in _CORRECTION_TERMS.items()}
        for axis in (0, 1)
    ]
    training_structs = (
        struct(
            *(terms[name].alias(name) for name in terms),
            clamp(residual, -_MAX_RESIDUAL, _MAX_RESIDUAL).alias("miss"),
        )
        for terms, residual in zip(terms_by_axis, residuals)
    )
    training_data = examples.filter("NOT held_out").select(
        inline(array(*training_structs))
    )
    weights = load_or_fit_weights(
        training_data, list(_CORRECTION_TERMS), "miss", model_dir
    )

    along_offset, cross_track = (
        sum(terms[name] * w for name, w in weights.items()) for terms in terms_by_axis
    )
    along_track = col("straight") + along_offset
    longitude = (
        col("longitude")
        + (along_track * sin_course + cross_track * cos_course) / east_scale
    )
    latitude = (
        col("latitude")
        + (along_track * cos_course - cross_track * sin_course) / METRES_PER_DEGREE
    )
    forecasts = examples.select(
        "id",
        col("match.last_contact").alias("target_contact"),
        "held_out",
        signed_angle(longitude).alias("predicted_longitude"),
        clamp(latitude, -90.0, 90.0).alias("predicted_latitude"),
        great_circle_metres_from("match.").alias("flown"),
        "match.longitude",
        "match.latitude",
    )
    report_model_metrics(
        forecasts.filter("held_out"),
        model_dir,
        positions=count("*"),
        median_error_m=approx_median(great_circle_metres_from("predicted_")),
        median_flown_m=approx_median(col("flown")),
    )
    return forecasts.drop("flown", "longitude", "latitude")
