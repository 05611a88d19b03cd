"""Estimate ground speed from the track to impute speeds missing from a feed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, when

from trackwatch.functions.numbers import clamp, is_finite
from trackwatch.functions.times import before, timestamp_literal
from trackwatch.learning.models import (
    approx_median,
    report_model_metrics,
    load_or_fit_weights,
)
from trackwatch.learning.surroundings import (
    MAX_PLAUSIBLE_SPEED,
    NEIGHBOUR_WINDOW_SECONDS,
    with_neighbour_features,
)
from trackwatch.session import checkpoint

_FEATURES = ("speed_before", "speed_after", "moved_before", "moved_after")
_BASELINE_ESTIMATE_SQL = """
    coalesce(
        try_divide(speed_before * wait_after + speed_after * wait_before, wait_before + wait_after),
        speed_before, speed_after, (moved_before + moved_after) / 2, moved_before, moved_after)
"""
# Residuals from the baseline are clipped to this magnitude, in m/s, so that spikes cannot dominate the fit.
_MAX_CORRECTION = 10.0


def estimate_speeds(
    positions: DataFrame, holdout_start: datetime, model_dir: str
) -> DataFrame:
    """Compute a speed ``estimate`` for every position without using its own reported speed.

    The baseline interpolates between neighbouring readings. A linear model corrects it using the residuals of
    the neighbouring reported and coordinate-derived speeds, and learns a fallback for when all are missing.
    """
    baseline = col("guess")

    def clip_residual(speed_col: str) -> Column:
        return clamp(col(speed_col) - baseline, -_MAX_CORRECTION, _MAX_CORRECTION)

    feature_cols = {name: coalesce(clip_residual(name), lit(0.0)) for name in _FEATURES}
    feature_cols["no_clue"] = baseline.isNull().cast("double")
    label = when(baseline.isNull(), col("velocity")).otherwise(
        clip_residual("velocity")
    )
    dataset = checkpoint(
        with_neighbour_features(positions)
        .withColumn("guess", expr(_BASELINE_ESTIMATE_SQL))
        .withColumns({**feature_cols, "label": label})
        .select("id", "velocity", "last_contact", "guess", *feature_cols, "label")
    )

    # Also exclude rows just before the split, because their features would leak held-out speeds.
    in_training_period = col("last_contact") < timestamp_literal(
        before(holdout_start, NEIGHBOUR_WINDOW_SECONDS)
    )
    weights = load_or_fit_weights(
        dataset.filter(
            in_training_period & col("velocity").between(0, MAX_PLAUSIBLE_SPEED)
        ),
        list(feature_cols),
        "label",
        model_dir,
    )
    estimate = sum(
        (col(name) * weight for name, weight in weights.items()),
        coalesce(baseline, lit(0.0)),
    )
    estimates = dataset.select(
        "id",
        "velocity",
        (col("last_contact") >= timestamp_literal(holdout_start)).alias("held_out"),
        greatest(estimate, lit(0.0)).alias("estimate"),
    )
    abs_error = F.abs(col("estimate") - col("velocity"))
    holdout = estimates.filter(col("held_out") & is_finite("velocity"))
    report_model_metrics(
        holdout, model_dir, positions=count("*"), median_error=approx_median(abs_error)
    )
    return estimates
