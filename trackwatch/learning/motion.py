"""Fit models of normal aircraft motion to detect outliers and calibrate thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    covar_pop,
    expr,
    floor,
    try_divide,
    var_pop,
)

from trackwatch.functions.geo import heading_difference
from trackwatch.learning.surroundings import MAX_PLAUSIBLE_SPEED
from trackwatch.operators.detection import (
    comparable_pairs,
    implied_acceleration,
    pair_observations,
)
from trackwatch.operators.spatial import SectorIndex
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.session import checkpoint
from trackwatch.settings import DEFAULTS, Settings

_SPEED_BAND_WIDTH = 50
_LEAST_PAIRS, _LEAST_DETERMINANT = 30, 1e-9
# The 99.9th percentile of the chi-squared distribution with two degrees of freedom.
OUTLIER_THRESHOLD = 13.8


def _compute_motion_features(positions: DataFrame, settings: Settings) -> DataFrame:
    """Compute acceleration, turn rate and starting speed band for observation pairs at least a second apart."""
    valid_positions = positions.filter(
        col("velocity").between(0, MAX_PLAUSIBLE_SPEED) & col("heading").between(0, 360)
    )
    pairs = comparable_pairs(
        pair_observations(valid_positions, settings.max_gap, "heading"),
        settings.max_gap,
        min_gap=1,
    )
    return pairs.select(
        *OBSERVATION_KEY,
        floor(col("prev_velocity") / _SPEED_BAND_WIDTH).cast("int").alias("speed_band"),
        "acceleration",
        try_divide(
            heading_difference(col("prev_heading"), col("heading")), "time_gap_seconds"
        ).alias("turn"),
    )


def motion_outliers(
    positions: DataFrame,
    model_dir: str,
    settings: Settings = DEFAULTS,
    threshold: float = OUTLIER_THRESHOLD,
) -> DataFrame:
    """Return observations whose acceleration and turn rate are jointly anomalous for their speed band.

    Fits a bivariate normal distribution per speed band and saves the parameters under ``model_dir``.
    ``score`` is the squared Mahalanobis distance from that distribution.
    """
    features = checkpoint(_compute_motion_features(positions, settings))
    band_stats = (
        features.groupBy("speed_band")
        .agg(
            count("*").alias("pairs"),
            avg("acceleration").alias("mean_acceleration"),
            avg("turn").alias("mean_turn"),
            var_pop("acceleration").alias("var_acceleration"),
            var_pop("turn").alias("var_turn"),
            covar_pop("acceleration", "turn").alias("covariance"),
        )
        .withColumn(
            "determinant", expr("var_acceleration * var_turn - covariance * covariance")
        )
        .filter(
            (col("pairs") >= _LEAST_PAIRS) & (col("determinant") >= _LEAST_DETERMINANT)
        )
    )
    band_stats.write.parquet(f"{model_dir}/model")
    saved_stats = positions.sparkSession.read.schema(band_stats.schema).parquet(
        f"{model_dir}/model"
    )
    score_sql = "try_divide(a * a * var_turn - 2 * a * t * covariance + t * t * var_acceleration, determinant)"
    # Safe to broadcast: plausible speeds span only 21 bands.
    return (
        features.join(broadcast(saved_stats), "speed_band")
        .withColumns(
            {
                "a": expr("acceleration - mean_acceleration"),
                "t": expr("turn - mean_turn"),
            }
        )
        .select(*OBSERVATION_KEY, "speed_band", expr(score_sql).alias("score"))
        .filter(col("score") > threshold)
    )


def calibrate_thresholds(
    positions: DataFrame,
    sectors: SectorIndex,
    settings: Settings = DEFAULTS,
    num_stddevs: float = 3,
    max_iterations: int = 10,
) -> DataFrame:
    """Compute a ``threshold`` per sector: the mean plus ``num_stddevs`` standard deviations, after upper sigma clipping.

    Accelerations are pre-aggregated into value counts. Each iteration is a single aggregation over those
    counts and passes only one upper bound per sector to the next.
    """
    pairs = comparable_pairs(
        pair_observations(positions, settings.max_gap), settings.max_gap, min_gap=1
    )
    value_counts = checkpoint(
        sectors.classify(pairs)
        .groupBy("sector_code", implied_acceleration().alias("value"))
        .count()
    )
    bounds = value_counts.groupBy("sector_code").agg(
        F.min("value").alias("lowest"), F.max("value").alias("ceiling")
    )
    for _ in range(max_iterations + 1):
        bounds = checkpoint(_sigma_clip(value_counts, bounds, num_stddevs))
        if bounds.filter("highest > ceiling").isEmpty():
            break
    return bounds.select("sector_code", "pairs", "remaining", "threshold")


def _sigma_clip(
    value_counts: DataFrame, bounds: DataFrame, num_stddevs: float
) -> DataFrame:
    """Compute statistics over the values up to each sector's ``ceiling``, and derive the next ``ceiling``.

    Values are shifted by the minimum, which is never clipped, to avoid catastrophic cancellation in the variance.
    """
    prev_bounds = bounds.selectExpr("sector_code AS code", "lowest", "ceiling")
    filter_sql = "FILTER (WHERE value <= ceiling)"
    return (
        value_counts.join(prev_bounds, expr("sector_code <=> code"))
        .groupBy("sector_code", "lowest")
        .agg(
            F.sum("count").alias("pairs"),
            expr(f"sum(count) {filter_sql}").alias("remaining"),
            expr(
                f"sum(count * (value - lowest)) {filter_sql} / sum(count) {filter_sql}"
            ).alias("excess"),
            expr(
                f"sum(count * pow(value - lowest, 2)) {filter_sql} / sum(count) {filter_sql}"
            ).alias("square"),
            expr(f"max(value) {filter_sql}").alias("highest"),
        )
        .selectExpr(
            "*",
            f"lowest + excess + {num_stddevs}d * sqrt(greatest(square - excess * excess, 0)) AS threshold",
        )
        .selectExpr("*", "least(threshold, highest) AS ceiling")
    )
