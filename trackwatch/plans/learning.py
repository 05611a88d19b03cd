"""Queries that fit a model to the archive and apply it.

Models are saved to the shared directory, or to ``model_dir`` if given. An existing model is reused without retraining.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackwatch.learning import (
    boundaries,
    centres,
    forecast,
    ground,
    motion,
    routes,
    speeds,
    verdicts,
)
from trackwatch.operators.spatial import SectorIndex
from trackwatch.plans import HELD_OUT_FROM
from trackwatch.session import new_scratch_path
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.archive import Archive


def learn_event_verdicts(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Score each event's likelihood of being a glitch, using a model trained on analyst labels.

    This lets analysts prioritize events that are likely to be real. Events from ``held_out_from`` onward
    are held out for evaluation.
    """
    archive = Archive(spark, data_dir)
    model_path = model_dir or new_scratch_path(spark, "event-verdicts")
    return verdicts.score_events(
        archive.events, archive.reviews, archive.positions, held_out_from, model_path
    )


def learn_missing_speeds(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Estimate the speed at each position from the surrounding track points.

    The estimates can be used to impute missing speeds. Positions from ``held_out_from`` onward are held
    out for evaluation.
    """
    model_path = model_dir or new_scratch_path(spark, "speeds")
    return speeds.estimate_speeds(
        Archive(spark, data_dir).positions, held_out_from, model_path
    )


def learn_next_position(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast the aircraft's location about one minute after each position.

    A map can use this to extrapolate a track when an aircraft stops reporting. Targets from
    ``held_out_from`` onward are held out for evaluation.
    """
    model_path = model_dir or new_scratch_path(spark, "next-position")
    return forecast.forecast_positions(
        Archive(spark, data_dir).positions, held_out_from, model_path
    )


def learn_ground_state(
    spark: SparkSession,
    data_dir: str,
    held_out_from: datetime = HELD_OUT_FROM,
    model_dir: str | None = None,
) -> DataFrame:
    """Classify each vector as on-ground or airborne from its speed and altitude.

    Ingest treats a missing ``on_ground`` flag as airborne, so taxiing aircraft can pass validation. Vectors
    from ``held_out_from`` onward are held out for evaluation.
    """
    model_path = model_dir or new_scratch_path(spark, "ground-state")
    return ground.predict_ground_state(
        Archive(spark, data_dir).vectors, held_out_from, model_path
    )


def learn_motion_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return observation pairs whose acceleration and turn rate are joint outliers for their speed band.

    A fixed threshold applies the same limit to light aircraft and jets, and ignores turn rate.
    """
    return motion.motion_outliers(
        Archive(spark, data_dir).positions, new_scratch_path(spark, "motion"), settings
    )


def calibrate_thresholds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose per-sector thresholds: the mean plus three standard deviations, after sigma clipping.

    Aircraft change speed more near airports than en route, so a single threshold does not suit every sector.
    """
    archive = Archive(spark, data_dir)
    return motion.calibrate_thresholds(
        archive.positions, SectorIndex(archive.sectors), settings
    )


def learn_traffic_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster low-speed positions with k-means and return the 16 centroids.

    Aircraft fly slowly near airports, so the centroids are candidate locations for terminal sectors.
    """
    return centres.traffic_centres(Archive(spark, data_dir).positions)


def learn_route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flight trajectories into common routes and score each flight's distance from its route.

    This detects detours and unusual paths that no single observation pair would reveal.
    """
    return routes.route_patterns(
        Archive(spark, data_dir).positions, new_scratch_path(spark, "routes")
    )


def learn_sector_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new boundaries for sectors with traffic to balance the load between them.

    Each sector retains the centre of its own traffic. The boundaries fit the traffic tightly and do not overlap.
    The proposals are not registered.
    """
    archive = Archive(spark, data_dir)
    return boundaries.redraw_sectors(archive.positions, archive.sectors)
