"""Queries on individual aircraft tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwatch.jobs.detection import store_despiked
from trackwatch.operators import addresses, proximity, simplification, smoothing, tracks
from trackwatch.schemas import OBSERVATION_KEY, COORDINATE_COLUMNS
from trackwatch.session import new_scratch_path
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources import geojson
from trackwatch.sources.archive import Archive


def flight_legs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each aircraft's positions into legs, with distance and maximum speed.

    A leg is a continuous period on the board, the closest approximation of a flight in the telemetry.
    """
    return tracks.flight_legs(Archive(spark, data_dir).positions, settings)


def tracks_geojson(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export every leg as GeoJSON lines for mapping and read the exported features back.

    Each line is limited to 1,000 points so that no feature is too large to build or render.
    """
    path = new_scratch_path(spark, "tracks")
    lines = tracks.track_lines(Archive(spark, data_dir).positions, settings)
    geojson.write_lines(geojson.track_features(lines), path)
    return geojson.read_track_lines(spark, path)


def resample_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample each aircraft's position and speed at every multiple of the poll interval.

    Aircraft report at different times, so comparing them requires a common time grid. Long gaps are not
    interpolated.
    """
    return tracks.resample_tracks(Archive(spark, data_dir).positions, settings)


def position_jumps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find consecutive positions whose separation exceeds the reachable distance by more than a kilometre.

    The detector checks only speeds, so it misses these coordinate errors.
    """
    return tracks.position_jumps(Archive(spark, data_dir).positions, settings)


def sharp_turns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find consecutive positions with a turn rate above three degrees per second.

    Ground speed changes in a turn, so ``speed_anomaly`` flags the anomalies that a turn may explain.
    """
    return tracks.sharp_turns(Archive(spark, data_dir).positions, settings)


def frozen_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find periods in which an aircraft's coordinates stay identical although it reports flying speed.

    Its position source has stalled, so the board shows a stale position.
    """
    return tracks.frozen_positions(Archive(spark, data_dir).positions, settings)


def coverage_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, per grid cell, the intervals between positions and those exceeding the detector's maximum gap.

    In cells with many long gaps, the absence of anomalies is inconclusive and another receiver would help.
    """
    return tracks.coverage_gaps(Archive(spark, data_dir).positions, settings)


def callsign_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each aircraft's callsigns.

    Alerts refer to callsigns, so this supports point-in-time lookups of the aircraft that used one.
    """
    return tracks.callsign_history(Archive(spark, data_dir).positions)


def callsign_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of aircraft that used the same callsign at nearly the same time.

    An alert for that callsign could refer to either aircraft.
    """
    return proximity.callsign_conflicts(
        Archive(spark, data_dir).positions, settings.active_window
    )


def despike_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store the position history with speed outliers removed and return the dropped readings.

    The cleaned history triggers no anomalies, which makes it suitable for analysis of normal flight.
    """
    archive = Archive(spark, data_dir)
    return store_despiked(archive.working_store(), archive.positions, settings)


def smooth_speeds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add an exponential moving average with a ten-second time constant to each speed reading.

    Weights decay by time rather than row count because readings are irregularly spaced. There is no lookahead.
    """
    return smoothing.smooth_speeds(Archive(spark, data_dir).positions, settings)


def simplify_tracks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simplify each leg to a subset of its positions, with a tolerance of 0.005 degrees.

    The simplified tracks are sufficient for rendering, or for archiving beyond the retention period.
    """
    positions = Archive(spark, data_dir).positions.select(
        "id", *OBSERVATION_KEY, *COORDINATE_COLUMNS
    )
    return simplification.simplify_tracks(positions, settings)


def split_shared_addresses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each position to a physical track, even when several aircraft share an ICAO address.

    The detector pairs positions by address, so shared addresses cause false positives, which are flagged
    in ``false_anomaly``.
    """
    return addresses.split_shared_addresses(
        Archive(spark, data_dir).positions, settings
    )


def sample_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all positions for a deterministic 10% sample of aircraft.

    Sampling whole tracks preserves consecutive pairs, so detector settings can be tested at a tenth of the cost.
    """
    return tracks.sample_tracks(Archive(spark, data_dir).positions)
