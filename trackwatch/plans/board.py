"""Flight board queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from trackwatch.functions.times import before
from trackwatch.jobs import detection, reporting
from trackwatch.operators import board, proximity, timeline
from trackwatch.operators.spatial import SectorIndex
from trackwatch.plans import AS_OF
from trackwatch.schemas import OBSERVATION
from trackwatch.session import new_scratch_path
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources import geojson
from trackwatch.sources.archive import Archive
from trackwatch.sources.table import Table

_HEADLINE = ["icao24", "callsign", "detected_at", "summary"]


def with_row_count(aircraft: DataFrame, table: Table, name: str) -> DataFrame:
    """Add a column ``name`` with each aircraft's row count in ``table``."""
    counts = table.read().groupBy("icao24").agg(count("*").alias(name))
    return aircraft.join(counts, "icao24", "left").fillna(0, name)


def latest_positions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest position of each active aircraft.

    This is the board before sectors and anomaly flags are added.
    """
    return board.latest_positions(Archive(spark, data_dir).positions, as_of, settings)


def latest_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest unexpired anomaly event for each aircraft.

    Includes events that the board omits because the aircraft is no longer active.
    """
    return board.latest_anomalies(Archive(spark, data_dir).events, as_of, settings)


def attach_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each active aircraft with its anomaly flag and supporting evidence.

    A cheaper alternative to the full board for consumers that do not need sectors.
    """
    archive = Archive(spark, data_dir)
    return board.active_flights(archive.positions, archive.events, as_of, settings)


def flight_board(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a snapshot of the flight board at ``as_of``, with one row per active aircraft.

    Each row contains the latest position, its sector, and the stored evidence for the aircraft's latest
    unexpired anomaly.
    """
    archive = Archive(spark, data_dir)
    return board.flight_board(
        archive.positions, archive.events, SectorIndex(archive.sectors), as_of, settings
    )


def flights_geojson(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the board as GeoJSON points and read the export back.

    Features are written both newline-delimited and as a single collection. Only flagged aircraft have the
    ``anomaly`` property.
    """
    path = new_scratch_path(spark, "flights")
    geojson.write_flights(flight_board(spark, data_dir, as_of, settings), path)
    return geojson.read_flights(spark, path)


def flight_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Format the board for display, with units on numbers and N/A for missing values.

    Intended for map popups and printed reports.
    """
    return board.flight_report(flight_board(spark, data_dir, as_of, settings))


def board_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row with the active and flagged aircraft counts and the latest anomaly.

    Used for the status line above the map.
    """
    return board.board_summary(attach_anomalies(spark, data_dir, as_of, settings))


def newest_anomaly(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the most recently flagged aircraft on the board, if any.

    This is the aircraft highlighted to users.
    """
    return board.newest_anomaly(
        attach_anomalies(spark, data_dir, as_of, settings)
    ).select(*_HEADLINE)


def unannounced_anomaly(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the latest anomaly unless it has already been shown to users.

    A non-empty result means a notification is due. There is no fallback to older anomalies.
    """
    flights = attach_anomalies(spark, data_dir, as_of, settings)
    return board.unannounced_anomaly(
        flights, Archive(spark, data_dir).shown_alerts
    ).select(*_HEADLINE)


def board_changes(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Classify each aircraft as entered, retained or departed since the previous board refresh.

    Includes the previous and current anomaly flags, so a map can update its markers incrementally.
    """
    archive = Archive(spark, data_dir)
    times = (before(as_of, settings.cycle_interval), as_of)
    return board.board_changes(
        *(
            board.past_flights(archive.positions, archive.events, ts, settings)
            for ts in times
        )
    )


def board_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the active, flagged, entering and departing aircraft at every historical refresh.

    Reconstructs the traffic shown on the board without requiring stored snapshots.
    """
    archive = Archive(spark, data_dir)
    return timeline.board_timeline(archive.positions, archive.events, settings)


def announce_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the history to find which notifications would have been displayed, and record them as shown.

    Only the latest anomaly on the board is announced, so the result reflects how many notifications users
    actually receive.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store("shown_alerts")
    return detection.announce_anomalies(
        store, archive.positions, archive.events, settings
    )


def nearest_aircraft(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the nearest neighbour within ten kilometres for each aircraft on the board.

    An abrupt speed change near other traffic may indicate an evasive manoeuvre.
    """
    neighbours = proximity.nearest_aircraft(
        attach_anomalies(spark, data_dir, as_of, settings)
    )
    return neighbours.select("icao24", "is_anomaly", "neighbour", "distance_m")


def snapshots_to_board(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run raw responses through the full pipeline in one batch and return the final board.

    Also writes positions, events and the GeoJSON export, rebuilding a store from the archived
    polls.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store("sectors")
    reporting.replay_archive(store, archive.polls, as_of, settings)
    with_counts = with_row_count(store.board.read(), store.events, "events")
    return with_counts.select(
        *OBSERVATION.names,
        "sector_code",
        "events",
        "is_anomaly",
        "implied_accel",
        "detected_at",
    )
