"""Queries that detect, store, explain and analyse anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from trackwatch.functions.times import timestamp_literal
from trackwatch.jobs import detection as jobs
from trackwatch.operators import detection, events, polling, tuning
from trackwatch.operators.spatial import SectorIndex
from trackwatch.plans import AS_OF
from trackwatch.schemas import EVIDENCE, OBSERVATION_KEY
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.archive import Archive

_PAIR = [
    *OBSERVATION_KEY,
    "callsign",
    "prev_contact",
    "prev_velocity",
    "new_velocity",
    "time_gap_seconds",
]


def filter_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the positions within the detector's lookback window.

    This is the input to a detection cycle at ``as_of``. Later timestamps are included to allow for clock
    skew in the feed.
    """
    return detection.filter_recent(
        Archive(spark, data_dir).positions, "last_contact", as_of, settings.lookback
    )


def pair_observations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pair each position with the same aircraft's previous position, if it is within the maximum gap.

    No threshold is applied, so the signed ``acceleration`` also covers normal flight. This is the basis
    for most detector analyses.
    """
    pairs = detection.pair_observations(
        Archive(spark, data_dir).positions, settings.max_gap
    )
    return pairs.select(*_PAIR, "acceleration")


def comparable_pairs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the pairs that a single detection cycle can compare.

    Both positions must be within the lookback window and no further apart than the maximum gap.
    """
    recent_pairs = detection.pair_observations(
        filter_recent(spark, data_dir, as_of, settings), settings.lookback
    )
    return detection.comparable_pairs(recent_pairs, settings.max_gap).select(*_PAIR)


def acceleration_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pairs above the threshold, with their signed, unrounded acceleration.

    Useful for inspecting borderline cases, because stored evidence is rounded and unsigned.
    """
    return detection.acceleration_outliers(
        pair_observations(spark, data_dir, settings), settings.threshold
    )


def build_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rounded metrics for every comparable pair, whether or not it is anomalous.

    The rows use the stored evidence schema, so they can serve as a baseline for comparison with events.
    """
    return detection.build_evidence(
        pair_observations(spark, data_dir, settings), settings.threshold
    )


def detect_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the detector over the full history, then store and return the evidence.

    Backfills an events table from scratch, for example after a threshold change. Deceleration is treated
    the same as acceleration.
    """
    archive = Archive(spark, data_dir)
    return jobs.backfill_anomalies(
        archive.working_store(), archive.positions, settings
    ).select(*EVIDENCE.names)


def append_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append and return the events that earlier runs missed.

    Used to catch up after downtime. New events have ``detected_at`` set to ``as_of``, and existing
    evidence is unchanged.
    """
    archive = Archive(spark, data_dir)
    anomalies = detection.detect_anomalies(archive.positions, settings).withColumn(
        "detected_at", timestamp_literal(as_of)
    )
    return jobs.append_anomalies(archive.working_store("events"), anomalies)


def detection_cycle(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run one detection cycle and return the new events.

    Successive cycles overlap, so most anomalous pairs are already stored. An alert message is also
    written for each new event.
    """
    archive = Archive(spark, data_dir)
    return jobs.run_detection_cycle(
        archive.working_store("events"), as_of, settings, archive.positions
    ).events


def explain_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored event with a human-readable explanation.

    The explanation uses the metrics and threshold recorded at detection time, not the current settings.
    """
    return detection.explain_anomalies(Archive(spark, data_dir).events)


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an alert message for every stored event.

    Messages are intended for a log or chat channel, so each event produces at most one.
    """
    archive = Archive(spark, data_dir)
    return jobs.write_alerts(archive.working_store(), archive.events)


def detection_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the total and new candidate pairs in each historical detection cycle.

    Shows the load on the live detector and how much of it comes from overlapping cycles.
    """
    return tuning.detection_stats(Archive(spark, data_dir).positions, settings)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the anomalies and flagged aircraft for each of 21 combinations of threshold and maximum gap.

    Review the results before changing either setting. All combinations are computed in a single pass.
    """
    return tuning.threshold_sweep(Archive(spark, data_dir).positions)


def repeat_offenders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the top 20 aircraft by anomaly count for each UTC day.

    Repeated anomalies are more likely to indicate a faulty sensor than erratic flying.
    """
    return tuning.repeat_offenders(Archive(spark, data_dir).positions, settings)


def reconcile_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile stored events with anomalies recomputed from the same history.

    ``status`` is confirmed, missed, changed, unsupported (no longer detected) or orphaned (position missing).
    """
    archive = Archive(spark, data_dir)
    return tuning.reconcile_anomalies(archive.positions, archive.events, settings)


def locate_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich each stored event with the coordinates and sector of its position.

    Evidence holds only speeds and times. Events whose position has been pruned are kept with a null location.
    """
    archive = Archive(spark, data_dir)
    return events.locate_anomalies(
        archive.events, archive.positions, SectorIndex(archive.sectors), settings
    )


def anomaly_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the periods during which each aircraft was continuously flagged on the board.

    A burst of events counts as a single incident, matching what users saw.
    """
    return events.anomaly_episodes(Archive(spark, data_dir).events, settings)


def anomaly_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each anomaly as a spike, recovery, zigzag, sustained change or step.

    Helps triage anomalies for review, since a speed that returns to normal at the next reading is almost
    always bad data.
    """
    return events.anomaly_shapes(Archive(spark, data_dir).positions, settings)


def anomaly_context(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the count and mean of the aircraft's speed readings one lookback period before and after each event.

    Lets analysts check whether the change persisted without inspecting the full track.
    """
    archive = Archive(spark, data_dir)
    return events.anomaly_context(archive.events, archive.positions, settings.lookback)


def anomaly_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into connected components by proximity in space and time.

    A cluster of many aircraft suggests jamming, weather or a faulty receiver rather than faulty aircraft.
    """
    archive = Archive(spark, data_dir)
    return events.anomaly_clusters(archive.events, archive.positions)


def poll_budget(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay the history at five polling intervals, reporting daily API credits and detected anomalies for each.

    The feed's quota does not cover polling every ten seconds all day, so this shows what slower polling misses.
    """
    return polling.poll_budget(Archive(spark, data_dir).positions, settings=settings)
