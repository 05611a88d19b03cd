"""Jobs that store anomaly events and raise one alert per event."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from trackwatch.functions.times import before, timestamp_literal
from trackwatch.jobs.writes import insert_new, new_rows, with_id
from trackwatch.operators import detection
from trackwatch.operators.despiking import find_spikes
from trackwatch.operators.keys import unseen_rows
from trackwatch.operators.timeline import announcements
from trackwatch.schemas import EVENT, OBSERVATION_KEY
from trackwatch.session import cached, checkpoint, run_concurrently
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.store import Store

log = logging.getLogger(__name__)


class DetectionReport(NamedTuple):
    """Result of a detection cycle: the anomalous pair count, the new event count and the new events."""

    candidates: int
    new: int
    events: DataFrame


def append_anomalies(store: Store, events: DataFrame) -> DataFrame:
    """Insert and return the events whose observation has no stored event. Existing events are never updated."""
    return insert_new(store.events, with_id(events)).drop("id")


def write_alerts(store: Store, events: DataFrame) -> DataFrame:
    """Write an alert for each event that does not have one yet, and return the new alerts."""
    return insert_new(store.alerts, detection.alert_lines(events), source=events)


def store_and_alert(store: Store, events: DataFrame) -> DataFrame:
    """Insert new events, write an alert for each, and return the inserted events.

    Events stay in an outbox until both writes finish. The next call drains it first, so a crash only delays them.
    """
    outbox = store.memory("outbox", EVENT)
    if outbox.notes():
        append_anomalies(store, outbox.read())
        write_alerts(store, outbox.read())
    with new_rows(store.events, with_id(events)) as new_events:
        outbox.save({"waiting": True}, new_events)
    inserted = store.events.append(outbox.read())
    if inserted.inputFiles():
        write_alerts(store, outbox.read())
    outbox.save({})
    return inserted.drop("id")


def run_detection_cycle(
    store: Store,
    as_of: datetime,
    settings: Settings = DEFAULTS,
    positions: DataFrame | None = None,
) -> DetectionReport:
    """Detect, store and alert on new anomalies in the lookback window. Uses the stored positions by default."""
    if positions is None:
        positions = store.positions.read(since=before(as_of, settings.lookback))
    recent = detection.filter_recent(
        positions, "last_contact", as_of, settings.lookback
    )
    with cached(detection.detect_anomalies(recent, settings)) as candidates:
        events = store_and_alert(
            store, candidates.withColumn("detected_at", timestamp_literal(as_of))
        )
        report = DetectionReport(
            *run_concurrently(store.spark, DataFrame.count, [candidates, events]),
            events,
        )
    log.info("%d candidate pairs, %d new events", report.candidates, report.new)
    return report


def backfill_anomalies(
    store: Store, positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backfill anomaly events for a position history of any length. Returns the inserted events."""
    return append_anomalies(store, detection.detect_on_arrival(positions, settings))


def store_despiked(
    store: Store, positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store a copy of the positions with spikes removed so that no anomalies remain. Returns the dropped readings."""
    spikes = checkpoint(find_spikes(positions, settings))
    store.despiked_positions.replace(unseen_rows(positions, spikes, OBSERVATION_KEY))
    return spikes


def announce_anomalies(
    store: Store, positions: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay a viewer's anomaly announcements, append them to ``shown_alerts`` and return them."""
    announced = checkpoint(
        announcements(positions, events, store.shown_alerts.read(), settings)
    )
    store.shown_alerts.append(announced)
    return announced
