"""Build and export the flight board, from a store or by replaying archived polls through the pipeline."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from trackwatch.functions.times import before
from trackwatch.jobs.detection import backfill_anomalies
from trackwatch.jobs.ingest import ingest_polls
from trackwatch.jobs.migration import migrate_store
from trackwatch.jobs.sectors import load_sector_index
from trackwatch.operators.board import flight_board
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources import geojson
from trackwatch.sources.store import Store


def current_board(
    store: Store, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the flight board, reading only the hourly partitions that overlap its two lookback windows."""
    positions = store.positions.read(since=before(as_of, settings.active_window))
    events = store.events.read(since=before(as_of, settings.flag_lifetime))
    return flight_board(positions, events, load_sector_index(store), as_of, settings)


def export_board(store: Store) -> str:
    """Export the stored board as GeoJSON to a new timestamped directory and return its path."""
    path = f"{store.path}/exports/flights-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    geojson.write_flights(store.board.read(), path)
    return path


def replay_archive(
    store: Store, polls: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> str:
    """Ingest ``polls``, backfill anomalies over all history, save and export the board, and return the export path.

    Each stage reads the previous stage's persisted output, so rerunning after a failure produces the same tables.
    """
    migrate_store(store)
    ingest_polls(store, polls, settings.box)
    backfill_anomalies(store, store.positions.read(), settings)
    store.board.replace(current_board(store, as_of, settings))
    return export_board(store)
