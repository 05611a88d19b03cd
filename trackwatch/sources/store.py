"""Catalog of the tables shared by jobs and services."""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise
from posixpath import dirname

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from trackwatch import schemas
from trackwatch.sources.files import Folder
from trackwatch.sources.memory import StateCheckpoint
from trackwatch.sources.table import Table


def _table_property(
    name: str, schema: StructType, *time_cols: str, period: str = "hour"
) -> cached_property:
    return cached_property(
        lambda store: Table(
            store.spark, f"{store.path}/{name}", schema, *time_cols, period=period
        )
    )


class Store:
    """A directory of tables. Each table is created on first write and supports one appending writer at a time.

    Tables that are large, or that services use for key lookups, are partitioned by hour.
    """

    # Core pipeline: positions, anomaly events and their alert messages, sectors, and the flight board.
    positions = _table_property(
        "flight_positions", schemas.STORED_POSITION, "last_contact"
    )
    events = _table_property(
        "anomaly_events", schemas.EVENT, "detected_at", "last_contact"
    )
    alerts = _table_property("alerts", schemas.ALERT, "last_contact")
    sectors = _table_property("sectors", schemas.STORED_SECTOR)
    board = _table_property("flight_board", schemas.BOARD)

    # Raw feed ingestion and data quality.
    poll_stats = _table_property("poll_stats", schemas.POLL_STATS, "poll_time")
    unreadable_files = _table_property(
        "unreadable_files", schemas.UNREADABLE_FILE, "saved_at"
    )
    usable_vectors = _table_property("usable_vectors", schemas.VECTOR, "poll_time")
    unique_vectors = _table_property("unique_vectors", schemas.VECTOR, "poll_time")
    quarantine = _table_property(
        "quarantine", schemas.REJECTED_VECTOR, "poll_time", period="day"
    )

    # Per-aircraft tracking.
    aircraft_state = _table_property("aircraft_state", schemas.OBSERVATION)
    despiked_positions = _table_property(
        "despiked_positions", schemas.POSITION, "last_contact"
    )
    changes = _table_property("board_changes", schemas.BOARD_CHANGE, "refresh_time")
    shown_alerts = _table_property("shown_alerts", schemas.DISPLAYED_ALERT)
    lost_contacts = _table_property(
        "lost_contacts", schemas.LOST_CONTACT, "lost_at", period="day"
    )
    crossings = _table_property(
        "sector_crossings", schemas.CROSSING, "last_contact", period="day"
    )

    # Traffic and anomalies by sector.
    labelled_positions = _table_property(
        "labelled_positions", schemas.LABELLED_POSITION, "last_contact"
    )
    located_events = _table_property(
        "located_events", schemas.LOCATED_EVENT, "detected_at"
    )
    sector_hours = _table_property(
        "sector_hours", schemas.SECTOR_HOUR, "hour_start", period="day"
    )
    aircraft_sketches = _table_property(
        "aircraft_sketches", schemas.AIRCRAFT_SKETCH, "hour_start", period="day"
    )
    sector_counts = _table_property(
        "sector_counts", schemas.SECTOR_MINUTE, "minute_start", period="day"
    )
    alert_load = _table_property(
        "sector_alert_load", schemas.ALERT_LOAD, "window_start", period="day"
    )

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._memories: dict[str, StateCheckpoint] = {}

    def memory(
        self, job_name: str, schema: StructType | None = None
    ) -> StateCheckpoint:
        """Return the state checkpoint of the named job or service."""
        if job_name not in self._memories:
            self._memories[job_name] = StateCheckpoint(
                self.spark, f"{self.path}/checkpoints/{job_name}/memory", schema
            )
        return self._memories[job_name]

    def old_memories(self) -> list[str]:
        """Return the paths of superseded state checkpoint versions."""
        versions = Folder(self.spark, self.path).names("checkpoints/*/memory/[0-9]*")
        return [
            f"{self.path}/{older}"
            for older, newer in pairwise(versions)
            if dirname(older) == dirname(newer)
        ]

    def tables(self) -> list[Table]:
        """Return the tables that exist in storage."""
        names = (
            name
            for name, value in vars(Store).items()
            if isinstance(value, cached_property)
        )
        return [
            table for table in (getattr(self, name) for name in names) if table.exists()
        ]

    @property
    def history(self) -> dict[str, Table]:
        """The tables subject to the retention policy, keyed by name."""
        return {table.name: table for table in (self.positions, self.events)}
