"""Services that maintain the flight board and report lost contacts."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, least, struct

from trackwatch.functions.times import (
    from_micros,
    timestamp_literal,
    add_seconds,
    to_micros,
)
from trackwatch.jobs.migration import migrate_store
from trackwatch.jobs.reporting import current_board
from trackwatch.jobs.sectors import load_sector_index
from trackwatch.operators import board
from trackwatch.operators.detection import filter_recent
from trackwatch.operators.ingest import last_known_positions
from trackwatch.operators.tracks import last_positions_before_gap
from trackwatch.schemas import (
    EVIDENCE,
    LAST_KNOWN_POSITION,
    OBSERVATION,
    TIMESTAMP,
    record,
)
from trackwatch.session import cached
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.store import Store
from trackwatch.streaming.sectors import SectorService
from trackwatch.streaming.service import Service, StoreService

_BOARD_UPDATE_SCHEMA = record(
    position=OBSERVATION, event=record(EVIDENCE, detected_at=TIMESTAMP)
)


def union_board_updates(positions: DataFrame, events: DataFrame) -> DataFrame:
    """Union batch or streaming inputs into rows that hold either a ``position`` or an ``event`` struct."""
    position_updates, event_updates = (
        df.select(struct(*field.dataType.names).alias(field.name))
        for df, field in zip((positions, events), _BOARD_UPDATE_SCHEMA)
    )
    return position_updates.unionByName(event_updates, allowMissingColumns=True)


def _split_board_updates(updates: DataFrame) -> list[DataFrame]:
    return [
        updates.filter(isnotnull(name)).select(f"{name}.*")
        for name in _BOARD_UPDATE_SCHEMA.names
    ]


def _publish(store: Store, flights: DataFrame, now: datetime, label: str) -> None:
    """Log flag changes once per ``label``, then overwrite the board. The diff needs the old board, so it runs first."""
    with cached(flights):
        changes = board.board_changes(store.board.read(), flights).filter(
            "NOT was_flagged <=> is_flagged"
        )
        store.changes.append(
            changes.withColumn("refresh_time", timestamp_literal(now)), label
        )
        store.board.replace(flights)


class StoreBoardService(StoreService):
    """Materializes ``current_board`` into the board table and logs flag changes.

    The board is evaluated at ``as_of`` (default: the current time), so rows expire even when all feeds are idle.
    """

    name = "store-board"

    def __init__(
        self, store: Store, settings: Settings = DEFAULTS, as_of: datetime | None = None
    ) -> None:
        super().__init__(store, settings)
        self._as_of = as_of
        load_sector_index(store, save=True)

    def cycle(self) -> None:
        # Retry an interrupted refresh with its original timestamp to avoid logging duplicate changes.
        if pending_refresh := self.memory.notes():
            self._refresh(from_micros(pending_refresh["now"]))
        now = self._as_of or datetime.now(timezone.utc)
        self.memory.save({"now": to_micros(now), "label": uuid.uuid4().hex})
        self._refresh(now)
        self.memory.save({})

    def _refresh(self, now: datetime) -> None:
        _publish(
            self.store,
            current_board(self.store, now, self.settings),
            now,
            self.memory.notes()["label"],
        )


class BoardService(SectorService):
    """Updates the board table from a ``union_board_updates`` stream and logs flag changes.

    The clock follows event time, capped at ``as_of`` (default: the current time).
    State holds only the latest position and event per aircraft, until they expire.
    """

    name = "board"
    memory_schema = _BOARD_UPDATE_SCHEMA

    def __init__(
        self, store: Store, settings: Settings = DEFAULTS, as_of: datetime | None = None
    ) -> None:
        super().__init__(store, settings)
        self._as_of = as_of
        migrate_store(store)

    def step(self, batch_df: DataFrame) -> DataFrame | None:
        max_time = timestamp_literal(self._as_of or datetime.now(timezone.utc))
        if not self.advance_clock(
            batch_df,
            least(coalesce("event.detected_at", "position.last_contact"), max_time),
        ):
            return None
        positions, events = _split_board_updates(self.with_memory(batch_df))
        self._publish(positions, events, self.clock, self.label)
        return union_board_updates(
            board.latest_positions(positions, self.clock, self.settings),
            board.latest_anomalies(events, self.clock, self.settings),
        )

    def refresh(self, as_of: datetime) -> None:
        """Recompute the board at ``as_of`` from saved state. Call only while the streaming query is stopped."""
        self._publish(
            *_split_board_updates(self.memory.read()),
            as_of,
            f"{self.label}-at-{to_micros(as_of)}",
        )

    def _publish(
        self, positions: DataFrame, events: DataFrame, now: datetime, label: str
    ) -> None:
        _publish(
            self.store,
            board.flight_board(positions, events, self.sectors, now, self.settings),
            now,
            label,
        )


class LostContactService(Service):
    """Appends a row to ``lost_contacts`` when an aircraft has not reported within the active window.

    Expects positions in ``last_contact`` order. A position from any aircraft advances the clock, so the
    row is emitted without waiting for the lost aircraft to report again.
    """

    name = "lost-contact"
    memory_schema = LAST_KNOWN_POSITION

    def step(self, batch_df: DataFrame) -> DataFrame | None:
        if not self.advance_clock(batch_df, "last_contact"):
            return None
        timeout = self.settings.active_window
        positions = self.with_memory(batch_df)
        gap_starts = last_positions_before_gap(positions, timeout).withColumn(
            "lost_at", add_seconds("last_contact", timeout)
        )
        self.emit(
            self.store.lost_contacts,
            gap_starts.filter(col("lost_at") < timestamp_literal(self.clock)),
        )
        return last_known_positions(
            filter_recent(positions, "last_contact", self.clock, timeout)
        )
