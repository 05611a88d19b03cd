"""Services that ingest and deduplicate the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trackwatch.functions.times import seconds_to_micros
from trackwatch.jobs.ingest import arrival_times, ingest_landed
from trackwatch.jobs.maintenance import prune_history
from trackwatch.jobs.migration import migrate_store
from trackwatch.jobs.writes import insert_new
from trackwatch.operators.detection import filter_recent
from trackwatch.operators.ingest import keep_first_arrivals, has_key, is_late
from trackwatch.operators.keys import first_per_key, unseen_rows
from trackwatch.schemas import OBSERVATION_KEY, STRING, TIMESTAMP, record
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.store import Store
from trackwatch.streaming.service import Service


class IngestService(Service):
    """Ingests a stream of polls or response files, storing each observation once regardless of lateness.

    Retention is applied relative to the maximum ``poll_time`` seen, so a replay prunes exactly like the live run.
    """

    name = "ingest"

    def __init__(
        self, store: Store, settings: Settings = DEFAULTS, *, prune: bool = True
    ) -> None:
        super().__init__(store, settings)
        self._prunes = prune
        migrate_store(store)

    def step(self, batch_df: DataFrame) -> None:
        ingest_landed(self.store, batch_df, self.settings.box)
        if self._prunes and self.advance_clock(arrival_times(batch_df), "poll_time"):
            now = self.notes["clock"]
            last_pruned_at = self.notes.get("pruned_at")
            if last_pruned_at is None or now - last_pruned_at >= seconds_to_micros(
                self.settings.prune_interval
            ):
                self.prune()
                self.notes["pruned_at"] = now

    def prune(self) -> None:
        """Apply retention as of the service clock. Call this once more after the stream ends."""
        if self.clock:
            prune_history(self.store, self.clock, self.settings.retention)


class PositionService(Service):
    """Deduplicates and stores a stream of positions that have been validated upstream."""

    name = "positions"

    def step(self, batch_df: DataFrame) -> None:
        migrate_store(self.store)
        insert_new(
            self.store.positions,
            first_per_key(batch_df, OBSERVATION_KEY, ["id"]),
            source=batch_df,
        )


class DedupeService(Service):
    """Deduplicates a stream of vectors by observation key and appends them to ``unique_vectors``.

    Vectors delayed by more than the lookback are dropped, so keys older than that can be evicted from
    state. The clock follows arrival time, so one vector's event time cannot make another vector late.
    """

    name = "dedupe"
    memory_schema = record(icao24=STRING, last_contact=TIMESTAMP)

    def step(self, batch_df: DataFrame) -> DataFrame | None:
        lookback = self.settings.lookback
        on_time = batch_df.filter(has_key() & ~is_late(lookback))
        if self.clock:
            # Only needed for out-of-order polls: keys already evicted from state must not be emitted again.
            on_time = filter_recent(on_time, "last_contact", self.clock, lookback)
        if not self.advance_clock(batch_df, "poll_time"):
            return None
        self.emit(
            self.store.unique_vectors,
            unseen_rows(
                keep_first_arrivals(on_time), self.memory.read(), OBSERVATION_KEY
            ),
        )
        return filter_recent(
            self.with_memory(on_time), "last_contact", self.clock, lookback
        ).distinct()
