"""Anomaly detection services. Each event is stored once and triggers exactly one alert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnull,
    least,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from trackwatch.functions.times import (
    before,
    ceil_time,
    from_micros,
    gap_seconds,
    timestamp_literal,
    seconds_to_micros,
)
from trackwatch.jobs.detection import store_and_alert
from trackwatch.jobs.migration import migrate_store
from trackwatch.operators.detection import (
    detect_anomalies,
    filter_recent,
    replay_cycles,
)
from trackwatch.operators.ingest import (
    VECTOR_ARRIVAL_ORDER,
    keep_first_arrivals,
    is_late,
    normalize_positions,
    usable_vectors,
)
from trackwatch.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.store import Store
from trackwatch.streaming.service import Service, StoreService

_READING_SCHEMA = record(
    icao24=STRING, last_contact=TIMESTAMP, callsign=STRING, velocity=DOUBLE
)


class _Detector(Service):
    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        super().__init__(store, settings)
        migrate_store(store)

    def _within_lookback(self, readings: DataFrame) -> DataFrame:
        return filter_recent(
            readings, "last_contact", self.clock, self.settings.lookback
        )


class DetectorService(_Detector):
    """Detects anomalies in a stream of deduplicated positions ordered by ``last_contact``.

    An event's ``detected_at`` is the first cycle at or after the newer position of its pair.
    """

    name = "detector"
    memory_schema = _READING_SCHEMA

    def step(self, batch_df: DataFrame) -> DataFrame | None:
        if not self.advance_clock(batch_df, "last_contact"):
            return None
        readings = self.with_memory(batch_df)
        cycle_time = ceil_time("last_contact", self.settings.cycle_interval)
        events = detect_anomalies(readings, self.settings).withColumn(
            "detected_at", cycle_time
        )
        store_and_alert(
            self.store,
            events.filter(
                gap_seconds("prev_contact", "detected_at") <= self.settings.lookback
            ),
        )
        return self._within_lookback(readings)


class VectorDetectorService(_Detector):
    """Detects anomalies in a stream of raw vectors ordered by ``poll_time``, allowing late and duplicate rows.

    A cycle runs only after a later poll confirms that its input is complete, so the detected events
    do not depend on micro-batch boundaries.
    """

    name = "vector-detector"
    memory_schema = record(_READING_SCHEMA, poll_time=TIMESTAMP, vector_id=LONG)

    def step(self, batch_df: DataFrame) -> DataFrame | None:
        if not self.advance_clock(batch_df, "poll_time"):
            return None
        positions = normalize_positions(
            usable_vectors(batch_df, self.settings.box), *VECTOR_ARRIVAL_ORDER
        )
        readings = keep_first_arrivals(self.with_memory(positions))
        events = replay_cycles(readings, self.settings)
        store_and_alert(
            self.store,
            events.filter(col("detected_at") < timestamp_literal(self.clock)),
        )
        return self._within_lookback(readings)

    def finish(self) -> None:
        """Flush the pending cycle. Call only at end of input, not when stopping a query that may resume."""
        store_and_alert(self.store, replay_cycles(self.memory.read(), self.settings))


class StoreDetectorService(StoreService):
    """Runs the same cycles as ``VectorDetectorService`` on the positions table, including pre-existing rows.

    Newly appended rows only determine the time range to scan. Positions without a ``poll_time``, such as
    migrated rows, use ``last_contact`` as their arrival time.
    """

    name = "store-detector"

    def cycle(self, *, input_ended: bool = False) -> None:
        """Run detection incrementally, deferring the latest poll's cycle to a later poll unless ``input_ended``."""
        metadata = self.memory.notes()
        positions = self.store.positions
        new_parts, progress = positions.added_since(metadata.get("progress", {}))
        if not (new_parts or input_ended):
            return
        on_time_contact = when(
            isnull("poll_time") | ~is_late(self.settings.lookback),
            unix_micros("last_contact"),
        )
        # The scan must also cover the lookback window of the previously deferred cycle.
        last_poll = lit(metadata.get("last_poll")).cast("long")
        earliest_contact = least(
            F.min(on_time_contact),
            last_poll - seconds_to_micros(self.settings.lookback),
        )
        max_poll_time = greatest(F.max(unix_micros("poll_time")), last_poll)
        scan_start, last_poll = (
            positions.read_parts(new_parts).agg(earliest_contact, max_poll_time).first()
        )
        if scan_start is not None:
            # Defer rows appended after the parts were listed to the next cycle.
            cutoff = timestamp_micros(lit(last_poll).cast("long"))
            readings = positions.read(
                since=before(from_micros(scan_start), self.settings.max_gap)
            )
            snapshot = readings.filter(
                isnull("poll_time") | (col("poll_time") <= cutoff)
            )
            with_poll_time = snapshot.withColumn(
                "poll_time", coalesce("poll_time", "last_contact")
            )
            events = replay_cycles(with_poll_time, self.settings)
            if not input_ended:
                events = events.filter(
                    ~col("detected_at").eqNullSafe(
                        ceil_time(cutoff, self.settings.cycle_interval)
                    )
                )
            store_and_alert(self.store, events)
        self.memory.save({"progress": progress, "last_poll": last_poll})
