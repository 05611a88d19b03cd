"""Services that track sector crossings, traffic counts and alert load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, unix_micros

from trackwatch.functions.times import (
    MINUTE,
    before,
    floor_time,
    from_micros,
    gap_seconds,
    timestamp_literal,
    watermark_time,
)
from trackwatch.jobs.sectors import load_sector_index
from trackwatch.jobs.writes import upsert
from trackwatch.operators.detection import filter_recent
from trackwatch.operators.ingest import has_key, is_late, last_known_positions
from trackwatch.operators.spatial import SectorIndex
from trackwatch.operators.traffic import sector_crossings
from trackwatch.schemas import COORDINATE_COLUMNS, STRING, TIMESTAMP, record
from trackwatch.session import cached
from trackwatch.settings import DEFAULTS
from trackwatch.streaming.service import Service

_SECTOR_OBSERVATION_SCHEMA = record(
    icao24=STRING, last_contact=TIMESTAMP, sector_code=STRING
)


class SectorService(Service):
    """Base class for services that use the store's sector index. Picks up newly registered sectors."""

    @property
    def sectors(self) -> SectorIndex:
        return load_sector_index(self.store, save=True)


class CrossingService(SectorService):
    """Appends a row to ``sector_crossings`` when a tracked aircraft enters, leaves or changes sector.

    Expects positions in ``last_contact`` order.
    """

    name = "crossings"
    memory_schema = _SECTOR_OBSERVATION_SCHEMA

    def step(self, batch_df: DataFrame) -> DataFrame | None:
        if not self.advance_clock(batch_df, "last_contact"):
            return None
        window = self.settings.active_window
        observations = self.with_memory(self.sectors.classify(batch_df))
        self.emit(self.store.crossings, sector_crossings(observations, window))
        return last_known_positions(
            filter_recent(observations, "last_contact", self.clock, window)
        )


class SectorCountService(SectorService):
    """Upserts distinct aircraft and observation counts per sector and UTC minute into ``sector_counts``.

    Expects raw vectors in ``poll_time`` order. A minute's observations stay in state until any further
    vector for that minute would exceed the lookback and be dropped as late.
    """

    name = "sector-counts"
    memory_schema = record(_SECTOR_OBSERVATION_SCHEMA, minute_start=TIMESTAMP)

    def step(self, batch_df: DataFrame) -> DataFrame | None:
        airborne = batch_df.filter(
            has_key() & ~is_late(self.settings.lookback) & expr("on_ground IS NOT TRUE")
        )
        new_vectors = self._in_open_minutes(
            airborne.withColumn("minute_start", floor_time("last_contact", MINUTE))
        )
        if not self.advance_clock(batch_df, "poll_time"):
            return None
        observations = self.with_memory(self.sectors.inside(new_vectors)).distinct()
        key_columns = ["sector_code", "minute_start"]
        counts = observations.groupBy(*key_columns).agg(
            count_distinct("icao24").alias("aircraft"), count("*").alias("observations")
        )
        upsert(self.store.sector_counts, counts, key_columns)
        return self._in_open_minutes(observations)

    def _in_open_minutes(self, df: DataFrame) -> DataFrame:
        if self.clock is None:
            return df
        return filter_recent(
            df, "minute_start", self.clock, self.settings.lookback + MINUTE
        )


def join_events_to_positions(
    events: DataFrame, positions: DataFrame, tolerance: float = DEFAULTS.lookback
) -> DataFrame:
    """Stream-stream join each event to its position, if detected within ``tolerance`` seconds of it.

    Each stream must be ordered by its own event time. A row is evicted from state once the slower stream's
    watermark passes it. The join key is the observation key, which avoids skew from high-volume aircraft.
    """
    interval = expr(f"INTERVAL '{tolerance}' SECOND")
    join_keys = ["icao24", unix_micros("last_contact").alias("observed")]
    event = events.select(
        *join_keys, "detected_at", watermark_time("detected_at").alias("event_clock")
    )
    position = positions.select(
        *join_keys,
        "last_contact",
        *COORDINATE_COLUMNS,
        watermark_time("last_contact").alias("place_clock"),
    )
    event = event.withWatermark("event_clock", "1 second")
    position = position.withWatermark("place_clock", "1 second")
    join_conditions = [
        event.icao24 == position.icao24,
        event.observed == position.observed,
        event.event_clock.between(
            position.place_clock - interval, position.place_clock + interval
        ),
    ]
    joined = event.join(position, join_conditions).filter(
        F.abs(gap_seconds("last_contact", "detected_at")) <= tolerance
    )
    return joined.select(event.icao24, "detected_at", *COORDINATE_COLUMNS)


class AlertLoadService(SectorService):
    """Updates ``sector_alert_load`` from a ``join_events_to_positions`` stream.

    Counts events and distinct aircraft per sector in sliding windows that start every UTC minute and
    span one flag lifetime. Each batch recomputes the windows that its events can fall into.
    """

    name = "alert-load"

    def step(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            min_detected_at = batch_df.agg(F.min(unix_micros("detected_at"))).first()[0]
            if min_detected_at is None:
                return
            self.emit(self.store.located_events, self.sectors.inside(batch_df))
        window_seconds = self.settings.flag_lifetime
        scan_start = before(from_micros(min_detected_at), window_seconds)
        alert_load = (
            self.store.located_events.read(since=scan_start)
            .groupBy(
                F.window("detected_at", f"{window_seconds} seconds", "1 minute"),
                "sector_code",
            )
            .agg(count("*").alias("events"), count_distinct("icao24").alias("aircraft"))
            .withColumn("window_start", col("window.start"))
            .filter(col("window_start") >= timestamp_literal(scan_start))
        )
        upsert(self.store.alert_load, alert_load, ["window_start", "sector_code"])
