"""Queries that replay an archive through a streaming service and return the service's output table.

The input arrives in batches. The service drains each batch and stops, so it has to resume from its
checkpoint for the next. Results do not depend on the number of batches (``installments``).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from trackwatch.plans import AS_OF
from trackwatch.plans.board import with_row_count
from trackwatch.schemas import OBSERVATION, OBSERVATION_KEY, COORDINATE_COLUMNS
from trackwatch.session import new_scratch_path
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.archive import Archive
from trackwatch.streaming.board import (
    BoardService,
    LostContactService,
    StoreBoardService,
    union_board_updates,
)
from trackwatch.streaming.detection import (
    DetectorService,
    StoreDetectorService,
    VectorDetectorService,
)
from trackwatch.streaming.ingest import DedupeService, IngestService
from trackwatch.streaming.replay import Replay, replay_batches
from trackwatch.streaming.sectors import (
    AlertLoadService,
    CrossingService,
    SectorCountService,
    join_events_to_positions,
)
from trackwatch.streaming.service import Service
from trackwatch.streaming.stateful import detect_in_stream, estimate_bucket_count


def _run_replay(service: Service, replay: Replay) -> None:
    for _ in replay_batches(replay):
        service.drain(replay.stream)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay polls through the ingest service and return the final stored positions.

    The service starts from the existing history, records per-poll counts, and prunes expired data as poll
    time advances.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store("positions", "events")
    service = IngestService(store, settings)
    _run_replay(service, Replay(archive.polls, "poll_time", installments))
    service.prune()
    return store.positions.read().select(
        *OBSERVATION.names, isnotnull("poll_time").alias("is_new")
    )


def stream_dedupe(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay vectors through the deduplication service and return one row per observation.

    Downstream consumers need not handle duplicates. Vectors delayed by more than the lookback are dropped.
    """
    archive = Archive(spark, data_dir)
    service = DedupeService(archive.working_store(), settings)
    _run_replay(service, Replay(archive.vectors, "poll_time", installments))
    return service.store.unique_vectors.read().select(
        *OBSERVATION_KEY, "vector_id", "poll_time", "velocity", *COORDINATE_COLUMNS
    )


def stream_detect(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay positions through the detector service and return the newly inserted events.

    The service starts from the stored events and writes one alert for each new event.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store("events")
    _, initial_cursor = store.events.added_since({})
    _run_replay(
        DetectorService(store, settings),
        Replay(archive.positions, "last_contact", installments),
    )
    new_parts, _ = store.events.added_since(initial_cursor)
    return store.events.read_parts(new_parts).drop("id")


def stream_detect_late(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay raw vectors through detector cycles in arrival order and return the events.

    This matches live detection: a late-arriving vector can add an event but never retracts one.
    """
    archive = Archive(spark, data_dir)
    service = VectorDetectorService(archive.working_store(), settings)
    _run_replay(service, Replay(archive.vectors, "poll_time", installments))
    service.finish()
    evidence_columns = [
        "prev_contact",
        "prev_velocity",
        "new_velocity",
        "implied_accel",
        "detected_at",
    ]
    return service.store.events.read().select(*OBSERVATION_KEY, *evidence_columns)


def stream_detect_stateful(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Detect anomalies with a stateful streaming query, emitting each as soon as its second vector arrives.

    The query does not wait for a detector cycle and needs no store, so events can go to any streaming sink.
    """
    scratch_dir = new_scratch_path(spark, "live-events")
    vectors = Archive(spark, data_dir).vectors
    replay = Replay(vectors, "poll_time", installments)
    events = detect_in_stream(replay.stream, settings, estimate_bucket_count(vectors))
    writer = events.writeStream.option(
        "checkpointLocation", f"{scratch_dir}/progress"
    ).trigger(availableNow=True)
    for _ in replay_batches(replay):
        writer.start(f"{scratch_dir}/events", format="parquet").awaitTermination()
    return spark.read.schema(events.schema).parquet(f"{scratch_dir}/events")


def stream_board(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay positions and events through the board service and return the board snapshot at ``as_of``.

    After every batch the service writes the board and logs which aircraft were added or removed.
    """
    archive = Archive(spark, data_dir)
    service = BoardService(archive.working_store("sectors"), settings, as_of)
    positions = Replay(archive.positions, "last_contact", installments)
    events = Replay(archive.events, "detected_at", installments)
    for _ in replay_batches(positions, events):
        service.drain(union_board_updates(positions.stream, events.stream))
    service.refresh(as_of)
    anomaly_columns = ["is_anomaly", "implied_accel", "detected_at"]
    return service.store.board.read().select(
        *OBSERVATION.names, "sector_code", *anomaly_columns
    )


def stream_snapshots_to_board(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay polls through the ingest, detector and board services and return the final board.

    This runs the live pipeline end to end at small scale: the services share only the store's tables, and
    each stops and resumes independently.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store("sectors")
    ingest = IngestService(store, settings, prune=False)
    detector = StoreDetectorService(store, settings)
    board = StoreBoardService(store, settings, as_of)
    polls = Replay(archive.polls, "poll_time", installments)
    for batch_index in replay_batches(polls):
        ingest.drain(polls.stream)
        detector.cycle(input_ended=batch_index == polls.installments - 1)
        board.cycle()
    board_with_counts = with_row_count(
        with_row_count(store.board.read(), store.positions, "positions"),
        store.events,
        "events",
    )
    return board_with_counts.select(
        *OBSERVATION.names,
        "sector_code",
        "positions",
        "events",
        "is_anomaly",
        "detected_at",
    )


def stream_lost_contact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay positions through the lost-contact service to find aircraft that have stopped reporting.

    Each record holds the last known position and is emitted without waiting for the aircraft's next report.
    """
    archive = Archive(spark, data_dir)
    service = LostContactService(archive.working_store(), settings)
    _run_replay(service, Replay(archive.positions, "last_contact", installments))
    return service.store.lost_contacts.read().select(
        *OBSERVATION_KEY, "lost_at", "callsign", *COORDINATE_COLUMNS
    )


def stream_sector_crossings(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay positions through the crossing service and return the sector boundary crossings.

    The crossings represent live handovers between sectors. A null code means outside all sectors.
    """
    archive = Archive(spark, data_dir)
    service = CrossingService(archive.working_store("sectors"), settings)
    _run_replay(service, Replay(archive.positions, "last_contact", installments))
    return service.store.crossings.read()


def stream_sector_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay vectors through the service that counts aircraft and observations per sector and minute.

    The counts show the load on each sector without waiting for ingestion.
    """
    archive = Archive(spark, data_dir)
    service = SectorCountService(archive.working_store("sectors"), settings)
    _run_replay(service, Replay(archive.vectors, "poll_time", installments))
    return service.store.sector_counts.read()


def stream_sector_alert_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    installments: int | None = None,
) -> DataFrame:
    """Replay events and positions through the alert load service and return anomaly counts per sector.

    Counts use five-minute windows that slide every minute, so a spike in one sector shows up immediately.
    """
    archive = Archive(spark, data_dir)
    service = AlertLoadService(archive.working_store("sectors"), settings)
    positions = Replay(archive.positions, "last_contact", installments)
    events = Replay(archive.events, "detected_at", installments)
    for _ in replay_batches(positions, events):
        service.drain(
            join_events_to_positions(events.stream, positions.stream, settings.lookback)
        )
    return service.store.alert_load.read()
