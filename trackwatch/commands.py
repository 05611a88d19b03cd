"""CLI command implementations. Each command's options are derived from its function's parameters."""

from __future__ import annotations

import inspect
import sys
import textwrap
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from trackwatch import schemas
from trackwatch.functions.times import iso_time
from trackwatch.jobs import detection, maintenance, reporting, scheduled
from trackwatch.jobs.ingest import (
    append_vectors,
    ingest_landed,
    quarantine_vectors,
    upsert_aircraft_state,
)
from trackwatch.jobs.migration import ensure_sectors, migrate_store
from trackwatch.jobs.sectors import (
    label_history,
    reclassify_positions,
    refresh_sector_hours,
    load_sector_index,
)
from trackwatch.operators.spatial import SectorIndex
from trackwatch.plans import catalogue
from trackwatch.settings import Settings
from trackwatch.sources import geojson
from trackwatch.sources.landing import Landing
from trackwatch.sources.store import Store
from trackwatch.sources.table import Table
from trackwatch.sources.wkt import create_default_drafts
from trackwatch.streaming.board import LostContactService, StoreBoardService
from trackwatch.streaming.detection import (
    DetectorService,
    StoreDetectorService,
    VectorDetectorService,
)
from trackwatch.streaming.ingest import DedupeService, IngestService, PositionService
from trackwatch.streaming.sectors import (
    AlertLoadService,
    CrossingService,
    SectorCountService,
    join_events_to_positions,
)
from trackwatch.streaming.service import Service

# Services that stream from a single input folder, with their input schemas.
STREAMING_SERVICES = {
    service.name: (service, schema)
    for service, schema in (
        (DedupeService, schemas.VECTOR),
        (VectorDetectorService, schemas.VECTOR),
        (SectorCountService, schemas.VECTOR),
        (PositionService, schemas.POSITION),
        (DetectorService, schemas.POSITION),
        (CrossingService, schemas.POSITION),
        (LostContactService, schemas.POSITION),
    )
}
COMMANDS: list[Callable[..., None]] = []


def _register_command(function: Callable[..., None]) -> Callable[..., None]:
    COMMANDS.append(function)
    return function


@_register_command
def migrate(store: Store, drafts: Landing | None = None) -> None:
    """Create or upgrade a store and register the sector drafts (default: the four standard sectors)."""
    migrate_store(
        store,
        (
            drafts.read(schemas.SECTOR_DRAFT)
            if drafts
            else create_default_drafts(store.spark)
        ),
    )


@_register_command
def ingest(store: Store, polls: Landing, settings: Settings) -> None:
    """Ingest new positions from a folder of polls, or from raw response files with --format responses."""
    print(ingest_landed(store, polls.read(schemas.POLL), settings.box))


@_register_command
def append(store: Store, vectors: Landing, settings: Settings) -> None:
    """Append new positions from a backlog of typed vectors."""
    print(
        append_vectors(store, vectors.read(schemas.VECTOR), settings.box).count(),
        "positions inserted",
    )


@_register_command
def batch(
    store: Store,
    vectors: Landing,
    settings: Settings,
    as_of: datetime | None = None,
    input_ended: bool = False,
) -> None:
    """Run one scheduled batch: ingest new vectors, detect anomalies in the pairs they complete, and prune history."""
    vectors_df = vectors.read(schemas.VECTOR)
    print(
        *scheduled.run_batch(
            store, vectors_df, _resolve_as_of(as_of), settings, take_all=input_ended
        ),
        sep="\n",
    )


@_register_command
def quarantine(store: Store, vectors: Landing, settings: Settings) -> None:
    """Validate typed vectors, store the valid ones and quarantine the rest with a rejection reason."""
    valid, rejected = quarantine_vectors(
        store, vectors.read(schemas.VECTOR), settings.box
    )
    print(valid.count(), "usable,", rejected.count(), "refused")


@_register_command
def aircraft_state(store: Store, vectors: Landing, settings: Settings) -> None:
    """Upsert each aircraft's last known position from typed vectors."""
    upsert_aircraft_state(store, vectors.read(schemas.VECTOR), settings.box).groupBy(
        "action"
    ).count().show()


@_register_command
def backfill(
    store: Store, settings: Settings, positions: Landing | None = None
) -> None:
    """Backfill anomaly events from a position history (default: the stored positions)."""
    history = (
        positions.read(schemas.STORED_POSITION) if positions else store.positions.read()
    )
    print(
        detection.backfill_anomalies(store, history, settings).count(), "events added"
    )


@_register_command
def cycle(store: Store, settings: Settings, as_of: datetime | None = None) -> None:
    """Run one detector cycle and write an alert for each new event."""
    report = detection.run_detection_cycle(store, _resolve_as_of(as_of), settings)
    print(report.candidates, "candidates,", report.new, "new")


@_register_command
def despike(store: Store, settings: Settings) -> None:
    """Store a copy of the positions with implausible speed readings removed."""
    print(
        detection.store_despiked(store, store.positions.read(), settings).count(),
        "readings dropped",
    )


@_register_command
def alerts(store: Store) -> None:
    """Write an alert for every stored event that does not have one yet."""
    print(detection.write_alerts(store, store.events.read()).count(), "alerts written")


@_register_command
def announce(store: Store, settings: Settings, output: str | None = None) -> None:
    """Replay a viewer's anomaly announcements and record them as shown."""
    _write_or_show(
        detection.announce_anomalies(
            store, store.positions.read(), store.events.read(), settings
        ),
        output,
    )


@_register_command
def board(
    store: Store,
    settings: Settings,
    as_of: datetime | None = None,
    output: str | None = None,
) -> None:
    """Export the flight board as a GeoJSON FeatureCollection."""
    flights = reporting.current_board(store, _resolve_as_of(as_of), settings)
    if output:
        geojson.write_flights(flights, output)
    else:
        sys.stdout.writelines(
            geojson.iter_collection_lines(geojson.flight_features(flights), "icao24")
        )


@_register_command
def sectors(store: Store, output: str | None = None) -> None:
    """Export the registered sectors as a GeoJSON FeatureCollection."""
    features = geojson.sector_features(store.sectors.read())
    if output:
        geojson.write_collection(features, output, "code")
    else:
        sys.stdout.writelines(geojson.iter_collection_lines(features, "code"))


@_register_command
def label(store: Store) -> None:
    """Store a copy of all positions labelled with their sector code."""
    label_history(store, store.positions.read())


@_register_command
def relabel(store: Store) -> None:
    """Update position labels to reflect newly registered sectors."""
    print(reclassify_positions(store).count(), "labels changed")


@_register_command
def summarise(store: Store) -> None:
    """Refresh the hourly summary of traffic per sector."""
    refresh_sector_hours(store, load_sector_index(store)).groupBy(
        "action"
    ).count().show()


@_register_command
def replay(
    store: Store, polls: Landing, settings: Settings, as_of: datetime | None = None
) -> None:
    """Replay a folder of poll responses through ingestion, detection and board export in one batch."""
    ensure_sectors(store)
    print(
        "board exported to",
        reporting.replay_archive(
            store, polls.read(schemas.POLL), _resolve_as_of(as_of), settings
        ),
    )


@_register_command
def scan(
    store: Store,
    start: datetime,
    columns: Sequence[str] = maintenance.SCANNED_COLUMNS,
    output: str | None = None,
) -> None:
    """Read the stored positions and events at or after a start time."""
    _write_or_show(maintenance.scan_history(store, start, columns), output)


@_register_command
def extract(store: Store, code: str, output: str | None = None) -> None:
    """Read the stored positions inside one sector, regardless of sector priority."""
    sector = store.sectors.read().filter(col("code") == code)
    _write_or_show(SectorIndex(sector).within(store.positions.read()), output)


@_register_command
def prune(store: Store, settings: Settings, as_of: datetime | None = None) -> None:
    """Delete positions and events older than the retention period, and report the size of obsolete files."""
    for name, deleted_by_hour in maintenance.prune_history(
        store, _resolve_as_of(as_of), settings.retention
    ).items():
        print(sum(deleted_by_hour.values()), "rows deleted from", name)
        _report_obsolete_files(store.history[name])


@_register_command
def compact(store: Store) -> None:
    """Compact the small files created by frequent appends, and report the size of obsolete files."""
    for table in store.tables():
        if table.time_column:
            maintenance.compact_table(table)
            _report_obsolete_files(table)


@_register_command
def status(store: Store) -> None:
    """Show each table's row count and latest timestamp, to check data freshness."""
    for table in store.tables():
        latest_time_expr = (
            iso_time(F.max(table.time_column)) if table.time_column else lit(None)
        )
        row_count, latest_time = table.read().agg(count("*"), latest_time_expr).first()
        print(f"{table.name:20} {row_count:14} {latest_time or ''}")


@_register_command
def obsolete(store: Store) -> None:
    """List the folders that are no longer part of any table, so that their space can be reclaimed."""
    for table in store.tables():
        for name in maintenance.list_obsolete_paths(table):
            print(f"{table.root.path}/{name}")
    for path in store.old_memories():
        print(path)


@_register_command
def ingest_service(
    store: Store, polls: Landing, settings: Settings, once: bool = False
) -> None:
    """Continuously ingest positions from a landing folder of polls or responses, and prune expired history."""
    service = IngestService(store, settings)
    _run(service, polls.stream(schemas.POLL), once)
    service.prune()


@_register_command
def detector_service(
    store: Store, settings: Settings, once: bool = False, input_ended: bool = False
) -> None:
    """Continuously detect anomalies in the stored positions."""
    service = StoreDetectorService(store, settings)
    if once or input_ended:
        service.cycle(input_ended=input_ended)
    else:
        service.start().awaitTermination()


@_register_command
def board_service(
    store: Store, settings: Settings, as_of: datetime | None = None, once: bool = False
) -> None:
    """Continuously refresh the stored flight board."""
    ensure_sectors(store)
    service = StoreBoardService(store, settings, as_of)
    if once:
        service.cycle()
    else:
        service.start().awaitTermination()


@_register_command
def alert_load_service(
    store: Store,
    events: Landing,
    positions: Landing,
    settings: Settings,
    once: bool = False,
) -> None:
    """Continuously count anomalies per sector from the event and position landing folders."""
    joined = join_events_to_positions(
        events.stream(schemas.EVENT),
        positions.stream(schemas.POSITION),
        settings.lookback,
    )
    _run(AlertLoadService(store, settings), joined, once)


@_register_command
def watch(
    service: str,
    store: Store,
    folder: Landing,
    settings: Settings,
    once: bool = False,
    input_ended: bool = False,
) -> None:
    """Run a streaming service on a landing folder of vectors or positions."""
    service_cls, schema = STREAMING_SERVICES[service]
    instance = service_cls(store, settings)
    _run(instance, folder.stream(schema), once or input_ended)
    if input_ended:
        instance.finish()


@_register_command
def queries() -> None:
    """Describe the built-in queries."""
    for name, plan in catalogue.QUERIES.items():
        print(
            name,
            textwrap.indent(inspect.getdoc(plan).replace("\n\n", "\n"), "    "),
            sep="\n",
        )


@_register_command
def query(
    name: str,
    archive: str,
    spark: SparkSession,
    settings: Settings,
    as_of: datetime | None = None,
    held_out_from: datetime | None = None,
    model_dir: str | None = None,
    output: str | None = None,
) -> None:
    """Run a built-in query on an archive."""
    plan = catalogue.QUERIES[name]
    args = {
        "settings": settings,
        "as_of": as_of,
        "held_out_from": held_out_from,
        "model_dir": model_dir,
    }
    parameters = inspect.signature(plan).parameters
    options = {
        key: value
        for key, value in args.items()
        if value is not None and key in parameters
    }
    _write_or_show(plan(spark, archive, **options), output)


def _resolve_as_of(as_of: datetime | None) -> datetime:
    return as_of or datetime.now(timezone.utc)


def _report_obsolete_files(table: Table) -> None:
    if size := sum(map(table.root.size, maintenance.list_obsolete_paths(table))):
        print(
            f"{size} bytes that have left {table.name} are still on disk; the command 'obsolete' lists them"
        )


def _run(service: Service, stream: DataFrame, once: bool) -> None:
    ensure_sectors(service.store)
    if once:
        service.drain(stream)
    else:
        service.start(stream).awaitTermination()


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=False)
