"""Tests for the streaming services: crash recovery, restarts and bounded state."""

from __future__ import annotations

import time
from concurrent.futures import ProcessPoolExecutor
from datetime import datetime, timezone
from itertools import count
from multiprocessing import get_context
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    box,
    crash_before,
    event,
    make_dataframe,
    poll,
    position,
    sector,
    slots,
    values,
    make_vector,
)
from trackwatch import Settings
from trackwatch.functions.times import DAY, HOUR
from trackwatch.jobs import maintenance
from trackwatch.jobs.reporting import current_board
from trackwatch.schemas import EVENT, POLL, POSITION, SECTOR, VECTOR
from trackwatch.session import get_session
from trackwatch.sources.landing import Landing
from trackwatch.sources.store import Store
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
from trackwatch.streaming.sectors import (
    AlertLoadService,
    CrossingService,
    SectorCountService,
    join_events_to_positions,
)
from trackwatch.streaming.stateful import detect_in_stream, estimate_bucket_count


class FileStreamSource:
    """Streaming test source that writes one Parquet file per ``send`` call."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self._paths = (folder / f"{number}.parquet" for number in count())
        self._schema = schema
        self.stream = Landing(spark, str(folder)).stream(schema)

    def send(self, *rows):
        pq.write_table(make_arrow_table(rows, self._schema), next(self._paths))
        return self.stream


@pytest.fixture
def feed(spark, tmp_path):
    feed_ids = count()
    return lambda schema: FileStreamSource(
        spark, tmp_path / f"feed{next(feed_ids)}", schema
    )


@pytest.fixture
def mapped(store):
    store.sectors.append(
        make_dataframe(store.spark, [sector(1, "S", box(-75, 40, -74, 41))], SECTOR)
    )
    return store


def drain_after_crashes(service_factory, stream, *tables):
    """Crash a service before it commits to each of ``tables`` and its state, then restart it and drain the stream."""
    for table in (*tables, service_factory().memory):
        with crash_before(table):
            service_factory().drain(stream)
    service = service_factory()
    service.drain(stream)
    return service


def test_ingest_recovers_from_crashes_and_prunes_when_due(store, feed):
    store.positions.append(
        make_dataframe(store.spark, [position(-DAY - 1), position(-DAY + 1)])
    )
    store.events.append(make_dataframe(store.spark, [event(-DAY + 1)], EVENT))
    polls = feed(POLL)
    stream = polls.send(poll(0, [slots(make_vector(-5 * HOUR))]))
    service = drain_after_crashes(
        lambda: IngestService(store), stream, store.poll_stats
    )
    # Simulate a truncated response body.
    service.drain(polls.send(poll(HOUR - 1, None, body='{"states": [[')))
    assert values(store.positions.read(), "last_contact") == [
        at(-DAY + 1),
        at(-5 * HOUR),
    ]
    service.drain(polls.send(poll(HOUR, None, http_status=429)))
    assert values(store.positions.read(), "last_contact") == [at(-5 * HOUR)]
    assert values(store.poll_stats.read(), "fetched", "kept", "inserted") == [(1, 1, 1)]
    assert store.events.read().isEmpty()


def test_dedupe_evicts_expired_keys_and_retains_future_dated_keys(store, feed):
    vectors = feed(VECTOR)
    stream = vectors.send(make_vector(0, 1.0), make_vector(DAY, 2.0, arrives=0))
    service = drain_after_crashes(lambda: DedupeService(store), stream)
    service.drain(
        vectors.send(
            make_vector(0, 9.0, arrives=85),
            make_vector(1, 3.0, arrives=86),
            make_vector(0.5, 9.0, arrives=86),
        )
    )
    service.drain(vectors.send(make_vector(DAY, 9.0, arrives=HOUR)))
    assert values(store.unique_vectors.read(), "velocity") == [1.0, 2.0, 3.0]
    assert values(service.memory.read(), "last_contact") == [at(DAY)]


def test_detector_pairs_across_batches_and_alerts_once(store, feed):
    positions = feed(POSITION)
    DetectorService(store).drain(positions.send(position(-200, 100), position(1, 100)))
    stream = positions.send(position(11, 150))
    service = drain_after_crashes(
        lambda: DetectorService(store), stream, store.events, store.alerts
    )
    for table in (store.events, store.alerts):
        assert values(table.read(), "last_contact", "detected_at") == [(at(11), at(20))]
    assert values(service.memory.read(), "last_contact") == [at(1), at(11)]


def test_detection_cycle_waits_for_all_vectors_arriving_by_its_cutoff(store, feed):
    vectors = feed(VECTOR)
    service = VectorDetectorService(store)
    service.drain(vectors.send(make_vector(0, 100), make_vector(20, 160, arrives=21)))
    service.drain(vectors.send(make_vector(10, 155, arrives=30)))
    service.finish()
    assert values(store.events.read(), "last_contact", "detected_at") == [
        (at(10), at(30))
    ]


def test_stateful_detection_emits_immediately_and_evicts_expired_state(
    spark, feed, tmp_path
):
    vectors = feed(VECTOR)
    output_path = str(tmp_path / "events")
    writer = detect_in_stream(vectors.stream).writeStream.trigger(availableNow=True)
    for batch in (
        [make_vector(30, 100), make_vector(50, 160)],
        [make_vector(40, 155, arrives=53), make_vector(HOUR + 30)],
    ):
        vectors.send(*batch)
        query = writer.start(output_path, checkpointLocation=str(tmp_path / "progress"))
        query.awaitTermination()
    assert values(spark.read.parquet(output_path), "last_contact", "detected_at") == [
        (at(40), at(53)),
        (at(50), at(50)),
    ]
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def detect_landed(folder, config=None):
    stream = Landing(get_session(config), f"{folder}/vectors").stream(VECTOR)
    writer = detect_in_stream(stream).writeStream.trigger(availableNow=True)
    writer.start(
        f"{folder}/events", checkpointLocation=f"{folder}/progress"
    ).awaitTermination()


def test_stateful_detection_resumes_with_different_core_count(spark, tmp_path):
    vectors = FileStreamSource(spark, tmp_path / "vectors", VECTOR)
    aircraft = [f"a{number}" for number in range(10)]
    vectors.send(*(make_vector(30, 100, icao24=address) for address in aircraft))
    detect_landed(tmp_path)
    vectors.send(*(make_vector(40, 160, icao24=address) for address in aircraft))
    single_core_config = {
        "spark.master": "local[1]",
        "spark.sql.shuffle.partitions": "1",
    }
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(detect_landed, tmp_path, single_core_config).result()
    events = values(
        spark.read.parquet(str(tmp_path / "events")),
        "icao24",
        "prev_contact",
        "last_contact",
    )
    assert events == [(address, at(30), at(40)) for address in aircraft]


def test_state_row_holds_only_recent_readings_for_one_aircraft(spark, feed, tmp_path):
    stream = feed(VECTOR).send(
        *(
            make_vector(10 * step, icao24=f"a{n}")
            for n in range(20)
            for step in range(25)
        )
    )
    writer = detect_in_stream(stream).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "events"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()
    state = spark.read.format("statestore").load(str(tmp_path / "progress"))
    assert (
        values(state.selectExpr("size(value.groupState.time) AS readings"), "readings")
        == [12] * 20
    )


def test_bucketing_produces_same_events_with_fewer_state_rows(spark, feed, tmp_path):
    rng, vectors = Random(4), feed(VECTOR)
    rows = [
        make_vector(
            second,
            rng.choice([100.0, 160.0, None]),
            second + rng.choice([0, 3, 40, 90]),
            icao24=f"a{n}",
        )
        for n in range(60)
        for second in rng.choices(range(200, 380, 5), k=30)
    ]
    rows.sort(key=lambda row: row["poll_time"])
    bucket_count = estimate_bucket_count(
        make_dataframe(spark, rows, VECTOR), aircraft_per_lane=25
    )
    assert bucket_count == 3
    for batch in (rows[:900], rows[900:]):
        stream = vectors.send(*batch)
        for buckets in (None, bucket_count):
            writer = detect_in_stream(stream, lanes=buckets).writeStream.trigger(
                availableNow=True
            )
            writer.start(
                f"{tmp_path}/events{buckets}",
                checkpointLocation=f"{tmp_path}/state{buckets}",
            ).awaitTermination()
    unbucketed, bucketed = (
        spark.read.parquet(f"{tmp_path}/events{buckets}")
        for buckets in (None, bucket_count)
    )
    assert unbucketed.count() > 100
    assert_same_rows(bucketed, unbucketed)
    unbucketed, bucketed = (
        spark.read.format("statestore").load(f"{tmp_path}/state{buckets}")
        for buckets in (None, bucket_count)
    )
    sizes = [
        values(state.selectExpr("size(value.groupState.time) AS size"), "size")
        for state in (unbucketed, bucketed)
    ]
    assert len(sizes[0]) == 20 * len(sizes[1]) > 0 and sum(sizes[0]) == sum(sizes[1])


def test_backlog_is_processed_in_size_limited_batches(store, feed, tmp_path):
    positions = feed(POSITION)
    for second in range(3):
        positions.send(position(second))
    service = DetectorService(store)
    service.drain(
        Landing(store.spark, str(tmp_path / "feed0"), batch_bytes=1).stream(POSITION)
    )
    assert service.notes["batch"] == 2


@pytest.mark.parametrize("reopened", [True, False], ids=["separate runs", "one run"])
def test_detector_reads_compacted_rows_and_skips_pruned_rows(store, reopened):
    def get_store():
        return Store(store.spark, store.path) if reopened else store

    for seconds, speed in (
        (-2 * DAY, 100),
        (-2 * DAY + 10, 200),
        (-30, 100),
        (-20, 200),
    ):
        get_store().positions.append(
            make_dataframe(store.spark, [position(seconds, speed)])
        )
    maintenance.prune_history(get_store(), at(0))
    for seconds in (-10, 0):
        maintenance.compact_table(get_store().positions)
        StoreDetectorService(get_store()).cycle()
        get_store().positions.append(
            make_dataframe(store.spark, [position(seconds, 300)])
        )
    for table in (store.events, store.alerts):
        assert values(table.read(), "last_contact") == [at(-20), at(-10)]


def test_live_board_matches_batch_board_for_migrated_store(mapped):
    make_dataframe(mapped.spark, [position(-5)]).write.parquet(
        mapped.positions.root.path
    )
    make_dataframe(mapped.spark, [event(-5)], EVENT).write.parquet(
        mapped.events.root.path
    )
    with crash_before(mapped.board):
        StoreBoardService(mapped, as_of=at(0)).cycle()
    StoreBoardService(Store(mapped.spark, mapped.path), as_of=at(1)).cycle()
    assert_same_rows(mapped.board.read(), current_board(mapped, at(1)))
    assert values(mapped.changes.read(), "change", "is_flagged") == [("entered", True)]


def test_board_logs_arrivals_flags_and_departures_exactly_once(mapped, feed):
    positions, events = feed(POSITION), feed(EVENT)
    updates = union_board_updates(
        positions.send(position(-400), position(-400, icao24="b2")),
        events.send(event(-400)),
    )
    service = drain_after_crashes(
        lambda: BoardService(mapped, as_of=at(0)), updates, mapped.board
    )
    assert values(mapped.board.read(), "icao24", "sector_code", "is_anomaly") == [
        ("a1", "S", True),
        ("b2", "S", False),
    ]
    positions.send(position(-99))
    service.drain(updates)
    service.refresh(at(0))
    assert values(
        mapped.changes.read(), "refresh_time", "icao24", "change", "is_flagged"
    ) == [
        (at(-400), "a1", "entered", True),
        (at(-400), "b2", "entered", False),
        (at(-99), "a1", "retained", False),
        (at(-99), "b2", "departed", None),
        (at(0), "a1", "departed", None),
    ]


def test_running_board_expires_aircraft_when_all_sources_are_idle(mapped, feed):
    latest_position = position(0, last_contact=datetime.now(timezone.utc))
    mapped.positions.append(make_dataframe(mapped.spark, [latest_position]))
    StoreBoardService(mapped, as_of=latest_position["last_contact"]).cycle()
    assert mapped.board.parts()
    query = StoreBoardService(
        mapped, Settings(cycle_interval=0.5, active_window=0.1)
    ).start()
    deadline = time.monotonic() + 60
    while mapped.board.parts() and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()
    assert values(mapped.changes.read(), "change") == ["departed", "entered"]


def test_lost_contact_is_reported_after_event_time_passes_timeout(store, feed):
    positions = feed(POSITION)
    service = LostContactService(store)
    service.drain(positions.send(position(0), position(30, icao24="b2")))
    assert store.lost_contacts.read().isEmpty()
    drain_after_crashes(
        lambda: LostContactService(store),
        positions.send(position(30.000001, icao24="b2")),
    )
    assert values(store.lost_contacts.read(), "icao24", "lost_at") == [("a1", at(30))]


def test_crossings_include_sectors_registered_between_batches(mapped, feed):
    positions = feed(POSITION)
    service = CrossingService(mapped)
    service.drain(positions.send(position(0), position(10, longitude=-73.5)))
    mapped.sectors.append(
        make_dataframe(mapped.spark, [sector(2, "NEW", box(-73, 40, -72, 41))], SECTOR)
    )
    with crash_before(service.memory):
        service.drain(positions.send(position(40, longitude=-72.5), position(71)))
    service.drain(positions.stream)
    assert values(mapped.crossings.read(), "from_code", "to_code") == [
        (None, "NEW"),
        ("S", None),
    ]


def test_sector_counts_deduplicate_across_batches(mapped, feed):
    vectors = feed(VECTOR)
    SectorCountService(mapped).drain(
        vectors.send(make_vector(59), make_vector(58, arrives=143))
    )
    stream = vectors.send(
        make_vector(59, arrives=144),
        make_vector(59, arrives=144, icao24="b2"),
        make_vector(57, arrives=144),
    )
    drain_after_crashes(lambda: SectorCountService(mapped), stream)
    assert values(
        mapped.sector_counts.read(), "minute_start", "aircraft", "observations"
    ) == [(at(0), 2, 3)]


@pytest.mark.parametrize("order", [1, -1], ids=["events first", "positions first"])
def test_alert_load_is_independent_of_stream_arrival_order(mapped, feed, order):
    events = feed(EVENT)
    positions = feed(POSITION)
    service = AlertLoadService(mapped)
    batches = [
        (events, [event(-85, 0), event(-86, 0), event(10), event(HOUR)]),
        (positions, [position(-86), position(-85), position(10), position(2 * HOUR)]),
    ]
    for source, rows in batches[::order]:
        source.send(*rows)
        service.drain(join_events_to_positions(events.stream, positions.stream))
    windows = values(mapped.alert_load.read(), "window_start", "events", "aircraft")
    assert windows == [(at(start), 2, 1) for start in range(-240, 1, 60)]
