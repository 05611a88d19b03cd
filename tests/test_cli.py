"""End-to-end CLI tests, from file ingestion to GeoJSON output."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_arrow_table,
    at,
    event,
    poll,
    position,
    slots,
    values,
    make_vector,
)
from trackwatch.cli import main
from trackwatch.commands import COMMANDS
from trackwatch.plans.catalogue import QUERIES
from trackwatch.schemas import EVENT, POSITION, VECTOR
from trackwatch.sources.geojson import read_flights


@pytest.fixture
def trackwatch(spark, capsys):
    def run_cli(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def polls(tmp_path):
    """Write synthetic responses as JSON Lines, in which one aircraft over New York accelerates at 1.5 m/s²."""
    readings = [(-12, 100), (-2, 115)]
    rows = [
        poll(s + 2, [slots(make_vector(s, speed, longitude=-73.9, latitude=40.75))])
        for s, speed in readings
    ]
    polls_dir = tmp_path / "polls"
    polls_dir.mkdir()
    (polls_dir / "0.json").write_text(
        "\n".join(json.dumps(row, default=str) for row in rows)
    )
    return polls_dir


def test_batch_jobs_share_a_store(trackwatch, store, polls, tmp_path):
    as_of_args = ("--as-of", "2026-03-11T12:20:00")
    trackwatch("migrate", store.path)
    assert "inserted=0" in trackwatch(
        "ingest", store.path, polls, "--format", "json", "--box", -71, 38, -70, 43
    )
    assert "inserted=2" in trackwatch("ingest", store.path, polls, "--format", "json")
    assert trackwatch("backfill", store.path) == "0 events added\n"
    assert (
        trackwatch("cycle", store.path, *as_of_args, "--threshold", 1)
        == "1 candidates, 1 new\n"
    )
    (flight,) = json.loads(trackwatch("board", store.path, *as_of_args))["features"]
    assert (
        flight["properties"]["sector_code"],
        flight["properties"]["anomaly"]["implied_accel"],
    ) == ("N90", 1.5)
    assert len(json.loads(trackwatch("sectors", store.path))["features"]) == 4
    assert [
        trackwatch("extract", store.path, code).count("TST1")
        for code in ("N90", "PHL", "none")
    ] == [2, 0, 0]

    size_bytes = store.positions.root.size()
    deleted_line, obsolete_line, _ = trackwatch(
        "prune", store.path, *as_of_args, "--retention", 5
    ).splitlines()
    assert deleted_line == "1 rows deleted from flight_positions"
    assert obsolete_line.startswith(
        f"{size_bytes} bytes that have left flight_positions are still on disk"
    )
    trackwatch("compact", store.path)
    assert trackwatch("obsolete", store.path).startswith(store.positions.root.path)
    trackwatch(
        "scan",
        store.path,
        "2026-03-11",
        "--columns",
        "velocity",
        "--output",
        tmp_path / "scan",
    )
    scanned_rows = values(
        store.spark.read.parquet(str(tmp_path / "scan")), "table_name", "row_time"
    )
    assert scanned_rows == [("anomaly_events", at(0)), ("flight_positions", at(-2))]


def test_populates_derived_tables_from_vector_backlog(trackwatch, store, tmp_path):
    vectors = [
        make_vector(0, 100),
        make_vector(10, 150, longitude=-73.9),
        make_vector(20, on_ground=True),
    ]
    vectors_dir = tmp_path / "vectors"
    pq.write_to_dataset(make_arrow_table(vectors, VECTOR), vectors_dir)
    trackwatch("append", store.path, vectors_dir)
    trackwatch("label", store.path)
    for command in ("quarantine", "aircraft-state"):
        trackwatch(command, store.path, vectors_dir)
    for command in (
        "migrate",
        "relabel",
        "summarise",
        "backfill",
        "alerts",
        "announce",
        "despike",
        "compact",
    ):
        trackwatch(command, store.path)
    trackwatch("watch", "dedupe", store.path, vectors_dir, "--once")
    row_counts = {
        name: int(rows)
        for name, rows, *_ in map(
            str.split, trackwatch("status", store.path).splitlines()
        )
    }
    one_row_tables = [
        "anomaly_events",
        "alerts",
        "quarantine",
        "aircraft_state",
        "shown_alerts",
        "sector_hours",
    ]
    two_row_tables = ["flight_positions", "usable_vectors", "labelled_positions"]
    other_counts = {"despiked_positions": 1, "unique_vectors": 3, "sectors": 4}
    assert row_counts == {
        **dict.fromkeys(one_row_tables, 1),
        **dict.fromkeys(two_row_tables, 2),
        **other_counts,
    }


def test_services_share_a_store_and_settings_file(trackwatch, store, polls, tmp_path):
    (tmp_path / "settings").write_text("--threshold 1\n--once\n")
    settings_arg = f"@{tmp_path / 'settings'}"
    trackwatch("ingest-service", store.path, polls, "--format", "json", settings_arg)
    trackwatch("detector-service", store.path, "--input-ended", settings_arg)
    trackwatch("board-service", store.path, "--as-of", at(0).isoformat(), settings_arg)
    assert values(
        store.board.read(), "sector_code", "implied_accel", "detected_at"
    ) == [("N90", 1.5, at(0))]
    assert values(store.board.read(), "velocity") == [115.0]
    assert store.alerts.read().count() == 1


def test_stopping_detector_does_not_signal_end_of_input(trackwatch, store, tmp_path):
    """The third synthetic response has a late reading that falls between the first two, whose cycle is still open."""
    (responses_dir := tmp_path / "responses").mkdir()
    for arrival, seconds, speed in ((1, 0, 100), (21, 20, 160), (30, 10, 155)):
        (responses_dir / f"{arrival}.json").write_text(
            poll(arrival, [slots(make_vector(seconds, speed))])["body"]
        )
        trackwatch(
            "ingest-service",
            store.path,
            responses_dir,
            "--format",
            "responses",
            "--once",
        )
        trackwatch("detector-service", store.path, "--once")
    assert store.events.read().isEmpty()
    trackwatch("detector-service", store.path, "--input-ended")
    assert values(store.events.read(), "last_contact", "detected_at") == [
        (at(10), at(30))
    ]


@pytest.mark.parametrize(
    "command", ["watch vector-detector", "batch --as-of 2026-03-11T12:20:00"]
)
def test_end_of_input_flushes_pending_vectors(trackwatch, store, tmp_path, command):
    pq.write_to_dataset(
        make_arrow_table([make_vector(0, 100), make_vector(10, 200)], VECTOR),
        tmp_path / "vectors",
    )
    trackwatch(*command.split(), store.path, tmp_path / "vectors", "--input-ended")
    assert values(store.alerts.read(), "last_contact") == [at(10)]


def test_replay_into_empty_store_exports_board(trackwatch, store, polls):
    stdout = trackwatch(
        "replay",
        store.path,
        polls,
        "--format",
        "json",
        "--as-of",
        at(50),
        "--poll-interval",
        20,
    )
    assert values(
        read_flights(store.spark, stdout.split()[-1]), "icao24", "sector"
    ) == [("a1", "New York TRACON")]


def test_alert_load_service_reads_event_and_position_directories(
    trackwatch, store, tmp_path
):
    pq.write_to_dataset(make_arrow_table([event(0)], EVENT), tmp_path / "events")
    pq.write_to_dataset(
        make_arrow_table([position(0, longitude=-73.9)], POSITION),
        tmp_path / "positions",
    )
    trackwatch(
        "alert-load-service",
        store.path,
        tmp_path / "events",
        tmp_path / "positions",
        "--once",
    )
    assert values(store.alert_load.read(), "sector_code", "events") == [("N90", 1)] * 5


def test_query_applies_only_supported_settings_and_time_options(
    trackwatch, sample, tmp_path
):
    options = [
        "--as-of",
        "2026-03-11T13:20:00+01:00",
        "--lookback",
        5,
        "--held-out-from",
        "2026-01-01",
    ]
    trackwatch(
        "query", "filter_recent", sample.path, *options, "--output", tmp_path / "out"
    )
    expected = [
        time for time in values(sample.positions, "last_contact") if time >= at(-5)
    ]
    assert (
        values(sample.spark.read.parquet(str(tmp_path / "out")), "last_contact")
        == expected
    )


@pytest.mark.parametrize(
    "arguments",
    ["query nonsense here", "cycle here --threshold -1", "scan here yesterday"],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())


def test_every_command_and_query_is_documented(trackwatch):
    assert all(command.__doc__ for command in COMMANDS)
    assert [
        line for line in trackwatch("queries").splitlines() if not line.startswith(" ")
    ] == list(QUERIES)
