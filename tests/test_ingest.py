"""Test poll response parsing, state vector validation and idempotent ingestion.

The malformed responses and vectors in these tests are synthetic.
"""

from __future__ import annotations

import gzip
import json

import pytest

from tests.support import (
    INF,
    NAN,
    at,
    crash_before,
    make_dataframe,
    poll,
    position,
    collect_records,
    slots,
    values,
    make_vector,
)
from trackwatch import BoundingBox
from trackwatch.functions.times import EPOCH
from trackwatch.jobs import ingest as jobs
from trackwatch.operators import ingest
from trackwatch.schemas import POLL, VECTOR, VECTOR_FIELDS
from trackwatch.sources import snapshots
from trackwatch.sources.landing import RESPONSES_FORMAT, Landing
from trackwatch.sources.store import Store

VALIDATION_CASES = [
    ({}, None),
    ({"velocity": 0.0, "last_contact": EPOCH}, None),
    ({"velocity": None, "heading": None, "callsign": None, "on_ground": None}, None),
    ({"longitude": -78.0, "latitude": 43.0}, None),
    ({"icao24": "x" * 10, "callsign": f"  {'Y' * 20}\t"}, None),
    ({"icao24": None}, "no_key"),
    ({"icao24": "", "longitude": None}, "no_key"),
    ({"last_contact": None}, "no_key"),
    ({"longitude": None}, "no_position"),
    ({"latitude": None, "on_ground": True}, "no_position"),
    ({"latitude": 43.0001}, "outside_box"),
    ({"longitude": NAN, "on_ground": True}, "outside_box"),
    ({"on_ground": True, "velocity": NAN}, "on_ground"),
    ({"icao24": "x" * 11}, "bad_value"),
    ({"callsign": "Y" * 21}, "bad_value"),
    ({"velocity": NAN}, "bad_value"),
    ({"heading": -INF}, "bad_value"),
]


@pytest.fixture(params=["spark", "strained"])
def any_store(request, tmp_path) -> Store:
    """Return a store, parametrized over both Spark sessions."""
    return Store(request.getfixturevalue(request.param), str(tmp_path))


def make_raw_state(seconds=0, **overrides):
    return slots({**make_vector(seconds), **overrides})


def test_rejection_reason_reports_first_failed_check(spark):
    vectors = make_dataframe(
        spark,
        [make_vector(0, **overrides) for overrides, _ in VALIDATION_CASES],
        VECTOR,
    )
    validated = collect_records(
        vectors.withColumn("reason", ingest.rejection_reason()), "vector_id"
    )
    assert [row["reason"] for row in validated] == [
        reason for _, reason in VALIDATION_CASES
    ]
    valid_ids = [row["vector_id"] for row in validated if row["reason"] is None]
    assert values(ingest.usable_vectors(vectors), "vector_id") == valid_ids


def test_normalize_positions_trims_callsign_and_preserves_other_values(spark):
    records = [
        make_vector(0, 231.5, icao24=" A1", callsign="TST1    "),
        make_vector(10, None, callsign=" " * 8),
    ]
    first, second = collect_records(
        ingest.normalize_positions(make_dataframe(spark, records, VECTOR)),
        "last_contact",
    )
    assert list(first.values()) == [" A1", "TST1", 231.5, 90.0, at(0), -74.5, 40.5]
    assert (second["callsign"], second["velocity"]) == (None, None)


def test_parse_polls_requires_http_success_and_valid_json_object(spark):
    valid = [
        "{}",
        ' {"states": null}\n',
        '{"states": 5}',
        '{"states": [], "extra": {"a": [1]}}',
    ]
    invalid = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"{}"',
        "{",
        "{} x",
        "{}]",
        "{},{}",
        "{},{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    polls = [poll(0, [], body=body) for body in valid + invalid] + [
        poll(0, [], http_status=code) for code in (429, None)
    ]
    parsed = collect_records(
        snapshots.parse_polls(make_dataframe(spark, polls, POLL)).select(
            "poll_id", "good"
        ),
        "poll_id",
    )
    assert [row["good"] for row in parsed] == [True] * len(valid) + [False] * (
        len(invalid) + 2
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    invalid_fields = dict(
        icao24=12,
        velocity="12",
        on_ground=0,
        last_contact=-1,
        sensors=["1"],
        position_source=1.5,
    )
    states = [
        make_raw_state(**invalid_fields),
        make_raw_state()[:2],
        None,
        7,
        json.dumps(make_raw_state()),
        [*make_raw_state(0.000001), "more"],
    ]
    first, *others = collect_records(
        snapshots.read_snapshots(make_dataframe(spark, [poll(0, states)] * 2, POLL)),
        "pos",
    )
    assert [first[name] for name in invalid_fields] == [None] * len(invalid_fields)
    assert (first["callsign"], first["longitude"], first["slot_count"]) == (
        "TST1",
        -74.5,
        len(VECTOR_FIELDS),
    )
    assert [(row["slot_count"], row["icao24"]) for row in others] == [
        (2, "a1"),
        *[(None, None)] * 3,
        (18, "a1"),
    ]
    assert others[-1]["last_contact"] == at(0.000001)


def test_json_exceeding_fast_parser_limits_does_not_affect_other_fields(spark):
    valid_state = json.dumps(make_raw_state(0.000001))
    double_encoded = json.dumps(json.dumps(make_raw_state()))
    edge_cases = ['{"a":1,"a":2}', "9" * 5000, "[" * 50_000 + "]" * 50_000]
    bodies = [
        f'{{"states": [{valid_state}, {value}, {valid_state[:-1]}, {value}], {double_encoded}], "more": {value}}}'
        for value in edge_cases
    ]
    malformed = [
        bodies[0][:-1],
        bodies[1] + "}",
        bodies[2].replace("[]", "[,]"),
        bodies[2].replace("[]", "[}"),
    ]
    polls = make_dataframe(
        spark, [poll(0, [], body=body) for body in bodies + malformed], POLL
    )
    expected = [(0, at(0.000001)), (1, None), (2, at(0.000001)), (3, None)]
    assert values(snapshots.read_snapshots(polls), "pos", "last_contact") == sorted(
        expected * len(edge_cases)
    )
    assert values(snapshots.parse_polls(polls), "good") == [False] * len(malformed) + [
        True
    ] * len(edge_cases)


def test_raw_response_files_are_ordered_by_payload_time(store, tmp_path):
    documents = {
        "a.json": {
            "states": [
                make_raw_state(velocity=1.0),
                make_raw_state(5, velocity=2.0),
                "junk",
            ]
        },
        "b.json": {"states": [make_raw_state(velocity=3.0)], "time": at(9).timestamp()},
        "c +%.json": {
            "time": at(8).timestamp(),
            "states": [make_raw_state(velocity=4.0)],
        },
        "d.json": [make_raw_state()],
    }
    (landing_dir := tmp_path / "responses").mkdir()
    for name, document in documents.items():
        (landing_dir / name).write_text(json.dumps(document, indent=2))
    files = Landing(store.spark, str(landing_dir), RESPONSES_FORMAT).read()
    assert [jobs.ingest_landed(store, files) for _ in range(2)] == [
        (5, 4, 2),
        (5, 4, 0),
    ]
    stored = values(store.positions.read(), "velocity", "poll_time", "source_file")
    assert stored == [(2.0, None, "a.json"), (4.0, at(8), "c +%.json")]
    assert values(store.unreadable_files.read(), "source_file") == ["d.json"]


def test_small_response_files_are_packed_into_few_partitions(
    store, tmp_path, monkeypatch
):
    cores = store.spark.sparkContext.defaultParallelism
    conf = store.spark.conf
    open_cost = conf.get("spark.sql.files.openCostInBytes")
    original_checkpointed = jobs.checkpointed
    partition_counts = []
    (landing_dir := tmp_path / "responses").mkdir()
    for second in range(100 * cores):
        (landing_dir / f"{second}.json").write_text(
            json.dumps({"states": [make_raw_state(second)]})
        )

    def checkpointed_spy(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_checkpointed(df)

    monkeypatch.setattr(jobs, "checkpointed", checkpointed_spy)
    assert (
        jobs.ingest_landed(
            store, Landing(store.spark, str(landing_dir), RESPONSES_FORMAT).read()
        )
        == (100 * cores,) * 3
    )
    assert cores / 2 < partition_counts[0] <= 2 * cores
    assert conf.get("spark.sql.files.openCostInBytes") == open_cost


def test_gzip_file_in_directory_does_not_affect_uncompressed_responses(spark, tmp_path):
    def read_bodies():
        files = Landing(spark, str(tmp_path), RESPONSES_FORMAT).read()
        return values(
            files.selectExpr("source_file", "binary(body) AS body"),
            "source_file",
            "body",
        )

    uncompressed = [
        ("a.json", b'\xef\xbb\xbf{\r\n"time": 1}\n'),
        ("b.json", b'{"\xff\xc3\xa9": 2}'),
    ]
    for name, body in [*uncompressed, ("empty.json", b"")]:
        (tmp_path / name).write_bytes(body)
    assert read_bodies() == uncompressed
    (tmp_path / "c.json.gz").write_bytes(gzip.compress(b"{}"))
    assert read_bodies() == [*uncompressed, ("c.json.gz", b"{}")]


def test_ingest_keeps_first_valid_vector_and_is_idempotent(any_store):
    first = poll(
        0,
        [
            make_raw_state(velocity=1.0, on_ground=True),
            make_raw_state(velocity=2.0),
            make_raw_state(velocity=3.0),
            "junk",
        ],
    )
    second = poll(
        10,
        [
            make_raw_state(velocity=4.0),
            make_raw_state(10, velocity=5.0),
            make_raw_state(9, velocity="6"),
        ],
    )
    polls = make_dataframe(
        any_store.spark,
        [second, first, first, poll(20, []), poll(30, None, http_status=503)],
        POLL,
    )
    assert jobs.ingest_polls(any_store, polls) == (7, 4, 2)
    assert jobs.ingest_polls(any_store, polls) == (7, 4, 0)
    assert values(any_store.positions.read(), "last_contact", "velocity") == [
        (at(0), 2.0),
        (at(10), 5.0),
    ]
    assert values(any_store.poll_stats.read(), "fetched", "kept", "inserted") == [
        (0, 0, 0),
        (3, 2, 1),
        (4, 2, 1),
    ]


@pytest.mark.parametrize("table", ["positions", "poll_stats"])
def test_ingest_can_be_retried_after_crash(any_store, table):
    polls = make_dataframe(
        any_store.spark, [poll(0, [make_raw_state(), make_raw_state(-5)])], POLL
    )
    with crash_before(getattr(any_store, table)):
        jobs.ingest_polls(any_store, polls)
    jobs.ingest_polls(any_store, polls)
    assert values(any_store.positions.read(), "last_contact") == [at(-5), at(0)]
    assert values(any_store.poll_stats.read(), "inserted") == [2]


def test_ingest_filters_by_custom_bounding_box(store):
    polls = make_dataframe(
        store.spark,
        [
            poll(
                0,
                [
                    make_raw_state(),
                    make_raw_state(icao24="b2", longitude=8.5, latitude=47.5),
                ],
            )
        ],
        POLL,
    )
    jobs.ingest_polls(store, polls, BoundingBox(5, 45, 11, 48))
    assert values(store.positions.read(), "icao24") == ["b2"]


def test_backfill_does_not_overwrite_existing_positions(any_store):
    any_store.positions.append(
        make_dataframe(any_store.spark, [position(0, 1.0), position(-7200, 2.0)])
    )
    backfill_df = make_dataframe(
        any_store.spark,
        [
            make_vector(0, 9.0),
            make_vector(-90_000, 3.0, arrives=5),
            make_vector(-7200, 9.0),
        ],
        VECTOR,
    )
    assert values(jobs.append_vectors(any_store, backfill_df), "velocity") == [3.0]
    assert jobs.append_vectors(any_store, backfill_df).isEmpty()
    assert jobs.append_vectors(any_store, backfill_df.limit(0)).isEmpty()
    assert values(any_store.positions.read(), "velocity") == [1.0, 2.0, 3.0]


def test_rejected_vectors_are_quarantined_unmodified(store):
    records = [
        make_vector(0, callsign="OK  "),
        make_vector(1, callsign="TAXI  ", on_ground=True),
    ]
    vectors = make_dataframe(store.spark, records * 2, VECTOR)
    valid_df, rejected_df = jobs.quarantine_vectors(store, vectors)
    assert values(valid_df, "callsign") == ["OK"]
    assert values(rejected_df, "callsign", "reason") == [("TAXI  ", "on_ground")]
    assert all(df.isEmpty() for df in jobs.quarantine_vectors(store, vectors))


def test_upsert_aircraft_state_applies_only_newer_records(store):
    existing_df = make_dataframe(
        store.spark,
        [position(0, 1.0, icao24=name) for name in ("newer", "older", "same")],
    )
    time_offsets = {"newer": 5, "older": -5, "same": 0, "unknown": -100}
    vectors = make_dataframe(
        store.spark,
        [
            make_vector(seconds, None, icao24=name)
            for name, seconds in time_offsets.items()
        ],
        VECTOR,
    )
    store.positions.append(existing_df)
    table = store.aircraft_state
    actions = values(jobs.upsert_aircraft_state(store, vectors), "icao24", "action")
    assert actions == list(
        zip(time_offsets, ["updated", "unchanged", "unchanged", "inserted"])
    )
    parts_after_upsert = table.parts()
    assert set(values(jobs.upsert_aircraft_state(store, vectors), "action")) == {
        "unchanged"
    }
    assert table.parts() == parts_after_upsert
    assert values(table.read(), "icao24", "velocity") == list(
        zip(time_offsets, [None, 1.0, 1.0, None])
    )
