"""Tests for anomaly detection thresholds, evidence, and the jobs that persist the results."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.support import (
    NAN,
    at,
    crash_before,
    event,
    make_dataframe,
    position,
    collect_records,
    values,
)
from trackwatch import Settings
from trackwatch.jobs import detection as jobs
from trackwatch.operators import detection, events
from trackwatch.schemas import EVENT, STORED_POSITION

# Each case holds (seconds, speed) readings and the expected stored acceleration, or None if there is no anomaly.
TRACK_CASES = {
    "at the threshold": ([(0, 100), (10, 120)], None),
    "just over it": ([(0, 100), (10, 120.04)], 2.0),
    "slowing": ([(0, 150), (10, 100)], 5.0),
    "gap at the limit": ([(-12, 100), (13, 160)], 2.4),
    "gap over the limit": ([(0, 100), (25.000001, 900)], None),
    "unknown speeds bridged": ([(0, 100), (10, None), (15, NAN), (20, 150)], 2.5),
    "part of a second": ([(0, 100), (0.5, 102)], 4.0),
    "across midnight": ([(-44_405, 100), (-44_395, 130)], 3.0),
}


def track(spark, *readings):
    return make_dataframe(spark, [position(*reading) for reading in readings])


def test_detects_expected_anomalies_in_edge_cases(strained):
    rows = [
        position(*reading, icao24=name)
        for name, (readings, _) in TRACK_CASES.items()
        for reading in readings
    ]
    actual = values(
        detection.detect_anomalies(make_dataframe(strained, rows)),
        "icao24",
        "implied_accel",
    )
    assert dict(actual) == {
        name: expected for name, (_, expected) in TRACK_CASES.items() if expected
    }


def test_threshold_and_max_gap_are_configurable(spark):
    anomalies_df = detection.detect_anomalies(
        track(spark, (0, 100), (40, 160)), Settings(threshold=1, max_gap=40)
    )
    assert values(anomalies_df, "implied_accel", "threshold") == [(1.5, 1.0)]


@pytest.mark.parametrize("gap_type", ["double", "decimal(10,3)"])
def test_evidence_records_the_threshold_and_skips_invalid_gaps(spark, gap_type):
    speed_changes = [
        (171.2, 236.9, 10),
        (236.9, 171.2, 10),
        (100, 110, 10),
        (1, 99, 0),
        (1, 99, -5),
        (1, 99, None),
    ]
    pairs = [
        event(0, prev_velocity=old, new_velocity=new, time_gap_seconds=gap)
        for old, new, gap in speed_changes
    ]
    pairs_df = make_dataframe(spark, pairs, EVENT).withColumn(
        "time_gap_seconds", col("time_gap_seconds").cast(gap_type)
    )
    explained_df = detection.explain_anomalies(detection.build_evidence(pairs_df))
    format_summary = (
        "Implied acceleration {} m/s² over 10s exceeds the 2.0 m/s² threshold".format
    )
    expected = [
        (10.0, 1.0, format_summary("1.0")),
        *[(65.7, 6.57, format_summary("6.6"))] * 2,
    ]
    assert values(explained_df, "delta_v", "implied_accel", "summary") == expected


def test_late_position_adds_event_without_retracting_existing_events(spark):
    arrivals = [(0, 100, 0), (20, 160, 20), (10, 155, 30)]
    positions = make_dataframe(
        spark,
        [position(s, v, poll_time=at(arrival)) for s, v, arrival in arrivals],
        STORED_POSITION,
    )
    replayed_events = values(
        detection.replay_cycles(positions),
        "last_contact",
        "implied_accel",
        "detected_at",
    )
    assert replayed_events == [(at(10), 5.5, at(30)), (at(20), 3.0, at(20))]
    assert values(
        detection.detect_on_arrival(positions), "last_contact", "detected_at"
    ) == [(at(10), at(30))]


def test_anomaly_shapes_distinguish_spikes_from_sustained_changes(spark):
    speeds = [100, 200, 100, 200, 200, 300, 400, 400, 300]
    shapes = events.anomaly_shapes(
        track(spark, *((10 * step, speed) for step, speed in enumerate(speeds)))
    )
    expected = ["spike", "zigzag", "recovery", "sustained", "sustained", "step"]
    assert [row["shape"] for row in collect_records(shapes, "last_contact")] == expected


def test_cycle_requires_both_positions_within_lookback_window(store):
    store.positions.append(track(store.spark, (0, 100), (10, 150)))
    assert jobs.run_detection_cycle(store, at(85.000001))[:2] == (0, 0)
    assert jobs.run_detection_cycle(store, at(85))[:2] == (1, 1)


def test_later_cycles_do_not_duplicate_or_overwrite_evidence(store):
    store.positions.append(
        make_dataframe(store.spark, [position(0, 100), position(10, 150, callsign="")])
    )
    jobs.run_detection_cycle(store, at(10))
    assert jobs.run_detection_cycle(store, at(20), Settings(threshold=3))[:2] == (1, 0)
    assert values(store.events.read(), "detected_at", "threshold") == [(at(10), 2.0)]
    assert values(store.alerts.read(), "line") == [
        "[ANOMALY] UNKNOWN (a1): Implied acceleration 5.0 m/s² over 10s exceeds the 2.0 m/s² threshold"
    ]


def test_next_cycle_writes_missing_alert_after_crash(store):
    store.positions.append(track(store.spark, (0, 100), (10, 150)))
    with crash_before(store.alerts):
        jobs.run_detection_cycle(store, at(10))
    jobs.run_detection_cycle(store, at(1000))
    assert values(store.alerts.read(), "detected_at") == [at(10)]


def test_backfill_alerts_and_announcements_are_idempotent(store):
    positions = track(store.spark, (0, 100), (10, 150), (20, 100))
    assert [jobs.backfill_anomalies(store, positions).count() for _ in range(2)] == [
        2,
        0,
    ]
    assert [
        jobs.write_alerts(store, store.events.read()).count() for _ in range(2)
    ] == [2, 0]
    assert [
        jobs.announce_anomalies(store, positions, store.events.read()).count()
        for _ in range(2)
    ] == [2, 0]
