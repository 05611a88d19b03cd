"""Test physical plan properties that affect query scalability."""

from __future__ import annotations

import re

import pytest

from tests.support import data_dir, create_session_with_config
from trackwatch.plans.catalogue import QUERIES

# Maximum shuffles allowed per query. Sector queries use one of these just to build the grid.
EXPECTED_SHUFFLES = {
    "filter_bbox": 0,
    "sample_tracks": 0,
    "load_sectors": 0,
    "build_evidence": 1,
    "resample_tracks": 1,
    "position_jumps": 1,
    "sharp_turns": 1,
    "classify_sectors": 1,
    "flight_legs": 2,
    "frozen_positions": 2,
    "callsign_history": 2,
    "flight_board": 3,
    "sector_visits": 3,
    "board_timeline": 3,
}


@pytest.fixture
def plan(spark, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "10000",
    }

    def explain(name):
        QUERIES[name](
            create_session_with_config(spark, config), data_dir("sf0.001")
        ).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(plan, name):
    plan_text = plan(name)
    assert len(re.findall(r"\bExchange ", plan_text)) <= EXPECTED_SHUFFLES[name]
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan_text
    )


def test_flight_board_pushes_down_both_time_filters(plan):
    plan_text = plan("flight_board")
    assert "GreaterThanOrEqual(last_contact," in plan_text
    assert "GreaterThanOrEqual(detected_at," in plan_text


def test_normalize_positions_pushes_down_bounding_box_filter(plan):
    assert "GreaterThanOrEqual(longitude,-78.0)" in plan("normalize_positions")


def test_detection_stats_prunes_unused_columns(plan):
    assert (
        "ReadSchema: struct<icao24:string,velocity:double,last_contact:timestamp>"
        in plan("detection_stats")
    )


def test_read_snapshots_shuffles_only_duplicate_poll_bodies(plan):
    unique_branch, duplicate_branch = plan("read_snapshots").split(
        "Exchange hashpartitioning"
    )
    assert "LeftAnti" in unique_branch and "LeftSemi" in duplicate_branch
