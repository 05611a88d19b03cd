"""Tests for the slice-based operators, checked against plain Python loops over whole tracks."""

from __future__ import annotations

from itertools import groupby, product
from operator import itemgetter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    at,
    make_dataframe,
    position,
    collect_records,
    create_session_with_config,
    values,
)
from trackwatch.operators import components, sequences
from trackwatch.operators.groups import map_groups
from trackwatch.operators.keys import with_rank
from trackwatch.operators.sequences import (
    SLICE_ROWS_CONF,
    SLICE,
    SLICE_SECONDS_CONF,
    Measure,
    Runs,
)
from trackwatch.schemas import LONG, record

_random = Random(2)
ROWS = [
    position(
        seconds,
        icao24=address,
        callsign=_random.choice(["A", "A", "A", "A", "B", None]),
    )
    for address, count in (("busy", 400), ("calm", 60), ("once", 1))
    for seconds in sorted(_random.sample(range(-600, 600), count))
]
TRACKS = [list(track) for _, track in groupby(ROWS, itemgetter("icao24"))]


def gap(earlier, later):
    return (later["last_contact"] - earlier["last_contact"]).total_seconds()


def consecutive_pairs():
    return [pair for track in TRACKS for pair in zip([None, *track], track)]


@pytest.fixture(
    scope="module",
    params=[
        (SLICE_SECONDS_CONF, "3"),
        (SLICE_SECONDS_CONF, "40"),
        (SLICE_SECONDS_CONF, "100000"),
        (SLICE_ROWS_CONF, "20"),
    ],
    ids="=".join,
)
def positions(request, spark):
    return make_dataframe(
        create_session_with_config(spark, dict([request.param])), ROWS
    )


@pytest.mark.parametrize("rows", [20_000, 200_000])
def test_slice_size_is_bounded_for_skewed_aircraft(spark, rows):
    range_df = create_session_with_config(spark, {SLICE_ROWS_CONF: "500"}).range(rows)
    skewed_df = range_df.selectExpr(
        "'relay' AS icao24",
        f"timestamp_micros(id * {600_000_000 // rows}) AS last_contact",
    )
    sizes = values(
        sequences.slices_with_predecessor(skewed_df, 25).groupBy(SLICE).count(), "count"
    )
    assert max(sizes) <= 501 and sum(sizes) == rows + len(sizes) - 1


def test_steps_pair_rows_across_slice_boundaries(positions):
    expected = [
        (row["id"], prev["id"])
        for prev, row in consecutive_pairs()
        if prev and gap(prev, row) <= 10
    ]
    assert values(sequences.steps(positions, ["id"], 10), "id", "prev_id") == expected


def test_changes_are_detected_regardless_of_time_gap(positions):
    changed = [
        (prev, row)
        for prev, row in consecutive_pairs()
        if prev and prev["callsign"] != row["callsign"]
    ]
    actual = values(
        sequences.changes(positions, "callsign"),
        "icao24",
        "prev_contact",
        "prev_callsign",
        "callsign",
    )
    assert actual == [
        (row["icao24"], prev["last_contact"], prev["callsign"], row["callsign"])
        for prev, row in changed
    ]


def test_runs_are_merged_across_slices(positions):
    runs = []
    for prev, row in consecutive_pairs():
        if not (prev and prev["callsign"] == row["callsign"] and gap(prev, row) <= 20):
            runs.append([])
        runs[-1].append(row)
    finder = Runs(same=["callsign"], max_gap=20)
    summaries = finder.summarise(positions, min_size=2, first=Measure(F.min, "id"))
    expected = [
        (run[0]["id"], run[-1]["last_contact"], len(run))
        for run in runs
        if len(run) >= 2
    ]
    assert values(summaries, "first", "ended_at", "size") == expected
    labels = [
        (row["id"], run[0]["last_contact"], index)
        for run in runs
        for index, row in enumerate(run)
    ]
    assert (
        values(finder.label(positions), "id", "run_started_at", "run_index") == labels
    )


@pytest.mark.parametrize("sign", [1, -1], ids=["backward", "forward"])
def test_asof_join_matches_nearest_position_in_given_direction(positions, sign):
    probes = [
        position(s, icao24=address)
        for address in ("busy", "calm", "other")
        for s in range(-650, 650, 13)
    ]

    def find_nearest_id(probe):
        candidates = [
            (sign * gap(row, probe), row["id"])
            for row in ROWS
            if row["icao24"] == probe["icao24"]
        ]
        return min(
            (candidate for candidate in candidates if 0 <= candidate[0] <= 12),
            default=(0, None),
        )[1]

    probes_df = make_dataframe(positions.sparkSession, probes)
    time = col("last_contact")
    nearby_df = sequences.positions_near(positions, probes_df, time, *(12, 0)[::sign])
    joined = sequences.asof_join(
        probes_df, nearby_df, time, 12, forward=sign < 0
    ).selectExpr("id", "match.id AS found")
    assert [row["found"] for row in collect_records(joined, "id")] == [
        find_nearest_id(probe) for probe in probes
    ]


def test_steps_balance_skewed_aircraft_across_partitions(spark):
    session = create_session_with_config(spark, {"spark.sql.adaptive.enabled": "false"})
    skewed_df = session.range(86_400).selectExpr(
        "'relay' AS icao24", f"timestamp_seconds({at(0).timestamp()} + id) AS t"
    )
    paired = sequences.steps(skewed_df.withColumnRenamed("t", "last_contact"), [], 25)
    sizes = values(paired.groupBy(spark_partition_id()).count(), "count")
    assert sum(sizes) == 86_399
    assert max(sizes) < 1.5 * sum(sizes) / int(
        session.conf.get("spark.sql.shuffle.partitions")
    )


def test_asof_join_balances_skewed_slice_across_partitions(spark):
    session = create_session_with_config(
        spark, {"spark.sql.adaptive.enabled": "false", SLICE_ROWS_CONF: "100"}
    )
    skewed_df = session.range(20_000).selectExpr(
        "'relay' AS icao24", "timestamp_millis(10 * id) AS last_contact", "id"
    )
    joined = sequences.asof_join(skewed_df, skewed_df, col("last_contact"), 1).filter(
        "id = match.id"
    )
    sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert sum(sizes) == 20_000
    assert max(sizes) < 1.5 * sum(sizes) / int(
        session.conf.get("spark.sql.shuffle.partitions")
    )


def test_map_groups_passes_whole_groups_regardless_of_arrow_batch_size(spark):
    session = create_session_with_config(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    df = session.range(400).selectExpr("floor(sqrt(id)) AS key", "id")
    sizes = map_groups(
        df,
        ["key"],
        ["id"],
        lambda _, bounds: pa.table({"size": np.diff(bounds)}),
        "size long",
    )
    assert values(sizes, "size") == list(range(1, 40, 2))


def test_ranks_are_consecutive_across_partitions(spark):
    session = create_session_with_config(spark, {"spark.sql.adaptive.enabled": "false"})
    ranked = with_rank(
        session.range(500).selectExpr("id * 7 % 500 AS value"), ["value"], "rank"
    )
    assert values(ranked, "value", "rank") == [
        (value, value + 1) for value in range(500)
    ]


def test_connected_components_span_any_number_of_blocks(spark):
    rng = Random(4)
    random_cells = {tuple(rng.randrange(-8, 8) for _ in "xyz") for _ in range(300)}
    cells = [*random_cells, *((step, -step, 20) for step in range(-60, 60))]
    nodes = dict(zip(cells, rng.sample(range(-500, 500), len(cells))))
    expected = {}
    for start in sorted(nodes, key=nodes.get):
        frontier = [start]
        while frontier:
            cell = frontier.pop()
            if cell in nodes and cell not in expected:
                expected[cell] = nodes[start]
                frontier += product(*((coord - 1, coord, coord + 1) for coord in cell))
    columns = [*components.AXES, "node"]
    rows = [dict(zip(columns, (*cell, node))) for cell, node in nodes.items()]
    actual = components.grid_components(
        make_dataframe(spark, rows, record(**dict.fromkeys(columns, LONG))), block=4
    )
    assert values(actual, *components.AXES, "component") == sorted(
        (*cell, label) for cell, label in expected.items()
    )
