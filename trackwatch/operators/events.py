"""Anomaly event analysis: location, episodes, shape, speed context and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    isnull,
    max_by,
    min_by,
    when,
)

from trackwatch.functions.geo import grid_cell, has_valid_coordinates
from trackwatch.functions.numbers import finite_or_null, is_finite
from trackwatch.functions.times import (
    floor_div,
    seconds_to_micros,
    period_number,
    add_seconds,
)
from trackwatch.operators.components import AXES, grid_components
from trackwatch.operators.detection import anomalous_pairs
from trackwatch.operators.keys import with_group_stats
from trackwatch.operators.sequences import (
    Measure,
    Runs,
    asof_join,
    positions_near,
    cumulative_frame,
)
from trackwatch.operators.spatial import SectorIndex
from trackwatch.schemas import OBSERVATION_KEY, COORDINATE_COLUMNS
from trackwatch.session import checkpoint
from trackwatch.settings import DEFAULTS, Settings


def locate_anomalies(
    events: DataFrame,
    positions: DataFrame,
    sectors: SectorIndex,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """As-of join each event to its aircraft's latest position, at most ``max_gap`` seconds earlier."""
    probes = events.select(
        col("id").alias("event_id"), "icao24", "implied_accel", "last_contact"
    )
    event_time = col("last_contact")
    nearby = positions_near(
        positions.select(*OBSERVATION_KEY, *COORDINATE_COLUMNS),
        events,
        event_time,
        settings.max_gap,
        0,
    )
    located = asof_join(probes, nearby, event_time, settings.max_gap).select(
        "event_id", "icao24", "implied_accel", "match.*"
    )
    return (
        sectors.classify(located)
        .withColumnRenamed("last_contact", "position_time")
        .drop("sector_name")
    )


def anomaly_episodes(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessionize events into periods during which each aircraft was continuously flagged."""
    cycles = events.groupBy("icao24", "detected_at").agg(
        F.count("*").alias("events"),
        F.max(finite_or_null("implied_accel")).alias("peak_accel"),
    )
    episodes = Runs(max_gap=settings.flag_lifetime, time="detected_at").summarise(
        cycles, events=Measure(F.sum, "events"), peak_accel=Measure(F.max, "peak_accel")
    )
    return episodes.select(
        "icao24",
        col("started_at").alias("flagged_from"),
        add_seconds("ended_at", settings.flag_lifetime).alias("flagged_until"),
        "events",
        "peak_accel",
    )


def anomaly_shapes(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Classify each anomalous pair by its adjacent ones, separating single-sample spikes from lasting changes.

    A spike is reversed by the next pair, a recovery reverses the previous one, and a zigzag is both. A
    sustained change continues in the same direction, and a step has no adjacent anomalous pair.
    """
    endpoints = anomalous_pairs(positions, settings).selectExpr(
        *OBSERVATION_KEY,
        "if(new_velocity > prev_velocity, 1, -1) AS sign",
        "explode(array(prev_contact, last_contact)) AS touches",
    )
    # At most two pairs share a position. The result is 1 if their signs match, -1 if not, and 0 for a single pair.
    agreement = (
        F.sum("sign").over(Window.partitionBy("icao24", "touches")) * col("sign") - 1
    )
    return (
        endpoints.withColumn("agreement", agreement)
        .groupBy(*OBSERVATION_KEY, "sign")
        .agg(
            min_by("agreement", "touches").alias("previous"),
            max_by("agreement", "touches").alias("next"),
        )
        .selectExpr(
            *OBSERVATION_KEY,
            "if(sign > 0, 'faster', 'slower') AS direction",
            """CASE WHEN previous < 0 AND next < 0 THEN 'zigzag'
                    WHEN next < 0 THEN 'spike'
                    WHEN previous < 0 THEN 'recovery'
                    WHEN previous > 0 OR next > 0 THEN 'sustained'
                    ELSE 'step' END AS shape""",
        )
    )


def anomaly_context(
    events: DataFrame, positions: DataFrame, seconds: float = DEFAULTS.lookback
) -> DataFrame:
    """Compute the count and mean of the aircraft's speeds in the ``seconds`` before and after each event.

    Time is split into blocks of the window length, so every window is a suffix of one block plus a
    prefix of the next. Forward and reverse cumulative sums per block then cover all its events, which
    avoids both a range join of positions to events and subtracting one sum from another.
    """
    window_micros = seconds_to_micros(seconds)
    boundaries = events.selectExpr(
        "id AS event_id", "icao24", "unix_micros(last_contact) AS at"
    ).selectExpr(
        "event_id",
        "icao24",
        f"""stack(4, 'before', true, at - {window_micros}, 'before', false, at,
                     'after', true, at + 1, 'after', false, at + 1 + {window_micros}) AS (side, opens, at)""",
    )
    nearby = positions_near(
        positions.filter(is_finite("velocity")),
        events,
        col("last_contact"),
        seconds,
        seconds,
    )
    speeds = nearby.selectExpr("icao24", "unix_micros(last_contact) AS at", "velocity")
    merged = boundaries.unionByName(speeds, allowMissingColumns=True).withColumns(
        {"block": floor_div(col("at"), window_micros), "is_speed": isnull("side")}
    )
    block_window = Window.partitionBy("icao24", "block")
    prefix_window = cumulative_frame(block_window.orderBy("at", "is_speed"))
    suffix_window = cumulative_frame(block_window.orderBy(desc("at"), desc("is_speed")))
    partial_sums = merged.withColumns(
        {
            name: when(col("opens"), agg_expr.over(suffix_window)).otherwise(
                agg_expr.over(prefix_window)
            )
            for name, agg_expr in (
                ("speeds", F.count("velocity")),
                ("total", F.sum("velocity")),
            )
        }
    )
    agg_exprs = []
    for side in ("before", "after"):
        count = f"sum(speeds) FILTER (WHERE side = '{side}')"
        mean = f"try_divide(sum(total) FILTER (WHERE side = '{side}'), {count})"
        agg_exprs += [
            expr(count).alias(f"positions_{side}"),
            expr(mean).alias(f"mean_{side}"),
        ]
    return (
        partial_sums.filter("NOT is_speed")
        .groupBy("event_id", "icao24")
        .agg(*agg_exprs)
    )


def anomaly_clusters(
    events: DataFrame,
    positions: DataFrame,
    cell_degrees: float = 0.125,
    cell_seconds: float = 60,
) -> DataFrame:
    """Cluster events by the connected components of adjacent space-time grid cells.

    A cluster with many aircraft suggests a local disturbance; one with a single aircraft, faulty equipment.
    Graph nodes are cells, so additional events in the same cell do not increase the graph size.
    """
    valid_positions = positions.filter(has_valid_coordinates()).select(
        *OBSERVATION_KEY, *COORDINATE_COLUMNS
    )
    event_cells = checkpoint(
        events.join(valid_positions, OBSERVATION_KEY).select(
            col("id").alias("event_id"),
            "icao24",
            grid_cell("longitude", cell_degrees).alias("x"),
            grid_cell("latitude", cell_degrees).alias("y"),
            period_number("last_contact", cell_seconds).alias("z"),
        )
    )
    components = grid_components(
        event_cells.groupBy(*AXES).agg(F.min("event_id").alias("node"))
    )
    members = event_cells.join(
        components.withColumnRenamed("component", "cluster_id"), list(AXES)
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_events"),
        count_distinct("icao24").alias("cluster_aircraft"),
    )
    return with_group_stats(members, cluster_sizes, ["cluster_id"]).select(
        "event_id", *cluster_sizes.columns
    )
