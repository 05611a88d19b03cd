"""Traffic aggregations by sector and grid cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    max_by,
    try_divide,
    when,
)

from trackwatch.functions.geo import grid_cell, has_valid_coordinates
from trackwatch.functions.numbers import finite_or_null, sequence_or_null
from trackwatch.functions.times import HOUR, floor_time, gap_seconds, period_start
from trackwatch.operators.detection import implied_acceleration, pair_observations
from trackwatch.operators.keys import last_per_key
from trackwatch.operators.sequences import Runs, changes, cumulative_frame
from trackwatch.operators.spatial import SectorIndex
from trackwatch.operators.timeline import with_refresh_range
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.session import checkpoint
from trackwatch.settings import DEFAULTS, Settings


def hour_start(time_col: str = "last_contact") -> Column:
    """Truncate a timestamp column to the UTC hour, aliased as ``hour_start``."""
    return floor_time(time_col, HOUR).alias("hour_start")


def roll_up_sector_hours(df: DataFrame, *aggregations: Column) -> DataFrame:
    """Aggregate at each ``level``: sector_hour, sector and total. Null sectors form their own group."""
    level = expr(
        "CASE grouping_id() WHEN 0 THEN 'sector_hour' WHEN 1 THEN 'sector' ELSE 'total' END"
    )
    rolled_up = df.rollup("sector_code", "hour_start").agg(
        *aggregations, level.alias("level")
    )
    return rolled_up.select("level", *rolled_up.columns[:-1])


def sector_hours(positions: DataFrame, sectors: SectorIndex) -> DataFrame:
    """Count positions and distinct aircraft per sector and UTC hour."""
    return (
        sectors.inside(positions)
        .groupBy("sector_code", hour_start())
        .agg(count("*").alias("positions"), count_distinct("icao24").alias("aircraft"))
    )


def sector_visits(
    positions: DataFrame, sectors: SectorIndex, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionise tracks into sector visits. A visit ends on exit or at a gap longer than the active window."""
    visits = Runs(same=["sector_code"], max_gap=settings.active_window).summarise(
        sectors.classify(positions)
    )
    return visits.filter("sector_code IS NOT NULL").select(
        "icao24",
        col("started_at").alias("entered_at"),
        "sector_code",
        col("ended_at").alias("left_at"),
        gap_seconds("started_at", "ended_at").alias("dwell_seconds"),
        col("size").alias("positions"),
    )


def sector_crossings(positions: DataFrame, max_gap: float) -> DataFrame:
    """Find ``sector_code`` changes, including to or from null, between positions at most ``max_gap`` seconds apart."""
    crossings = changes(positions, "sector_code").filter(
        gap_seconds("prev_contact", "last_contact") <= max_gap
    )
    return crossings.selectExpr(
        *OBSERVATION_KEY,
        "prev_contact",
        "prev_sector_code AS from_code",
        "sector_code AS to_code",
    )


def sector_flows(
    positions: DataFrame, sectors: SectorIndex, max_gap: float = 1800
) -> DataFrame:
    """Aggregate sector-to-sector transitions within ``max_gap`` seconds, ignoring positions outside all sectors."""
    route_cols = ["from_code", "to_code"]
    crossings = sector_crossings(sectors.inside(positions), max_gap)
    transitions = checkpoint(
        crossings.select(
            *route_cols,
            "icao24",
            gap_seconds("prev_contact", "last_contact").alias("gap"),
        )
    )
    flows = transitions.groupBy(*route_cols).agg(
        count("*").alias("moves"), count_distinct("icao24").alias("aircraft")
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_code"))
    return flows.join(_median_gaps(transitions, route_cols), route_cols).withColumn(
        "share", share
    )


def _median_gaps(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Compute the exact median ``gap`` per key as ``median_seconds``.

    A histogram with one-second buckets locates the median, which avoids sorting all of a key's rows in one
    partition. Only the buckets containing the middle ranks are sorted, each with at most a million distinct gaps.
    """
    gap_counts = df.groupBy(*key_cols, floor("gap").alias("second"), "gap").agg(
        count("*").alias("rows")
    )
    key_window = Window.partitionBy(*key_cols)
    median_buckets = (
        gap_counts.groupBy(*key_cols, "second")
        .agg(F.sum("rows").alias("rows"))
        .withColumn(
            "below",
            F.sum("rows").over(cumulative_frame(key_window.orderBy("second")))
            - col("rows"),
        )
        .withColumn("total", F.sum("rows").over(key_window))
        .withColumn(
            "rank",
            expr("explode(array((total + 1) div 2 - below, total div 2 + 1 - below))"),
        )
        .filter("rank >= 1 AND rank <= rows")
        .groupBy(*key_cols, "second")
        .agg(collect_list("rank").alias("ranks"))
    )
    cumulative_count = F.sum("rows").over(
        cumulative_frame(Window.partitionBy(*key_cols, "second").orderBy("gap"))
    )
    return (
        gap_counts.join(median_buckets, [*key_cols, "second"])
        .withColumn("reached", cumulative_count)
        .filter("exists(ranks, rank -> rank > reached - rows AND rank <= reached)")
        .groupBy(*key_cols)
        .agg(avg("gap").alias("median_seconds"))
    )


def sector_occupancy(
    positions: DataFrame, sectors: SectorIndex, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the peak and mean number of aircraft on the board per sector and UTC hour."""
    interval = settings.cycle_interval
    latest_positions = (
        with_refresh_range(positions, "last_contact", settings.active_window, interval)
        .groupBy("icao24", "first")
        .agg(
            *(
                max_by(name, "last_contact").alias(name)
                for name in ("last", "longitude", "latitude")
            )
        )
    )
    refreshes = explode(sequence_or_null(col("first"), col("last"))).alias("refresh")
    candidates = sectors.classify(latest_positions).select(
        "icao24", "first", "sector_code", refreshes
    )
    counts = (
        last_per_key(candidates, ["icao24", "refresh"], ["first"])
        .filter("sector_code IS NOT NULL")
        .groupBy("sector_code", "refresh")
        .agg(count("*").alias("aircraft"))
        .withColumn("time", period_start(col("refresh"), interval))
    )
    return counts.groupBy("sector_code", hour_start("time")).agg(
        F.max("aircraft").alias("peak_aircraft"),
        expr("max_by(time, struct(aircraft, -refresh))").alias("peak_at"),
        (F.sum("aircraft") / (HOUR / interval)).alias("mean_aircraft"),
    )


def sector_anomaly_rates(
    positions: DataFrame, sectors: SectorIndex, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the anomaly rate among comparable pairs by sector and hour, by sector, and in total."""
    is_anomalous = implied_acceleration() > settings.threshold
    pair_counts = (
        sectors.classify(pair_observations(positions, settings.max_gap))
        .groupBy(
            "sector_code",
            hour_start(),
            when(is_anomalous, col("icao24")).alias("flagged"),
        )
        .agg(count("*").alias("pairs"))
    )
    totals = roll_up_sector_hours(
        pair_counts,
        F.sum("pairs").alias("pairs"),
        expr("sum(if(flagged IS NULL, 0, pairs))").alias("anomalies"),
        count_distinct("flagged").alias("flagged_aircraft"),
    )
    return totals.withColumn("rate", col("anomalies") / col("pairs"))


def sector_overlaps(positions: DataFrame, sectors: SectorIndex) -> DataFrame:
    """Measure how much of each sector's traffic is assigned to each overlapping sector of higher priority."""
    return (
        sectors.memberships(positions)
        .withColumnRenamed("sector_code", "loser_code")
        .groupBy("winner_code", "loser_code")
        .agg(
            count("*").alias("positions"),
            expr("count(DISTINCT if(winner_code != loser_code, icao24, NULL))").alias(
                "aircraft"
            ),
        )
        .withColumn(
            "lost_share",
            col("positions")
            / F.sum("positions").over(Window.partitionBy("loser_code")),
        )
        .filter("winner_code != loser_code")
    )


def traffic_density_grid(
    positions: DataFrame,
    events: DataFrame,
    cell_sizes: Sequence[float] = (1.0, 0.25, 0.0625),
) -> DataFrame:
    """Aggregate traffic, events and mean speed into heat-map cells at several zoom levels.

    Positions are pre-aggregated per aircraft and smallest cell before being expanded to one row per level.
    """
    event_flags = events.select(*OBSERVATION_KEY, lit(True).alias("flagged"))
    speed = finite_or_null("velocity")
    cell_indices = [
        grid_cell(coordinate, size).alias(f"{axis}{level}")
        for level, size in enumerate(cell_sizes)
        for axis, coordinate in (("x", "longitude"), ("y", "latitude"))
    ]
    stack_args = ", ".join(
        f"{size}d, x{level}, y{level}" for level, size in enumerate(cell_sizes)
    )
    return (
        positions.filter(has_valid_coordinates())
        .join(event_flags, OBSERVATION_KEY, "left")
        .groupBy("icao24", *cell_indices)
        .agg(
            count("*").alias("positions"),
            count("flagged").alias("events"),
            count(speed).alias("speeds"),
            F.sum(speed).alias("total"),
        )
        .selectExpr(
            "*",
            f"stack({len(cell_sizes)}, {stack_args}) AS (cell_size, cell_x, cell_y)",
        )
        .groupBy("cell_size", "cell_x", "cell_y")
        .agg(
            F.sum("positions").alias("positions"),
            count_distinct("icao24").alias("aircraft"),
            F.sum("events").alias("events"),
            try_divide(F.sum("total"), F.sum("speeds")).alias("mean_velocity"),
        )
    )
