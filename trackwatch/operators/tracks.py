"""Per-aircraft track operators: flight legs, callsign history, resampling and data quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    lead,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from trackwatch.functions.geo import (
    grid_cell,
    has_valid_coordinates,
    heading_difference,
    great_circle_metres_from,
)
from trackwatch.functions.numbers import finite_or_null, is_finite, sequence_or_null
from trackwatch.functions.times import (
    gap_seconds,
    next_period_number,
    period_number,
    period_start,
)
from trackwatch.operators.sequences import (
    OWN,
    SLICE,
    Measure,
    Runs,
    overlapping_slices,
    steps,
    track_window,
    with_previous,
)
from trackwatch.schemas import OBSERVATION_KEY, COORDINATE_COLUMNS
from trackwatch.settings import DEFAULTS, Settings


def flight_legs(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sessionise tracks into legs with distance and maximum speed, splitting at gaps over the active window."""
    lagged_positions = with_previous(
        positions.filter(has_valid_coordinates()),
        COORDINATE_COLUMNS,
        settings.active_window,
    )
    legs = Runs(max_gap=settings.active_window).summarise(
        lagged_positions,
        named=Measure(
            F.max, when(isnotnull("callsign"), struct("last_contact", "callsign"))
        ),
        distance_m=Measure(
            F.sum, coalesce(great_circle_metres_from("prev_"), lit(0.0))
        ),
        max_velocity=Measure(F.max, finite_or_null("velocity")),
    )
    return legs.selectExpr(
        "icao24",
        "started_at",
        "ended_at",
        "size AS positions",
        "named.callsign",
        "distance_m",
        "max_velocity",
    )


def track_lines(
    positions: DataFrame, settings: Settings = DEFAULTS, max_points: int = 1000
) -> DataFrame:
    """Split each leg into polylines of two to ``max_points`` ``coordinates``. Consecutive lines share an endpoint."""
    valid_positions = positions.filter(has_valid_coordinates()).select(
        *OBSERVATION_KEY, *COORDINATE_COLUMNS
    )
    stride = max_points - 1
    line_index = expr(
        f"explode(sequence(greatest(run_index - 1, 0) div {stride}, run_index div {stride}))"
    )
    return (
        Runs(max_gap=settings.active_window)
        .label(valid_positions)
        .withColumn("line", line_index)
        .groupBy("icao24", "run_started_at", "line")
        .agg(
            sort_array(collect_list(struct("last_contact", *COORDINATE_COLUMNS))).alias(
                "points"
            )
        )
        .filter("size(points) >= 2")
        .selectExpr(
            "icao24",
            "element_at(points, 1).last_contact AS started_at",
            "element_at(points, -1).last_contact AS ended_at",
            "transform(points, p -> array(p.longitude, p.latitude)) AS coordinates",
        )
    )


def callsign_history(positions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 callsign history per aircraft. Time gaps and blank callsigns do not end a period."""
    periods = Runs(same=["callsign"]).summarise(positions.filter(col("callsign") != ""))
    return periods.selectExpr(
        "icao24",
        "started_at AS valid_from",
        "next_started_at AS valid_to",
        "callsign",
        "size AS positions",
    )


def resample_tracks(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Resample tracks at multiples of the poll interval, interpolating linearly across gaps up to ``max_gap``."""
    value_cols = [*COORDINATE_COLUMNS, "velocity"]
    interval = settings.poll_interval
    valid_positions = positions.filter(has_valid_coordinates()).withColumn(
        "velocity", finite_or_null("velocity")
    )
    first_tick = coalesce(
        period_number("prev_contact", interval) + 1,
        next_period_number("last_contact", interval),
    )
    ticks = (
        with_previous(valid_positions, value_cols, settings.max_gap)
        .withColumn(
            "tick",
            explode(
                sequence_or_null(first_tick, period_number("last_contact", interval))
            ),
        )
        .withColumn("tick", period_start(col("tick"), interval))
        .withColumn("interpolated", col("tick") != col("last_contact"))
        .withColumn(
            "share", try_divide(gap_seconds("prev_contact", "tick"), "time_gap_seconds")
        )
    )
    interpolation_exprs = (
        f"if(interpolated, prev_{c} + ({c} - prev_{c}) * share, {c}) AS {c}"
        for c in value_cols
    )
    return ticks.selectExpr("icao24", "tick", *interpolation_exprs, "interpolated")


def position_jumps(
    positions: DataFrame, settings: Settings = DEFAULTS, tolerance_m: float = 1000
) -> DataFrame:
    """Find consecutive positions over ``tolerance_m`` further apart than the higher of their speeds allows."""
    valid_positions = positions.filter(has_valid_coordinates() & is_finite("velocity"))
    return (
        steps(valid_positions, [*COORDINATE_COLUMNS, "velocity"], settings.max_gap)
        .select(
            *OBSERVATION_KEY,
            "prev_contact",
            great_circle_metres_from("prev_").alias("distance_m"),
            expr("greatest(velocity, prev_velocity) * time_gap_seconds").alias(
                "reachable_m"
            ),
        )
        .filter(col("distance_m") - col("reachable_m") > tolerance_m)
    )


def sharp_turns(
    positions: DataFrame, settings: Settings = DEFAULTS, max_rate: float = 3.0
) -> DataFrame:
    """Find turns faster than ``max_rate`` degrees per second, and flag those that are also speed anomalies."""
    with_heading = positions.filter(col("heading").between(0, 360)).withColumn(
        "velocity", finite_or_null("velocity")
    )
    turn_angle = heading_difference(col("prev_heading"), col("heading"))
    acceleration = expr("try_divide(abs(velocity - prev_velocity), time_gap_seconds)")
    return (
        steps(with_heading, ["heading", "velocity"], settings.max_gap)
        .withColumn("turn_degrees", floor(turn_angle * 1e6 + 0.5) / 1e6)
        .withColumn("turn_rate", try_divide("turn_degrees", "time_gap_seconds"))
        .filter(col("turn_rate") > max_rate)
        .withColumn("speed_anomaly", acceleration > settings.threshold)
        .select(
            *OBSERVATION_KEY,
            "prev_contact",
            "turn_degrees",
            "turn_rate",
            "speed_anomaly",
        )
    )


def frozen_positions(
    positions: DataFrame, settings: Settings = DEFAULTS, min_speed: float = 30
) -> DataFrame:
    """Find runs of identical coordinates lasting over ``max_gap`` seconds with any speed above ``min_speed``."""
    stationary_runs = Runs(same=COORDINATE_COLUMNS, max_gap=settings.max_gap).summarise(
        positions.filter(has_valid_coordinates()),
        min_size=2,
        max_velocity=Measure(F.max, finite_or_null("velocity")),
    )
    is_frozen = (gap_seconds("started_at", "ended_at") > settings.max_gap) & (
        col("max_velocity") > min_speed
    )
    return stationary_runs.filter(is_frozen).selectExpr(
        "icao24",
        "started_at",
        "ended_at",
        "size AS positions",
        *COORDINATE_COLUMNS,
        "max_velocity",
    )


def coverage_gaps(
    positions: DataFrame,
    settings: Settings = DEFAULTS,
    cell_size: float = 0.25,
    max_outage_seconds: float = 300,
) -> DataFrame:
    """Count consecutive position pairs by starting grid cell, and summarise the gaps too long for the detector.

    Gaps over ``max_outage_seconds`` are excluded, as they more likely indicate a landing than missing coverage.
    """
    is_coverage_gap = col("time_gap_seconds") > settings.max_gap
    return (
        steps(
            positions.filter(has_valid_coordinates()),
            COORDINATE_COLUMNS,
            max_outage_seconds,
        )
        .groupBy(
            grid_cell("prev_longitude", cell_size).alias("cell_x"),
            grid_cell("prev_latitude", cell_size).alias("cell_y"),
        )
        .agg(
            count("*").alias("steps"),
            count_if(is_coverage_gap).alias("blind_steps"),
            F.sum(when(is_coverage_gap, col("time_gap_seconds")).otherwise(0.0)).alias(
                "blind_seconds"
            ),
            count_distinct(when(is_coverage_gap, col("icao24"))).alias(
                "blind_aircraft"
            ),
        )
    )


def last_positions_before_gap(positions: DataFrame, min_gap: float) -> DataFrame:
    """Return positions with no later position from the same aircraft within ``min_gap`` seconds."""
    gap_to_next = gap_seconds("last_contact", lead("last_contact").over(track_window()))
    with_gaps = (
        overlapping_slices(positions, ahead=min_gap)
        .withColumn("_wait", gap_to_next)
        .filter(OWN)
    )
    return with_gaps.filter(isnull("_wait") | (col("_wait") > min_gap)).drop(
        "_wait", SLICE, OWN
    )


def _sampling_hash(seed: int) -> Column:
    """Hash the ICAO address and seed to a deterministic value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), "icao24"), 11) / 2.0**53


def sample_tracks(
    positions: DataFrame, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Return all positions for a deterministic sample of aircraft. Sample membership is stable as data grows."""
    return positions.filter(_sampling_hash(seed) < fraction)
