"""Detector analysis over the full history: per-cycle load, threshold sweeps and reconciliation."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from trackwatch.functions.numbers import sequence_or_null
from trackwatch.functions.times import (
    next_period_number,
    period_number,
    period_start,
    add_seconds,
    utc_day,
)
from trackwatch.operators.detection import (
    anomalous_pairs,
    implied_acceleration,
    pair_observations,
)
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.settings import DEFAULTS, Settings


def detection_stats(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the total and new anomalous pairs in each detection cycle's lookback window."""
    interval = settings.cycle_interval
    cycle_ranges = (
        anomalous_pairs(positions, settings)
        .groupBy(
            next_period_number("last_contact", interval).alias("first"),
            period_number(
                add_seconds("prev_contact", settings.lookback), interval
            ).alias("last"),
        )
        .agg(count("*").alias("pairs"))
    )
    return (
        cycle_ranges.withColumn(
            "cycle", explode(sequence_or_null(col("first"), col("last")))
        )
        .groupBy(period_start(col("cycle"), interval).alias("cycle_time"))
        .agg(
            F.sum("pairs").alias("candidates"),
            expr("sum(if(cycle = first, pairs, 0))").alias("new_events"),
        )
    )


def threshold_sweep(
    positions: DataFrame,
    thresholds: Sequence[float] = (1, 1.5, 2, 2.5, 3, 4, 6),
    max_gaps: Sequence[int] = (15, 25, 50),
) -> DataFrame:
    """Count pairs, anomalies and flagged aircraft for every threshold and maximum gap in a single pass."""
    param_grid = list(enumerate(product(thresholds, max_gaps)))
    per_aircraft = (
        pair_observations(positions, max(max_gaps))
        .groupBy("icao24")
        .agg(
            *(
                expr(f"count_if(time_gap_seconds <= {gap}) AS pairs_{gap}")
                for gap in max_gaps
            ),
            *(
                expr(
                    f"count_if(time_gap_seconds <= {gap} AND abs(acceleration) > {threshold}d) AS flagged_{i}"
                )
                for i, (threshold, gap) in param_grid
            ),
        )
    )
    totals = (
        expr(f"""struct(
            {threshold}d AS threshold,
            {gap} AS max_gap_seconds,
            coalesce(sum(pairs_{gap}), 0) AS pairs,
            coalesce(sum(flagged_{i}), 0) AS anomalies,
            count_if(flagged_{i} > 0) AS aircraft)""")
        for i, (threshold, gap) in param_grid
    )
    return per_aircraft.agg(array(*totals).alias("totals")).select(inline("totals"))


def repeat_offenders(
    positions: DataFrame, settings: Settings = DEFAULTS, top_n: int = 20
) -> DataFrame:
    """Rank the ``top_n`` aircraft by anomaly count per UTC day, to help identify faulty equipment."""
    daily_counts = (
        pair_observations(positions, settings.max_gap)
        .groupBy(utc_day("last_contact").alias("day"), "icao24")
        .agg(
            count_if(implied_acceleration() > settings.threshold).alias("anomalies"),
            count("*").alias("pairs"),
        )
        .filter("anomalies > 0")
    )
    rank = row_number().over(
        Window.partitionBy("day").orderBy(desc("anomalies"), "icao24")
    )
    top_aircraft = daily_counts.withColumn("place", rank).filter(col("place") <= top_n)
    return top_aircraft.selectExpr(
        "day", "place", "icao24", "anomalies", "pairs", "anomalies / pairs AS rate"
    )


def reconcile_anomalies(
    positions: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile stored evidence with recomputed anomalies.

    ``status`` is missed (recomputed only), or confirmed or changed (present in both). Evidence that is
    no longer detected is unsupported if its position still exists, and orphaned otherwise.
    """
    evidence = struct("prev_contact", "prev_velocity", "new_velocity")
    recomputed = anomalous_pairs(positions, settings).select(
        *OBSERVATION_KEY,
        evidence.alias("fresh"),
        implied_acceleration().alias("fresh_accel"),
    )
    stored = events.select(
        *OBSERVATION_KEY,
        evidence.alias("stored"),
        col("implied_accel").alias("stored_accel"),
    )
    matched_positions = positions.join(events, OBSERVATION_KEY, "left_semi").select(
        *OBSERVATION_KEY, lit(True).alias("has_position")
    )
    status = expr("""
        CASE WHEN stored IS NULL THEN 'missed'
             WHEN fresh = stored THEN 'confirmed'
             WHEN fresh IS NOT NULL THEN 'changed'
             WHEN has_position THEN 'unsupported'
             ELSE 'orphaned' END""")
    joined = stored.join(matched_positions, OBSERVATION_KEY, "left").join(
        recomputed, OBSERVATION_KEY, "full"
    )
    return joined.select(
        *OBSERVATION_KEY, status.alias("status"), "stored_accel", "fresh_accel"
    )
