"""Detect abrupt changes in ground speed between consecutive observations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
)

from trackwatch.functions.numbers import is_finite, round_even
from trackwatch.functions.text import alert_line, anomaly_summary
from trackwatch.functions.times import (
    before,
    gap_seconds,
    timestamp_literal,
    next_period_number,
    period_number,
    period_start,
    add_seconds,
)
from trackwatch.operators.keys import first_per_key
from trackwatch.operators.sequences import (
    OWN,
    SLICE,
    overlapping_slices,
    steps,
    track_window,
    whole,
)
from trackwatch.schemas import ALERT, EVIDENCE, OBSERVATION_KEY
from trackwatch.settings import DEFAULTS, Settings


def filter_recent(
    df: DataFrame, time_column: str, as_of: datetime, seconds: float
) -> DataFrame:
    """Keep rows at most ``seconds`` older than ``as_of``. Feed clocks can run ahead, so there is no upper bound."""
    return df.filter(col(time_column) >= timestamp_literal(before(as_of, seconds)))


def implied_acceleration() -> Column:
    """Return a pair's absolute change in speed per second, unrounded."""
    return expr("try_divide(abs(new_velocity - prev_velocity), time_gap_seconds)")


def pair_observations(
    positions: DataFrame, max_gap: float = DEFAULTS.max_gap, *lag_columns: str
) -> DataFrame:
    """Pair each position with the aircraft's previous one, if they are at most ``max_gap`` seconds apart.

    Positions without a finite speed are filtered out first, so pairs can span them. Each pair keeps the newer
    position's columns, plus ``prev_<column>`` from the older one for each of ``lag_columns``.
    """
    pairs = steps(
        positions.filter(is_finite("velocity")), ["velocity", *lag_columns], max_gap
    )
    acceleration = expr("try_divide(new_velocity - prev_velocity, time_gap_seconds)")
    return pairs.withColumnRenamed("velocity", "new_velocity").withColumn(
        "acceleration", acceleration
    )


def comparable_pairs(
    pairs: DataFrame, max_gap: float = DEFAULTS.max_gap, min_gap: float = 0
) -> DataFrame:
    """Keep pairs whose time gap is positive and between ``min_gap`` and ``max_gap`` seconds, inclusive."""
    gap = col("time_gap_seconds")
    return pairs.filter((gap > 0) & gap.between(min_gap, max_gap))


def acceleration_outliers(
    pairs: DataFrame, threshold: float = DEFAULTS.threshold
) -> DataFrame:
    """Keep pairs whose implied acceleration is strictly above the threshold."""
    return pairs.filter(implied_acceleration() > threshold)


def anomalous_pairs(
    positions: DataFrame, settings: Settings = DEFAULTS, *lag_columns: str
) -> DataFrame:
    """Return the pairs of consecutive positions that exceed the acceleration threshold."""
    return acceleration_outliers(
        pair_observations(positions, settings.max_gap, *lag_columns), settings.threshold
    )


def build_evidence(
    pairs: DataFrame,
    threshold: float = DEFAULTS.threshold,
    *extra_columns: Column | str,
) -> DataFrame:
    """Build the evidence record for each pair with a positive time gap.

    The threshold is recorded, not applied. Speed change and acceleration are rounded to two decimals.
    """
    typed_pairs = pairs.withColumn(
        "time_gap_seconds", col("time_gap_seconds").cast("double")
    )
    metrics = {
        "delta_v": round_even(expr("abs(new_velocity - prev_velocity)"), 2),
        "implied_accel": round_even(implied_acceleration(), 2),
        "threshold": lit(float(threshold)),
    }
    return (
        typed_pairs.filter("time_gap_seconds > 0")
        .withColumns(metrics)
        .select(*EVIDENCE.names, *extra_columns)
    )


def detect_anomalies(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return an evidence record for every abrupt speed change in ``positions``, using a single shuffle."""
    return build_evidence(anomalous_pairs(positions, settings), settings.threshold)


def detect_on_arrival(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Detect anomalies with a deterministic ``detected_at``: the time when both positions had arrived.

    Falls back to the newer observation's timestamp when no ``poll_time`` is available.
    """
    if "poll_time" not in positions.columns:
        return detect_anomalies(positions, settings).withColumn(
            "detected_at", col("last_contact")
        )
    detected_at = coalesce(
        greatest("poll_time", "prev_poll_time"), "last_contact"
    ).alias("detected_at")
    return build_evidence(
        anomalous_pairs(positions, settings, "poll_time"),
        settings.threshold,
        detected_at,
    )


def replay_cycles(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the events a detector would emit if it ran every cycle, with positions arriving at ``poll_time``.

    Each cycle processes the positions that have arrived and are still within the lookback window. A late-arriving
    position can therefore split a pair that an earlier cycle flagged; the first detection is kept.

    A position's pair can change only until its immediate predecessor arrives, and it can be the older
    half of a new pair only until its immediate successor arrives. It is therefore replayed only until then, and
    only in cycles with new arrivals: usually two, rather than every cycle in which it is visible.
    """
    cycle_interval = settings.cycle_interval
    window = track_window()
    readings = positions.filter(is_finite("velocity")).select(
        *OBSERVATION_KEY,
        "callsign",
        col("velocity").alias("new_velocity"),
        next_period_number("poll_time", cycle_interval).alias("arrives"),
        period_number(
            add_seconds("last_contact", settings.lookback), cycle_interval
        ).alias("expires"),
    )
    pair_final_cycle = greatest("arrives", lag("arrives").over(window))
    replay_columns = {
        "settles": pair_final_cycle,
        "needed_until": least(
            "expires", greatest(pair_final_cycle, lead("arrives").over(window))
        ),
        "arrivals": collect_set("arrives").over(whole(window)),
    }
    readings_by_cycle = (
        overlapping_slices(readings.filter("arrives <= expires"), back=settings.max_gap)
        .withColumns(replay_columns)
        .withColumn(
            "cycle",
            expr("explode(filter(arrivals, c -> c >= arrives AND c <= needed_until))"),
        )
    )
    cycle_window = Window.partitionBy("icao24", SLICE, "cycle").orderBy("last_contact")
    lag_columns = {
        "prev_contact": lag("last_contact").over(cycle_window),
        "prev_velocity": lag("new_velocity").over(cycle_window),
    }
    pairs = (
        readings_by_cycle.withColumns(lag_columns)
        .withColumn("time_gap_seconds", gap_seconds("prev_contact", "last_contact"))
        .filter(f"{OWN} AND cycle <= settles")
        .drop(*replay_columns, "arrives", "expires")
    )
    flagged = acceleration_outliers(
        comparable_pairs(pairs, settings.max_gap), settings.threshold
    )
    first_detections = first_per_key(flagged, OBSERVATION_KEY, ["cycle"])
    return build_evidence(
        first_detections,
        settings.threshold,
        period_start(col("cycle"), cycle_interval).alias("detected_at"),
    )


def explain_anomalies(events: DataFrame) -> DataFrame:
    """Add a human-readable ``summary`` built from the stored metrics, without recomputing them."""
    return events.withColumn("summary", anomaly_summary())


def alert_lines(events: DataFrame) -> DataFrame:
    """Format each event as a one-line alert."""
    return (
        explain_anomalies(events).withColumn("line", alert_line()).select(*ALERT.names)
    )
