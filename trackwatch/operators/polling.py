"""Simulate longer polling intervals to compare credit savings with missed anomalies."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lag,
    lit,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from trackwatch.functions.numbers import is_finite
from trackwatch.functions.times import DAY, floor_div, gap_seconds, seconds_to_micros
from trackwatch.operators.detection import anomalous_pairs, implied_acceleration
from trackwatch.operators.feeds import CREDITS_PER_POLL
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.session import checkpoint
from trackwatch.settings import DEFAULTS, Settings

_POLL_KEY = ["icao24", "interval_seconds", "poll"]
_COUNT_COLUMNS = ["positions", "pairs", "anomalies", "caught", "missed"]


def poll_budget(
    positions: DataFrame,
    intervals: Sequence[int] = (10, 20, 30, 45, 60),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute the daily credit cost and simulated detection counts for each polling interval.

    Each poll samples the latest position per aircraft, and the maximum gap scales with the interval. An anomaly in
    the full history is ``caught`` if an anomalous pair of sampled positions spans it, and otherwise ``missed``.
    """
    readings = positions.select(*OBSERVATION_KEY, "velocity")
    exploded_intervals = explode(lit(list(intervals))).alias("interval_seconds")

    def assign_polls(df: DataFrame) -> DataFrame:
        return df.select("*", exploded_intervals).withColumn(
            "poll", _next_poll("last_contact")
        )

    latest_aggs = F.max("last_contact").alias("last_contact"), max_by(
        "velocity", "last_contact"
    ).alias("new_velocity")
    paired = _with_pair_flags(
        assign_polls(readings).groupBy(*_POLL_KEY).agg(*latest_aggs), settings
    )
    # Anomalous pairs are rare, so keep one row for each and reduce all other positions to counts.
    span = when(
        col("is_anomaly"), struct("icao24", "prev_contact", "last_contact")
    ).alias("span")
    count_aggs = map(
        expr,
        [
            "count(*) AS positions",
            "count_if(is_pair) AS pairs",
            "count_if(is_anomaly) AS anomalies",
        ],
    )
    sampled_counts = checkpoint(
        paired.groupBy("interval_seconds", span).agg(*count_aggs)
    )
    polls = explode(
        sequence(_next_poll("span.prev_contact"), _next_poll("span.last_contact"))
    ).alias("poll")
    spans = sampled_counts.select("span.icao24", "interval_seconds", polls, "span")
    baseline = assign_polls(checkpoint(anomalous_pairs(readings, settings)))
    detected = baseline.join(spans, _POLL_KEY).filter(
        "span.prev_contact <= prev_contact AND last_contact <= span.last_contact"
    )

    partial_counts = [
        positions.sparkSession.range(1).select(exploded_intervals),
        sampled_counts.drop("span"),
        baseline.selectExpr("interval_seconds", "1 AS missed"),
        detected.selectExpr("interval_seconds", "1 AS caught", "-1 AS missed"),
    ]
    totals = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    credits = expr(f"{DAY * CREDITS_PER_POLL} div interval_seconds AS credits_per_day")
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_counts
    )
    return combined.groupBy("interval_seconds").agg(credits, *totals)


def _next_poll(time_col: str) -> Column:
    """Return the index of the first poll at or after ``time_col``."""
    return -floor_div(
        -unix_micros(time_col),
        col("interval_seconds").cast("long") * seconds_to_micros(1),
    )


def _with_pair_flags(sampled: DataFrame, settings: Settings) -> DataFrame:
    """Add ``is_pair`` and ``is_anomaly``. Window partitions hold at most one row per poll, which limits skew."""
    window = Window.partitionBy(
        "icao24", "interval_seconds", is_finite("new_velocity")
    ).orderBy("poll")
    lag_cols = {
        "prev_contact": lag("last_contact").over(window),
        "prev_velocity": lag("new_velocity").over(window),
    }
    max_gap = col("interval_seconds") * (settings.max_gap / settings.poll_interval)
    return (
        sampled.withColumns(lag_cols)
        .withColumn("time_gap_seconds", gap_seconds("prev_contact", "last_contact"))
        .withColumn(
            "is_pair", is_finite("new_velocity") & (col("time_gap_seconds") <= max_gap)
        )
        .withColumn(
            "is_anomaly", col("is_pair") & (implied_acceleration() > settings.threshold)
        )
    )
