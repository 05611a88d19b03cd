"""Exponential smoothing of speeds sampled at irregular intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    exp,
    expm1,
    expr,
    first,
    isnull,
    lag,
    last,
    lit,
    max_by,
    struct,
    when,
)

from trackwatch.functions.numbers import is_finite
from trackwatch.functions.times import gap_seconds, period_number, period_start
from trackwatch.operators.sequences import SLICE, cumulative_frame, whole, with_previous
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.settings import DEFAULTS, Settings

# Period length in time constants, short enough to keep weights well within floating-point range.
_PERIOD_LENGTH = 30
# Lookback in periods. Older weights underflow to zero in double precision.
_MEMORY = 25
# Grouping key for partial sums: aircraft, slice and period.
_PART_KEY = ["icao24", SLICE, "period"]


def smooth_speeds(
    positions: DataFrame, settings: Settings = DEFAULTS, time_constant: float = 10
) -> DataFrame:
    """Compute ``smoothed``, an exponential moving average of velocity that resets after gaps over ``max_gap`` seconds.

    The recurrence ``s = w * previous + (1 - w) * velocity`` with ``w = exp(-gap / time_constant)``
    unrolls into a sum in which each reading decays with age. Decaying every term to the end of its period
    turns this into a running sum. Earlier slices contribute through one partial sum per slice and period.
    """
    period_seconds = _PERIOD_LENGTH * time_constant
    readings = positions.filter(is_finite("velocity")).select(
        *OBSERVATION_KEY, "velocity"
    )
    is_restart = isnull("time_gap_seconds")
    decay = exp(
        -gap_seconds("last_contact", period_start(col("period") + 1, period_seconds))
        / time_constant
    )
    alpha = coalesce(-expm1(-col("time_gap_seconds") / time_constant), lit(1.0))
    group_window = cumulative_frame(
        Window.partitionBy(*_PART_KEY).orderBy("last_contact")
    )
    run_window = cumulative_frame(
        Window.partitionBy(*_PART_KEY, "restarts").orderBy("last_contact")
    )
    running_sums = (
        with_previous(readings, [], settings.max_gap)
        .withColumn("period", period_number("last_contact", period_seconds))
        .withColumn("restarts", count_if(is_restart).over(group_window))
        .withColumn("total", F.sum(alpha * decay * col("velocity")).over(run_window))
    )
    partial_sums = running_sums.groupBy(*_PART_KEY).agg(
        max_by("total", "last_contact"), F.max("restarts")
    )
    initial_state = _compute_initial_state(
        partial_sums.toDF(*_PART_KEY, "total", "restarts")
    )
    smoothed = when(is_restart, col("velocity")).otherwise(
        expr("total + if(restarts = 0, inherited, 0)") / decay
    )
    return running_sums.join(initial_state, _PART_KEY).select(
        *OBSERVATION_KEY, "velocity", smoothed.alias("smoothed")
    )


def _compute_initial_state(partial_sums: DataFrame) -> DataFrame:
    """Compute each group's initial state from the per-group ``restarts`` count and ``total`` since the last restart.

    Totals accumulate across the groups of a period. Its first group folds in the final states of earlier periods.
    """
    period_window = Window.partitionBy("icao24", "period").orderBy(SLICE)
    run_window = Window.partitionBy("icao24", "period", "restarts").orderBy(SLICE)
    lookback_window = (
        Window.partitionBy("icao24", "is_first")
        .orderBy("period")
        .rangeBetween(-_MEMORY, -1)
    )
    state = struct("period", "total", "restarts")
    carryover_sql = f"""
        aggregate(earlier, 0d, (older, each) ->
            if(each.restarts > 0, 0d, older) + each.total * exp((each.period - period) * {_PERIOD_LENGTH}d))"""
    return (
        partial_sums.repartition("icao24")
        .withColumn("restarts", F.sum("restarts").over(cumulative_frame(period_window)))
        .withColumn("total", F.sum("total").over(cumulative_frame(run_window)))
        .withColumns(
            {
                "before": lag(state).over(period_window),
                "end": last(state).over(whole(period_window)),
            }
        )
        .withColumn("is_first", isnull("before"))
        .withColumn(
            "earlier",
            collect_list(when(col("is_first"), col("end"))).over(lookback_window),
        )
        .withColumn(
            "opening", first(expr(carryover_sql)).over(cumulative_frame(period_window))
        )
        .select(
            *_PART_KEY,
            expr(
                "coalesce(before.total, 0) + if(before.restarts > 0, 0, opening) AS inherited"
            ),
        )
    )
