"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from trackwatch.operators.detection import implied_acceleration, pair_observations
from trackwatch.operators.spatial import SectorIndex
from trackwatch.operators.traffic import hour_start, roll_up_sector_hours
from trackwatch.settings import DEFAULTS, Settings

# 2**14 registers give a sketch of at most 16 KB, with a standard error of 0.8%.
_REGISTER_BITS = 14
# A large scan produces too many sketches for one task to merge, so they are pre-aggregated into this many groups.
_MERGE_TASKS = 512


def aircraft_sketches(positions: DataFrame, sectors: SectorIndex) -> DataFrame:
    """Compute the position count and a HyperLogLog ``sketch`` of the aircraft per sector and UTC hour."""
    # Hash the address first, because the sketch would ignore an empty string.
    sketch = hll_sketch_agg(xxhash64("icao24"), _REGISTER_BITS)
    grouped = sectors.classify(positions).groupBy("sector_code", hour_start())
    return grouped.agg(count("*").alias("positions"), sketch.alias("sketch"))


def aircraft_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct aircraft by sector and hour, by sector and in total, using only the sketches."""
    distinct_aircraft = hll_sketch_estimate(hll_union_agg("sketch"))
    return roll_up_sector_hours(
        sketches,
        F.sum("positions").alias("positions"),
        distinct_aircraft.alias("aircraft"),
    )


def acceleration_quantiles(
    positions: DataFrame,
    sectors: SectorIndex,
    settings: Settings = DEFAULTS,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    rank_error: float = 0.0001,
) -> DataFrame:
    """Estimate quantiles of implied acceleration per sector, for comparison with the detection threshold."""
    estimates = percentile_approx(
        implied_acceleration(), list(quantiles), math.ceil(1 / rank_error)
    )
    return (
        sectors.classify(pair_observations(positions, settings.max_gap))
        .groupBy("sector_code")
        .agg(count("*").alias("pairs"), estimates.alias("acceleration"))
        .withColumn("quantile", lit(list(quantiles)))
        .select("sector_code", "pairs", inline(arrays_zip("quantile", "acceleration")))
        .select("sector_code", "quantile", "pairs", "acceleration")
    )


def heavy_hitter_addresses(vectors: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find addresses that send at least ``min_share`` of all vectors; those below half that share are never returned.

    Builds a frequent-items sketch in a single pass. With m counters, the error is at most 3.5 / m of the
    total, which is kept below a quarter of ``min_share``. The cutoff is halfway between the two bounds.
    """
    num_counters = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = (
        vectors.filter(col("icao24") != "")
        .groupBy(spark_partition_id() % _MERGE_TASKS)
        .agg(
            expr(f"approx_top_k_accumulate(icao24, {num_counters}) AS sketch"),
            count("*").alias("rows"),
        )
        # Group by a constant, because an ungrouped approx_top_k_combine fails on empty partitions.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("rows").alias("total"),
        )
    )
    estimates = sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (icao24, vectors)", "total"
    )
    return estimates.filter(col("vectors") >= 0.75 * min_share * col("total"))
