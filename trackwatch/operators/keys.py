"""Skew-resistant deduplication, joins and ranking by key."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    log2,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from trackwatch.session import checkpoint

# Salt buckets hash to arbitrary partitions, so they must be much smaller than a partition to balance the load.
_SALTS_PER_PARTITION = 4


def _pick_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    columns = df.columns
    values = struct(*(name for name in columns if name not in key_cols))
    selected = df.groupBy(*key_cols).agg(
        agg_func(values, struct(*order_cols)).alias("_picked")
    )
    return selected.select(*key_cols, "_picked.*").select(*columns)


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    return _pick_per_key(df, key_cols, order_cols, min_by)


def last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_cols``."""
    return _pick_per_key(df, key_cols, order_cols, max_by)


def unseen_rows(
    incoming: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing``. Non-key columns are not compared."""
    return incoming.join(
        existing.select(*key_cols), list(key_cols), "left_anti"
    ).select(*incoming.columns)


def with_group_stats(
    df: DataFrame, group_stats: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left join per-group statistics onto rows whose group sizes may be heavily skewed.

    Spark splits a skewed join only if both sides are shuffled for it. An aggregate on the same key would
    not be, so it is checkpointed first. That also gives Spark accurate size statistics.
    """
    return df.join(checkpoint(group_stats), list(key_cols), "left")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    salt_by: Column | str,
    how: str = "left",
    loads: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join that salts the hot keys of ``left``, with or without adaptive execution.

    The salt is a hash of ``salt_by``, so it is deterministic across task retries, and matching rows of ``right``
    are replicated for each salt. Hot keys are detected by counting rows, unless ``loads`` is given: a DataFrame
    of the key columns and one weight column, whose sum estimates the work per key.
    """
    num_salts = _salt_count(
        left.select(*key_cols, lit(1)) if loads is None else loads, key_cols
    )
    salt_col = f"lane_{uuid.uuid4().hex}"
    replicated = checkpoint(
        right.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1)))
    )
    salted = left.withColumn(salt_col, pmod(xxhash64(salt_by), num_salts).cast("int"))
    return salted.join(replicated, [*key_cols, salt_col], how).drop(salt_col)


def _salt_count(loads: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return the number of salt buckets per key, rounded up to a power of two.

    Only hashes of keys that exceed one bucket are collected to the driver, so the total bucket count bounds them.
    """
    loads = loads.toDF(*key_cols, "load")
    key_hash = xxhash64(*key_cols)
    total_buckets = _SALTS_PER_PARTITION * int(
        loads.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    bucket_load = max((loads.agg(F.sum("load")).first()[0] or 0) / total_buckets, 1)
    hot_keys = (
        loads.groupBy(key_hash.alias("hash"))
        .agg((F.sum("load") / bucket_load).alias("need"))
        .filter("need > 1")
    )
    num_salts = lit(1)
    for exponent, hashes in (
        hot_keys.groupBy(ceil(log2("need"))).agg(collect_list("hash")).collect()
    ):
        num_salts = when(key_hash.isin(hashes), 2**exponent).otherwise(num_salts)
    return num_salts


def with_rank(df: DataFrame, order_cols: Sequence[str], rank_col: str) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_cols``.

    Each range partition is numbered independently, then offset by the sizes of the preceding partitions.
    """
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    numbered = checkpoint(
        ordered.withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    first_ranks = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        partition_id: rank - min_id
        for (partition_id, min_id, _), rank in zip(partition_stats, first_ranks)
    }
    offset_array = lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return numbered.withColumn(
        rank_col, col("_serial") + get(offset_array, "_range")
    ).drop("_range", "_serial")
