"""Size-balanced sharding over a fixed set of virtual slots, using only built-in Spark functions.

Each record hashes to a fixed slot out of thousands, and a small map assigns slots to shards. Rebalancing or changing
the shard count writes a new version of the map, so only records in reassigned slots move, and any previous layout
can be reproduced.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from trackwatch.llm.corpus import text_or_empty, unique_column_name
from trackwatch.session import checkpoint
from trackwatch.sources.files import Folder

SLOTS = 4096
_RECORD_OVERHEAD = 8
_UNASSIGNED = -1


@dataclass(frozen=True)
class ShardMap:
    """A versioned mapping from virtual slots to shards.

    Records are hashed by text, so identical texts share a shard. Skewed slots that alone exceed the target shard size
    are listed in ``scattered``: their records are salted with their ids and rehashed across all slots.
    """

    version: int
    shards: int
    shard_of: list[int]
    scattered: list[int]


def load_shard_map(
    spark: SparkSession, map_dir: str, version: int | None = None
) -> ShardMap | None:
    """Load the given shard map version from ``map_dir``. By default, load the latest, or return ``None`` if none exists."""
    folder = Folder(spark, map_dir)
    file_name = (
        folder.last_name("map-*.json") if version is None else _map_file_name(version)
    )
    return file_name and ShardMap(**folder.read_json(file_name))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    map_dir: str,
    n_slots: int = SLOTS,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add ``size``, ``virtual_slot``, ``shard`` and a contiguous, zero-based ``position`` within the shard.

    Record size is the text's UTF-8 byte length plus 8. The latest map in ``map_dir`` is reused if its shard count
    matches and no shard exceeds the target size by more than ``tolerance``. Otherwise a rebalanced map, or an initial
    one with ``n_slots`` slots, is saved. Rows with the same id and text get adjacent positions in the same shard.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    records = checkpoint(docs.select(_record_metadata(docs).alias("record")))
    shard_map, rows_per_slot = _resolve_shard_map(
        records, n_shards, map_dir, n_slots, tolerance
    )
    record_col, slot_col, bucket_col = (
        unique_column_name(docs, prefix) for prefix in ("record", "slot", "lane")
    )

    # Number rows per bucket. To limit window skew, split each slot into buckets no larger than about the average slot.
    rows_per_bucket = sum(rows_per_slot) // len(rows_per_slot) + 1
    buckets_per_slot = [n_rows // rows_per_bucket + 1 for n_rows in rows_per_slot]
    first_bucket_ids = list(accumulate(buckets_per_slot, initial=0))

    def assign_buckets(df: DataFrame) -> DataFrame:
        salt = pmod(
            xxhash64(col(record_col)["own_hash"]),
            _literal_lookup(buckets_per_slot, col(slot_col)),
        )
        with_slot = df.withColumn(slot_col, _virtual_slot(col(record_col), shard_map))
        return with_slot.withColumn(
            bucket_col, _literal_lookup(first_bucket_ids, col(slot_col)) + salt
        )

    bucket_counts = dict(
        assign_buckets(records.toDF(record_col)).groupBy(bucket_col).count().collect()
    )
    rows_per_shard = [0] * n_shards
    bucket_offsets = []
    for shard, first_bucket_id, n_buckets in zip(
        shard_map.shard_of, first_bucket_ids, buckets_per_slot
    ):
        for bucket_id in range(first_bucket_id, first_bucket_id + n_buckets):
            bucket_offsets.append(rows_per_shard[shard])
            rows_per_shard[shard] += bucket_counts.get(bucket_id, 0)

    index_in_bucket = (
        row_number().over(
            Window.partitionBy(bucket_col).orderBy(col(record_col)["own_hash"])
        )
        - 1
    )
    columns = {
        **_shard_columns(col(record_col), col(slot_col), shard_map),
        "position": _literal_lookup(bucket_offsets, col(bucket_col)) + index_in_bucket,
    }
    return (
        assign_buckets(docs.withColumn(record_col, _record_metadata(docs)))
        .withColumns(columns)
        .drop(record_col, slot_col, bucket_col)
    )


def route(docs: DataFrame, shard_map: ShardMap) -> DataFrame:
    """Add ``size``, ``virtual_slot`` and ``shard`` from an existing map, without a shuffle. Supports streaming input."""
    return docs.withColumns(
        _shard_columns(
            _record_metadata(docs),
            _virtual_slot(_record_metadata(docs), shard_map),
            shard_map,
        )
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard."""
    partitioned = sharded.repartitionByRange("shard", "position").sortWithinPartitions(
        "shard", "position"
    )
    partitioned.write.partitionBy("shard").parquet(path)


def rebalance_slots(
    assignment: Sequence[int], loads: Sequence[int], n_shards: int
) -> list[int]:
    """Keep slots that fit their shard's target load, and reassign the rest, largest first, to the least-loaded shard."""
    target_load = sum(loads) / n_shards
    shard_loads = [0] * n_shards
    new_assignment = list(assignment)
    unassigned = []
    for slot in sorted(range(len(loads)), key=lambda slot: -loads[slot]):
        if (
            0 <= new_assignment[slot] < n_shards
            and shard_loads[new_assignment[slot]] + loads[slot] <= target_load
        ):
            shard_loads[new_assignment[slot]] += loads[slot]
        elif loads[slot]:
            unassigned.append(slot)
        else:
            new_assignment[slot] = slot % n_shards
    load_heap = sorted(
        (shard_load, shard) for shard, shard_load in enumerate(shard_loads)
    )
    for slot in unassigned:
        shard_load, new_assignment[slot] = load_heap[0]
        heapq.heapreplace(load_heap, (shard_load + loads[slot], new_assignment[slot]))
    return new_assignment


def _map_file_name(version: int) -> str:
    return f"map-{version:09d}.json"


def _record_metadata(docs: DataFrame) -> Column:
    text = text_or_empty(docs)
    size = octet_length(text).cast("long") + _RECORD_OVERHEAD
    hashes = xxhash64(text).alias("text_hash"), xxhash64(text, docs["doc_id"]).alias(
        "own_hash"
    )
    return struct(size.alias("size"), *hashes)


def _literal_lookup(values: Sequence[int], index: Column) -> Column:
    """Return ``values[index]`` as a column. JSON encoding keeps thousands of values to one literal in the query plan."""
    return get(from_json(lit(json.dumps(values)), "array<long>"), index.cast("int"))


def _virtual_slot(record: Column, shard_map: ShardMap) -> Column:
    text_slot, salted_slot = (
        pmod(record[field], lit(len(shard_map.shard_of))).cast("int")
        for field in ("text_hash", "own_hash")
    )
    return when(text_slot.isin(shard_map.scattered), salted_slot).otherwise(text_slot)


def _shard_columns(
    record: Column, slot: Column, shard_map: ShardMap
) -> dict[str, Column]:
    return {
        "size": record["size"],
        "virtual_slot": slot,
        "shard": _literal_lookup(shard_map.shard_of, slot).cast("int"),
    }


def _slot_loads(records: DataFrame, shard_map: ShardMap) -> tuple[list[int], list[int]]:
    """Return the byte size and row count of each slot."""
    slot_sizes = [0] * len(shard_map.shard_of)
    rows_per_slot = [0] * len(shard_map.shard_of)
    slot_stats = records.groupBy(_virtual_slot(col("record"), shard_map)).agg(
        F.sum("record.size"), F.count("*")
    )
    for slot, size, count in slot_stats.collect():
        slot_sizes[slot], rows_per_slot[slot] = size, count
    return slot_sizes, rows_per_slot


def _resolve_shard_map(
    records: DataFrame, n_shards: int, map_dir: str, n_slots: int, tolerance: float
) -> tuple[ShardMap, list[int]]:
    """Reuse the stored map if it is still valid, or save a new version. Return the map and its row count per slot."""
    stored_map = load_shard_map(records.sparkSession, map_dir) or ShardMap(
        0, 0, [_UNASSIGNED] * n_slots, []
    )
    updated_map, (slot_sizes, rows_per_slot) = stored_map, _slot_loads(
        records, stored_map
    )
    target_size = sum(slot_sizes) / n_shards
    if skewed_slots := {
        slot
        for slot, size in enumerate(slot_sizes)
        if size > target_size and rows_per_slot[slot] > 1
    } - {*stored_map.scattered}:
        updated_map = replace(
            stored_map, scattered=sorted([*stored_map.scattered, *skewed_slots])
        )
        slot_sizes, rows_per_slot = _slot_loads(records, updated_map)

    def max_shard_size(assignment: list[int]) -> int:
        shard_sizes = [0] * n_shards
        for shard, size in zip(assignment, slot_sizes):
            shard_sizes[shard] += size
        return max(shard_sizes)

    rebalanced = rebalance_slots(stored_map.shard_of, slot_sizes, n_shards)
    if n_shards != stored_map.shards or max_shard_size(stored_map.shard_of) > max(
        (1 + tolerance) * target_size, max_shard_size(rebalanced)
    ):
        updated_map = replace(updated_map, shards=n_shards, shard_of=rebalanced)
    if updated_map != stored_map:
        updated_map = replace(updated_map, version=stored_map.version + 1)
        folder = Folder(records.sparkSession, map_dir)
        with folder.publishing(_map_file_name(updated_map.version)) as staging_file:
            folder.write_json(staging_file, asdict(updated_map))
    return updated_map, rows_per_slot
