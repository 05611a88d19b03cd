"""Retention, compaction and history scans."""

from __future__ import annotations

import logging
import math
from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, map_from_arrays, pmod, xxhash64

from trackwatch.functions.times import HOUR, before, timestamp_literal, period_number
from trackwatch.jobs.migration import list_migrated_files
from trackwatch.settings import DEFAULTS
from trackwatch.sources.store import Store
from trackwatch.sources.table import Part, Table

log = logging.getLogger(__name__)

ROWS_PER_FILE = 10_000_000
SCANNED_COLUMNS = ("icao24", "last_contact", "callsign", "velocity")


def prune_table(table: Table, cutoff: datetime) -> dict[int, int]:
    """Delete rows older than ``cutoff``. Returns the deleted row counts keyed by epoch hour.

    Earlier partitions are dropped entirely. Only the cutoff's partition is rewritten, and only if it has expired rows.
    """
    cutoff_period = table.period_at(cutoff)
    candidate_parts = [part for part in table.parts() if part.period <= cutoff_period]
    if not candidate_parts:
        return {}
    is_expired = col(table.time_column) < timestamp_literal(cutoff)
    by_hour = (
        table.read_parts(candidate_parts)
        .filter(is_expired)
        .groupBy(table.period(), period_number(table.time_column, HOUR))
    )
    expired_counts = by_hour.count().collect()
    if expired_counts:
        periods = {period for period, _, _ in expired_counts}
        affected_parts = [part for part in candidate_parts if part.period in periods]
        boundary_parts = [
            part for part in affected_parts if part.period == cutoff_period
        ]
        table.replace(
            (
                table.read_parts(boundary_parts).filter(~is_expired)
                if boundary_parts
                else None
            ),
            affected_parts,
        )
        table.sweep()
    return {hour: row_count for _, hour, row_count in expired_counts}


def prune_history(
    store: Store, as_of: datetime, retention: float = DEFAULTS.retention
) -> dict[str, dict[int, int]]:
    """Delete positions and events older than ``retention`` seconds. Returns the counts by table and hour."""
    deleted = {
        name: prune_table(table, before(as_of, retention))
        for name, table in store.history.items()
    }
    log.info(
        "pruned %s",
        ", ".join(
            f"{sum(counts.values())} of {name}" for name, counts in deleted.items()
        ),
    )
    return deleted


def compact_table(table: Table, rows_per_file: int = ROWS_PER_FILE) -> dict[int, int]:
    """Compact partitions that have more files than their row count requires.

    Concurrent appends are unaffected. Returns the file count per period (hour or day) before compaction.
    """
    parts = table.parts()
    partition = table.partition()
    file_stats = (
        table.read_parts(parts)
        .groupBy(partition.alias("partition"), "_metadata.file_path")
        .count()
    )
    partition_stats = (
        file_stats.groupBy("partition")
        .agg(count("*").alias("files"), F.sum("count").alias("rows"))
        .collect()
    )
    target_files = {
        row.partition: math.ceil(row.rows / rows_per_file) for row in partition_stats
    }
    to_compact = {
        row.partition: target_files[row.partition]
        for row in partition_stats
        if row.files > target_files[row.partition]
    }
    if to_compact:
        affected_parts = [part for part in parts if part.partition in to_compact]
        file_count = map_from_arrays(
            lit(list(to_compact)), lit(list(to_compact.values()))
        )[partition]
        file_index = pmod(xxhash64(*table.schema.names), file_count)
        n_tasks = max(
            sum(to_compact.values()), table.spark.sparkContext.defaultParallelism
        )
        table.replace(
            table.read_parts(affected_parts).repartition(
                n_tasks, partition, file_index
            ),
            affected_parts,
            arranged=True,
        )
        table.sweep()
    log.info(
        "compacted %d of %d partitions in %s",
        len(to_compact),
        len(partition_stats),
        table.root.path,
    )
    files_before = Counter()
    for row in partition_stats:
        files_before[Part(row.partition).period] += row.files
    return files_before


def list_obsolete_paths(table: Table) -> list[str]:
    """List files and folders from earlier runs that are no longer read, relative to the table root."""
    return [*list_migrated_files(table), *map(str, table.obsolete())]


def scan_history(
    store: Store, start: datetime, columns: Sequence[str] = SCANNED_COLUMNS
) -> DataFrame:
    """Return positions and events at or after ``start``, with the filtered time column as ``row_time``.

    Columns missing from one table are null in its rows. For events, ``velocity`` is taken from ``new_velocity``.
    """
    positions, events = (
        table.read(since=start).withColumns(
            {"table_name": lit(name), "row_time": col(table.time_column)}
        )
        for name, table in store.history.items()
    )
    history = positions.unionByName(
        events.withColumn("velocity", col("new_velocity")), allowMissingColumns=True
    )
    return history.select("table_name", *columns, "row_time")
