"""Queries that run a maintenance job on a working copy and report the results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackwatch.functions.times import (
    HOUR,
    before,
    timestamp_literal,
    period_number,
    period_start,
)
from trackwatch.jobs import maintenance, migration, scheduled
from trackwatch.plans import AS_OF
from trackwatch.schemas import INT, LONG, POSITION, STRING, TIMESTAMP, record
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.archive import Archive
from trackwatch.sources.store import Store
from trackwatch.sources.table import Table


def _build_report(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Build a small DataFrame from the metrics returned by a job."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _build_hourly_report(
    table: Table, counts: Mapping[int, int], name: str, **metrics: Column
) -> DataFrame:
    """Join a job's hourly counts with hourly aggregates of the table's current contents."""
    hour = period_number(table.time_column, HOUR).alias("hour")
    stats = (
        table.read()
        .groupBy(hour)
        .agg(*(expr.alias(alias) for alias, expr in metrics.items()))
    )
    joined = stats.join(
        _build_report(
            table.spark, counts.items(), record(**{"hour": LONG, name: LONG})
        ),
        "hour",
        "full",
    )
    return joined.withColumn("hour_start", period_start(col("hour"), HOUR))


def scan_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the union of stored positions and events within the retention period.

    Use this to investigate an incident. Older partitions are not scanned.
    """
    store = Archive(spark, data_dir).working_store("positions", "events")
    return maintenance.scan_history(store, before(as_of, settings.retention))


def prune_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Delete expired positions and events, and report deleted and retained row counts per hour.

    Positions expire by ``last_contact`` and events by ``detected_at``, so an event can be retained longer
    than its source positions.
    """
    store = Archive(spark, data_dir).working_store("positions", "events")
    deleted = maintenance.prune_history(store, as_of, settings.retention)
    positions, events = (
        _build_hourly_report(
            table,
            deleted[name],
            "deleted",
            kept=count("*"),
            oldest_kept=F.min(table.time_column),
        )
        .fillna(0, ["deleted", "kept"])
        .select(
            lit(name).alias("table_name"),
            "hour_start",
            "deleted",
            "kept",
            "oldest_kept",
        )
        for name, table in store.history.items()
    )
    return positions.union(events)


def prune_positions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Delete expired positions and return the remaining rows.

    Use this to apply a separate retention period to positions.
    """
    table = Archive(spark, data_dir).working_store("positions").positions
    maintenance.prune_table(table, before(as_of, settings.retention))
    return table.read().select(*POSITION.names)


def prune_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Delete expired events and return the remaining rows.

    Use this to apply a separate retention period to events.
    """
    table = Archive(spark, data_dir).working_store("events").events
    maintenance.prune_table(table, before(as_of, settings.retention))
    return table.read()


def retention_stats(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count the rows that pruning would delete and retain in each table.

    This is a dry run: nothing is copied or deleted.
    """
    archive = Archive(spark, data_dir)
    cutoff = timestamp_literal(before(as_of, settings.retention))

    def count_by_expiry(name: str, rows: DataFrame, time_column: str) -> DataFrame:
        is_expired = col(time_column) < cutoff
        metrics = count_if(is_expired).alias("expired"), count_if(~is_expired).alias(
            "kept"
        )
        return rows.agg(lit(name).alias("table_name"), *metrics)

    position_counts = count_by_expiry(
        "flight_positions", archive.positions, "last_contact"
    )
    return position_counts.union(
        count_by_expiry("anomaly_events", archive.events, "detected_at")
    )


def compact_positions(table: Table) -> DataFrame:
    """Compact a positions table and return post-compaction statistics for each hourly partition."""
    metrics = {
        "positions": count("*"),
        "aircraft": count_distinct("icao24"),
        "first_contact": F.min("last_contact"),
        "last_contact": F.max("last_contact"),
    }
    file_count = size(collect_set("_metadata.file_path")).cast("long")
    report = _build_hourly_report(
        table,
        maintenance.compact_table(table),
        "files_before",
        **metrics,
        files_after=file_count,
    )
    return report.select("hour_start", *metrics, "files_before", "files_after")


def upgrade_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate positions from the legacy schema and return them deduplicated by observation key.

    The legacy schema had no time zone or unique key. Timestamps are interpreted as UTC, and the row with
    the lowest id is kept among duplicates.
    """
    archive = Archive(spark, data_dir)
    return migration.upgrade_positions(
        archive.legacy_positions, archive.working_store().positions
    )


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a legacy store twice and report each table's row count before and after each run.

    Every service runs the migration on startup, so it must be idempotent.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store("sectors")
    archive.legacy_positions.write.parquet(store.positions.root.path)
    tables = {**store.history, "sectors": store.sectors}
    counts, report = [migration.count_rows(table) for table in tables.values()], []
    for run in (1, 2):
        migration.migrate_store(store, archive.drafts)
        previous_counts, counts = counts, [
            migration.count_rows(table) for table in tables.values()
        ]
        report += [(run, *row) for row in zip(tables, previous_counts, counts)]
    return _build_report(
        spark,
        report,
        record(run=INT, table_name=STRING, rows_before=LONG, rows_after=LONG),
    )


def run_hourly_batches(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Process vectors in three hourly batches up to ``as_of``, counting inserted, deleted and retained rows per run.

    This keeps a store up to date without a long-running service. The runs share state only through the store,
    but still detect pairs that span a batch boundary.
    """
    archive = Archive(spark, data_dir)
    path = archive.working_store("positions", "events").path
    report = []
    for hours_ago in (2, 1, 0):
        run_time = before(as_of, hours_ago * HOUR)
        stats = scheduled.run_batch(
            Store(spark, path),
            archive.vectors,
            run_time,
            settings,
            take_all=not hours_ago,
        )
        report += [(run_time, *table_stats) for table_stats in stats]
    stats_schema = record(
        table_name=STRING, inserted=LONG, deleted=LONG, kept=LONG, oldest_kept=TIMESTAMP
    )
    return _build_report(
        spark, report, record(record(run_time=TIMESTAMP), stats_schema)
    )
