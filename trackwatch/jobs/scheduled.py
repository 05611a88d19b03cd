"""Scheduled incremental batch job that keeps a store up to date without a long-running service."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, unix_micros, when

from trackwatch.functions.times import (
    HOUR,
    from_micros,
    timestamp_literal,
    period_number,
    add_seconds,
)
from trackwatch.jobs.detection import store_and_alert
from trackwatch.jobs.ingest import append_vectors
from trackwatch.jobs.maintenance import prune_history
from trackwatch.jobs.migration import migrate_store
from trackwatch.operators.detection import anomalous_pairs, build_evidence
from trackwatch.operators.ingest import rejection_reason
from trackwatch.operators.sequences import positions_near
from trackwatch.session import run_concurrently
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.store import Store
from trackwatch.sources.table import Table

# Up to this many new positions, pre-filtering to nearby stored positions is cheap. Above it, pairing all is cheaper.
_FEW_VECTORS = 100_000


class TableReport(NamedTuple):
    """Per-table results of a run: inserted, deleted and retained row counts, and the oldest retained timestamp."""

    table_name: str
    inserted: int
    deleted: int
    kept: int
    oldest_kept: datetime | None


class _BacklogSummary(NamedTuple):
    """A backlog's latest poll time in microseconds, its valid vector count, and the hours around those vectors."""

    latest: int | None
    usable: int
    hours: Collection[int]


def run_batch(
    store: Store,
    vectors: DataFrame,
    run_time: datetime,
    settings: Settings = DEFAULTS,
    *,
    take_all: bool = False,
) -> list[TableReport]:
    """Ingest vectors that arrived since the last run, detect anomalies in the new pairs, and prune history.

    Vectors that arrive after ``run_time`` are deferred to the next run unless ``take_all`` is set. The input
    high-water mark is saved in the store before anything is deleted, so a run can be safely retried after a
    failure at any point.
    """
    migrate_store(store)
    state = store.memory("batches")
    is_pending = isnotnull("vector_id")
    if (high_water_mark := state.notes().get("taken_until")) is not None:
        is_pending &= col("poll_time") > timestamp_literal(from_micros(high_water_mark))
    if not take_all:
        is_pending &= col("poll_time") <= timestamp_literal(run_time)
    inserted_counts = [0, 0]
    if (
        backlog := _summarize_backlog(vectors.filter(is_pending), settings)
    ).latest is not None:
        positions = append_vectors(store, vectors.filter(is_pending), settings.box)
        anomalies = _detect_new_anomalies(store, backlog, is_pending, settings)
        events = store_and_alert(
            store, anomalies.withColumn("detected_at", timestamp_literal(run_time))
        )
        inserted_counts = run_concurrently(
            store.spark, DataFrame.count, [positions, events]
        )
        state.save({"taken_until": backlog.latest})

    deleted_counts = prune_history(store, run_time, settings.retention)
    table_stats = run_concurrently(
        store.spark, _get_table_stats, store.history.values()
    )
    results = zip(store.history, inserted_counts, table_stats)
    return [
        TableReport(name, count, sum(deleted_counts[name].values()), *stats)
        for name, count, stats in results
    ]


def _get_table_stats(table: Table) -> tuple[int, datetime | None]:
    """Return the table's row count and oldest timestamp."""
    row_count, oldest_micros = (
        table.read().agg(F.count("*"), F.min(unix_micros(table.time_column))).first()
    )
    return row_count, from_micros(oldest_micros) if row_count else None


def _summarize_backlog(vectors: DataFrame, settings: Settings) -> _BacklogSummary:
    """Summarize the pending vectors in a single pass."""
    is_valid = rejection_reason(settings.box).isNull()
    gap = settings.max_gap
    bounds = (
        when(is_valid, period_number(add_seconds("last_contact", offset), HOUR))
        for offset in (-gap, gap)
    )
    span_stats = vectors.groupBy(*bounds).agg(
        F.count("*"), F.max(unix_micros("poll_time"))
    )
    spans = span_stats.toDF("first", "last", "vectors", "latest").collect()
    valid_spans = [span for span in spans if span.first is not None]
    return _BacklogSummary(
        max((span.latest for span in spans if span.latest is not None), default=None),
        sum(span.vectors for span in valid_spans),
        {hour for span in valid_spans for hour in range(span.first, span.last + 1)},
    )


def _detect_new_anomalies(
    store: Store, backlog: _BacklogSummary, is_new: Column, settings: Settings
) -> DataFrame:
    """Build evidence for anomalous pairs with a new position, reading only the partitions around the backlog."""
    positions = store.positions.read_parts(
        store.positions.parts(backlog.hours)
    ).withColumn("is_new", is_new)
    if backlog.usable <= _FEW_VECTORS:
        gap = settings.max_gap
        positions = positions_near(
            positions, positions.filter("is_new"), col("last_contact"), gap, gap
        )
    pairs = anomalous_pairs(positions, settings, "is_new").filter(
        "is_new OR prev_is_new"
    )
    return build_evidence(pairs, settings.threshold)
