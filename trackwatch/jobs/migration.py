"""Migrate a new or legacy store to the current schema.

A legacy store keeps each table as plain Parquet files directly in the table's directory, possibly with
32-bit ids, timezone-naive timestamps, and duplicate observations.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructType, TimestampNTZType

from trackwatch.functions.times import ntz_to_utc
from trackwatch.jobs.sectors import register_sectors
from trackwatch.operators.keys import first_per_key, unseen_rows
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.sources.files import escape_glob
from trackwatch.sources.store import Store
from trackwatch.sources.table import Table
from trackwatch.sources.wkt import create_default_drafts

log = logging.getLogger(__name__)

_LEGACY_FILE_GLOB = "*.parquet"
# Empty marker directory indicating that the legacy files have been migrated into the table.
_MIGRATED_MARKER = "_adopted"


def pending_column_upgrades(schema: StructType) -> dict[str, Column]:
    """Map each column with an outdated type to its conversion expression."""
    upgrades = {}
    for field in schema:
        if isinstance(field.dataType, TimestampNTZType):
            upgrades[field.name] = ntz_to_utc(col(field.name))
        elif field.name == "id" and isinstance(field.dataType, IntegerType):
            upgrades[field.name] = col(field.name).cast("long")
    return upgrades


def upgrade_rows(df: DataFrame, key: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Cast columns to the current types and deduplicate on ``key``, keeping the lowest id."""
    return first_per_key(
        df.withColumns(pending_column_upgrades(df.schema)), key, ["id"]
    )


def upgrade_positions(positions: DataFrame, target: Table) -> DataFrame:
    """Write the upgraded positions to ``target``, or return them unchanged if the schema is already current."""
    upgrades = pending_column_upgrades(positions.schema)
    log.info("columns to upgrade: %s", ", ".join(upgrades) or "none")
    return (
        target.replace(upgrade_rows(positions)).select(*positions.columns)
        if upgrades
        else positions
    )


def read_legacy_rows(table: Table) -> DataFrame | None:
    """Read unmigrated legacy rows with their original schema, or return ``None`` if there are none."""
    if (
        table.root.exists(_MIGRATED_MARKER)
        or table.root.last_name(_LEGACY_FILE_GLOB) is None
    ):
        return None
    return table.spark.read.parquet(
        f"{escape_glob(table.root.path)}/{_LEGACY_FILE_GLOB}"
    )


def list_migrated_files(table: Table) -> list[str]:
    """List the legacy files that have already been migrated."""
    return (
        table.root.names(_LEGACY_FILE_GLOB)
        if table.root.exists(_MIGRATED_MARKER)
        else []
    )


def count_rows(table: Table) -> int | None:
    """Count rows across the legacy and current layouts, or return ``None`` if the table does not exist."""
    dfs = [
        df
        for df in (read_legacy_rows(table), table.read() if table.exists() else None)
        if df is not None
    ]
    return sum(df.count() for df in dfs) if dfs else None


def migrate_store(store: Store, drafts: DataFrame | None = None) -> None:
    """Migrate legacy tables, create missing ones, and register sector drafts with new codes.

    Every service calls this on startup. It reads no history if the store is up to date, and an interrupted step is
    completed by the next call. Legacy files are left in place.
    """
    for table, key in (
        (store.positions, OBSERVATION_KEY),
        (store.events, OBSERVATION_KEY),
        (store.sectors, ["code"]),
    ):
        _migrate_legacy_rows(table, key)
        table.create()
    if drafts is not None:
        register_sectors(store, drafts)


def ensure_sectors(store: Store) -> None:
    """Register the default sectors if the store has none. Safe to call concurrently: only one write succeeds."""
    if not store.sectors.parts() and read_legacy_rows(store.sectors) is None:
        with suppress(FileExistsError):
            register_sectors(
                store, create_default_drafts(store.spark), label="standard"
            )


def _migrate_legacy_rows(table: Table, key: Sequence[str]) -> None:
    if (legacy_rows := read_legacy_rows(table)) is not None:
        log.info("upgrading %s", table.root.path)
        table.append(
            unseen_rows(upgrade_rows(legacy_rows, key), table.read(), key),
            label="adopted",
        )
        table.root.make(_MIGRATED_MARKER)
