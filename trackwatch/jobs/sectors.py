"""Register sectors and maintain the tables derived from them."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from trackwatch.jobs.writes import upsert
from trackwatch.operators.keys import first_per_key, unseen_rows, with_rank
from trackwatch.operators.sketches import aircraft_sketches
from trackwatch.operators.spatial import SectorIndex
from trackwatch.operators.traffic import sector_hours
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.session import checkpoint
from trackwatch.sources.files import Folder
from trackwatch.sources.store import Store
from trackwatch.sources.wkt import load_sectors


def register_sectors(store: Store, drafts: DataFrame, label: str = "") -> DataFrame:
    """Insert the first valid draft for each new code and return the inserted sectors.

    New ids are assigned after the existing ones in submission order, so no registered sector loses priority. The
    grid for all sectors is also persisted so that downstream jobs do not have to rebuild it.
    """
    valid_drafts = first_per_key(
        load_sectors(drafts).filter("reason IS NULL"), ["code"], ["draft_id"]
    )
    existing = store.sectors.read()
    new_sectors = with_rank(
        unseen_rows(valid_drafts, existing, ["code"]), ["draft_id"], "id"
    )
    inserted = store.sectors.append(
        new_sectors.withColumn("id", col("id") + _max_sector_id(existing)), label
    )
    load_sector_index(store, save=True)
    return inserted


def load_sector_index(store: Store, *, save: bool = False) -> SectorIndex:
    """Load the sector index, reusing the persisted grid if available. With ``save``, persist the grid if missing."""
    parts = store.sectors.parts()
    grids_dir = Folder(store.spark, f"{store.path}/sector_grids")
    index = SectorIndex(store.sectors.read_parts(parts))
    version = f"{parts[-1].number}.{parts[-1].revision}" if parts else "none"
    if save and not grids_dir.exists(version):
        # Concurrent writers produce identical cells, so a write conflict is safe to ignore.
        with suppress(FileExistsError), grids_dir.publishing(version) as staging_name:
            index.save_grid(f"{grids_dir.path}/{staging_name}")
    return (
        index.on_saved_grid(f"{grids_dir.path}/{version}")
        if grids_dir.exists(version)
        else index
    )


def label_history(store: Store, positions: DataFrame) -> None:
    """Label ``positions`` with their sector code and overwrite the ``labelled_positions`` table."""
    max_sector_id = _max_sector_id(store.sectors.read())
    store.labelled_positions.replace(load_sector_index(store).classify(positions))
    store.memory("labels").save({"sector_id": max_sector_id})


def reclassify_positions(store: Store) -> DataFrame:
    """Apply newly registered sectors to the labelled history and return the updated rows.

    New sectors have the lowest priority, so only unlabelled positions need checking, and only against those sectors.
    """
    labelled_table = store.labelled_positions
    sectors = store.sectors.read()
    new_sectors = sectors.filter(
        col("id") > store.memory("labels").notes()["sector_id"]
    )
    unlabelled = labelled_table.read().filter("sector_code IS NULL").drop("sector_code")
    updates = checkpoint(SectorIndex(new_sectors).inside(unlabelled))
    upsert(labelled_table, updates, OBSERVATION_KEY)
    store.memory("labels").save({"sector_id": _max_sector_id(sectors)})
    return updates


def refresh_sector_hours(store: Store, sector_index: SectorIndex) -> DataFrame:
    """Recompute the summary for hours that have received new positions since the last refresh.

    Distinct aircraft counts are not additive, so affected hours are fully recomputed; other hours are not read.
    Returns the full summary, with the number of positions ``added`` to each row and the ``action`` taken.
    """
    summary = store.sector_hours
    positions = store.positions
    state = store.memory("sector-hours")
    previous_summary = summary.read()
    new_parts, progress = positions.added_since(state.notes())
    if new_parts:
        affected_positions = positions.read_parts(
            positions.parts({part.period for part in new_parts})
        )
        upsert(summary, sector_hours(affected_positions, sector_index), ["hour_start"])
        state.save(progress)
    join_key = ["sector_code", "hour_start"]
    action = "CASE WHEN old IS NULL THEN 'inserted' WHEN old = positions THEN 'unchanged' ELSE 'updated' END"
    return (
        summary.read()
        .join(
            previous_summary.select(*join_key, col("positions").alias("old")),
            join_key,
            "left",
        )
        .selectExpr(
            *join_key,
            "positions",
            "positions - coalesce(old, 0) AS added",
            "aircraft",
            f"{action} AS action",
        )
    )


def store_aircraft_sketches(
    store: Store, positions: DataFrame, sector_index: SectorIndex
) -> None:
    """Upsert sketches for the hours in ``positions``, which must be complete hours. Other hours are unchanged."""
    upsert(
        store.aircraft_sketches,
        aircraft_sketches(positions, sector_index),
        ["hour_start"],
    )


def _max_sector_id(sectors: DataFrame) -> int:
    return sectors.agg(F.max("id")).first()[0] or 0
