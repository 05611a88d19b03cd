"""Queries on sectors and their traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwatch.jobs import ingest
from trackwatch.jobs import sectors as jobs
from trackwatch.operators import sketches, spatial, traffic
from trackwatch.operators.keys import with_rank
from trackwatch.operators.spatial import SectorIndex
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.session import new_scratch_path
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources import extracts, geojson, wkt
from trackwatch.sources.archive import Archive


def load_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each draft's WKT polygon into rings, or return its rejection reason.

    Submitters can use this to validate drafts before registration.
    """
    return wkt.load_sectors(Archive(spark, data_dir).drafts)


def register_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register valid drafts whose codes are new, and return all sectors ranked by priority.

    Registered sectors are immutable and new ones rank last, so no position is reassigned from one sector
    to another.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store("sectors")
    jobs.register_sectors(store, archive.drafts)
    sectors = store.sectors.read().selectExpr(
        "code", "id", "name", "size(flatten(rings)) AS points", "draft_id"
    )
    return with_rank(sectors, ["id"], "priority").select(
        "code", "id", "name", "priority", "points", "draft_id"
    )


def sector_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's bounding box and the centre of that box.

    Maps use the bounding box for zooming and the centre for label placement.
    """
    return spatial.sector_extents(Archive(spark, data_dir).sectors)


def sectors_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sectors as one GeoJSON collection ordered by code, and read it back.

    The export serves as a map's airspace base layer.
    """
    path = new_scratch_path(spark, "sectors")
    geojson.write_collection(
        geojson.sector_features(Archive(spark, data_dir).sectors), path, order="code"
    )
    return geojson.read_sector_collection(spark, path)


def classify_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each position to its containing sector, if any.

    Where sectors overlap, the lowest id takes priority. Positions on a boundary or in a polygon hole are outside.
    """
    archive = Archive(spark, data_dir)
    labelled = SectorIndex(archive.sectors).classify(archive.positions)
    return labelled.select("id", *OBSERVATION_KEY, "sector_code", "sector_name")


def positions_in_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the positions inside each sector, partitioned by sector, and return the extract.

    Priority is ignored so that each sector's owner gets all of its traffic, even where sectors overlap.
    """
    archive = Archive(spark, data_dir)
    path = new_scratch_path(spark, "extract")
    extracts.write_sector_extract(
        SectorIndex(archive.sectors).memberships(archive.positions), path
    )
    return extracts.read_sector_extract(spark, path)


def nearest_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest sector boundary within 0.25 degrees of each position outside all sectors.

    Heavy traffic just outside a boundary suggests that the sector is too small.
    """
    archive = Archive(spark, data_dir)
    nearest = SectorIndex(archive.sectors).nearest(archive.positions)
    return nearest.select("id", "icao24", "sector_code", "distance_degrees")


def reclassify_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify historical positions, register the drafts, and return the positions whose sector label changes.

    Only unlabelled positions are reclassified, which is much cheaper than a full recompute.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store("sectors")
    jobs.label_history(store, archive.positions)
    jobs.register_sectors(store, archive.drafts)
    return jobs.reclassify_positions(store).select(
        "id", *OBSERVATION_KEY, "sector_code"
    )


def refresh_sector_hours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the hourly summary per sector, backfill positions from the backlog, and refresh the summary.

    Late-arriving data changes hours that were already reported; ``action`` and ``added`` show which hours
    changed and by how much.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store("positions")
    sector_index = SectorIndex(archive.sectors).prepared()
    jobs.refresh_sector_hours(store, sector_index)
    ingest.append_vectors(store, archive.vectors, settings.box)
    return jobs.refresh_sector_hours(store, sector_index)


def sector_visits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sessionize each aircraft's positions into sector visits with a start time, end time and duration.

    Unlike position counts, visit counts do not depend on how often an aircraft reports.
    """
    archive = Archive(spark, data_dir)
    return traffic.sector_visits(
        archive.positions, SectorIndex(archive.sectors), settings
    )


def sector_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, median duration and share of transitions from each sector to every other.

    This shows where aircraft are handed over between sectors.
    """
    archive = Archive(spark, data_dir)
    return traffic.sector_flows(archive.positions, SectorIndex(archive.sectors))


def sector_occupancy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the peak and mean number of concurrent aircraft per sector and hour.

    Peak occupancy determines a sector's staffing needs.
    """
    archive = Archive(spark, data_dir)
    return traffic.sector_occupancy(
        archive.positions, SectorIndex(archive.sectors), settings
    )


def sector_anomaly_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute anomalies per comparable pair by sector and hour, by sector, and overall.

    Normalizing by traffic volume makes busy and quiet sectors comparable.
    """
    archive = Archive(spark, data_dir)
    return traffic.sector_anomaly_rates(
        archive.positions, SectorIndex(archive.sectors), settings
    )


def sector_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pair of overlapping sectors, count the shared traffic assigned to the one with the lower id.

    A sector that loses most of its traffic to overlaps should be redrawn.
    """
    archive = Archive(spark, data_dir)
    return traffic.sector_overlaps(archive.positions, SectorIndex(archive.sectors))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count positions, aircraft and events per grid cell at three resolutions.

    Pre-aggregating lets a heat map zoom without reading raw positions.
    """
    archive = Archive(spark, data_dir)
    return traffic.traffic_density_grid(archive.positions, archive.events)


def approx_aircraft_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct aircraft counts by sector and hour, by sector, and overall.

    Only a small sketch per sector and hour is stored. Sketches can be merged long after the positions are
    pruned.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store()
    jobs.store_aircraft_sketches(store, archive.positions, SectorIndex(archive.sectors))
    return sketches.aircraft_counts(store.aircraft_sketches.read())


def approx_accel_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper quantiles of implied acceleration in each sector.

    The quantiles show what fraction of a sector's normal traffic a given threshold would flag.
    """
    archive = Archive(spark, data_dir)
    return sketches.acceleration_quantiles(
        archive.positions, SectorIndex(archive.sectors), settings
    )
