"""Queries on raw polls and state vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackwatch.functions.text import clean_callsign
from trackwatch.jobs import ingest as jobs
from trackwatch.operators import feeds, ingest, keys, sketches
from trackwatch.schemas import OBSERVATION, OBSERVATION_KEY
from trackwatch.session import checkpoint, ensure_parallelism
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources import snapshots
from trackwatch.sources.archive import Archive


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the poll responses into one typed row per state vector.

    No rows are filtered out, so use this to inspect what a feed actually sent. Fields with the wrong
    JSON type are parsed as null.
    """
    return snapshots.read_snapshots(Archive(spark, data_dir).polls)


def ingest_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Ingest airborne positions from the raw responses, deduplicated by observation key.

    Runs the ingest stage in batch mode. Each vector is validated independently, and the first valid
    vector per observation is kept.
    """
    archive = Archive(spark, data_dir)
    store = archive.working_store()
    jobs.ingest_polls(store, archive.polls, settings.box)
    return store.positions.read().select(*OBSERVATION.names, "poll_time")


def ingest_stats(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count fetched vectors, valid vectors and new positions for each successful poll.

    A drop in the share of valid vectors suggests a broken feed; a drop in the share of new positions
    suggests a stalled feed.
    """
    archive = Archive(spark, data_dir)
    vectors = snapshots.explode_vectors(
        ensure_parallelism(archive.polls), keep_empty_polls=True
    )
    required_columns = [*OBSERVATION_KEY, "feed_id", *ingest.POLL_ARRIVAL_ORDER, "kept"]
    validated = checkpoint(
        ingest.validate_polled_vectors(vectors, settings.box).select(*required_columns)
    )
    new_positions = keys.unseen_rows(
        ingest.positions_from_polls(validated), archive.positions, OBSERVATION_KEY
    )
    return ingest.ingest_stats(validated, new_positions)


def filter_bbox(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out vectors located outside the configured bounding box.

    Vectors with missing coordinates are kept so that validation can still count them.
    """
    filtered = ingest.filter_bbox(Archive(spark, data_dir).vectors, settings.box)
    return filtered.select("vector_id", *OBSERVATION_KEY, "longitude", "latitude")


def validate_vectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store valid vectors, quarantine the rest, and return each vector's validation result.

    ``reason`` names the first failed check and is null for valid vectors. Rejected vectors are
    quarantined unmodified for later inspection.
    """
    archive = Archive(spark, data_dir)
    valid, rejected = jobs.quarantine_vectors(
        archive.working_store(), archive.vectors, settings.box
    )
    combined = valid.unionByName(
        rejected.withColumn("callsign", clean_callsign()), allowMissingColumns=True
    )
    return combined.select("vector_id", "icao24", "callsign", "reason")


def normalize_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize valid vectors to the stored position format.

    This step runs before deduplication, so the result may contain duplicates.
    """
    valid = ingest.usable_vectors(Archive(spark, data_dir).vectors, settings.box)
    return ingest.normalize_positions(valid, "vector_id")


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations, keeping the first arrival and counting its copies and corrections.

    Feeds resend a vector until the aircraft reports again. The correction count shows how many updates
    first-write-wins deduplication discards.
    """
    return ingest.dedupe_observations(Archive(spark, data_dir).vectors)


def unseen_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the observation keys in the backlog that are missing from the stored positions.

    This is a dry run of ``append_positions``: it returns the keys to be inserted and writes nothing.
    """
    archive = Archive(spark, data_dir)
    incoming_keys = (
        ingest.usable_vectors(archive.vectors, settings.box)
        .select(*OBSERVATION_KEY)
        .distinct()
    )
    return keys.unseen_rows(incoming_keys, archive.positions, OBSERVATION_KEY)


def append_positions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append a backlog of typed vectors to the stored positions and return the inserted rows.

    Use this to backfill after an outage. Existing rows are never updated, and vectors of any age are accepted.
    """
    archive = Archive(spark, data_dir)
    inserted = jobs.append_vectors(
        archive.working_store("positions"), archive.vectors, settings.box
    )
    return inserted.select(*OBSERVATION.names, "vector_id")


def upsert_aircraft_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert each aircraft's last known position from the state vectors.

    Only a strictly newer observation replaces the state, so late-arriving data is safe. ``action`` indicates
    whether each row was inserted, updated or unchanged.
    """
    archive = Archive(spark, data_dir)
    return jobs.upsert_aircraft_state(
        archive.working_store(), archive.vectors, settings.box, archive.positions
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, empty, rate-limited and failed polls, and the credits used, per feed and day.

    Use this to identify feeds that waste their API quota.
    """
    return feeds.feed_health(Archive(spark, data_dir).polls)


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive failed polls with its recovery time.

    Use this to distinguish missing data from periods with no traffic.
    """
    return feeds.feed_outages(Archive(spark, data_dir).polls)


def vector_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count data quality issues in the raw vectors by arrival hour and position source.

    The late count shows whether the detector's lookback window is long enough. The other counts show how
    much data the filters drop.
    """
    return feeds.vector_quality(Archive(spark, data_dir).vectors, settings)


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to estimate the heavy hitters: addresses that send at least 0.1% of all vectors.

    These are usually relays or misconfigured transponders.
    """
    return sketches.heavy_hitter_addresses(Archive(spark, data_dir).vectors)
