"""Validate, normalize and deduplicate raw state vectors into airborne positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    expr,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from trackwatch.functions.geo import in_box
from trackwatch.functions.text import clean_callsign
from trackwatch.functions.times import gap_seconds
from trackwatch.operators.keys import first_per_key, last_per_key
from trackwatch.schemas import OBSERVATION, OBSERVATION_KEY
from trackwatch.settings import DEFAULTS, BoundingBox

MAX_ADDRESS_LENGTH = 10
MAX_CALLSIGN_LENGTH = 20

# Sort columns that define arrival order, for typed vectors and for vectors extracted from poll responses.
VECTOR_ARRIVAL_ORDER = ("poll_time", "vector_id")
POLL_ARRIVAL_ORDER = ("poll_time", "poll_id", "pos")


def has_key() -> Column:
    """Return whether a vector has a non-empty ``icao24`` and a ``last_contact``. Never null."""
    return expr("icao24 IS NOT NULL AND icao24 != '' AND last_contact IS NOT NULL")


def is_late(lookback: float) -> Column:
    """Return whether a vector arrived more than ``lookback`` seconds after its event time."""
    return gap_seconds("last_contact", "poll_time") > lookback


def filter_bbox(vectors: DataFrame, box: BoundingBox = DEFAULTS.box) -> DataFrame:
    """Drop vectors outside the bounding box. Vectors with null coordinates pass through to validation."""
    return vectors.filter(isnull("longitude") | isnull("latitude") | in_box(box))


def rejection_reason(box: BoundingBox = DEFAULTS.box) -> Column:
    """Return the first validation rule that a vector fails, or null if it is valid.

    Ground traffic is rejected because taxiing would add too much noise for the detector. Null speeds are allowed.
    """
    has_invalid_value = (
        (length("icao24") > MAX_ADDRESS_LENGTH)
        | (
            (length("callsign") > MAX_CALLSIGN_LENGTH)
            & (length(clean_callsign()) > MAX_CALLSIGN_LENGTH)
        )
        | expr("abs(velocity) >= double('inf') OR abs(heading) >= double('inf')")
    )
    return (
        when(~has_key(), "no_key")
        .when(isnull("longitude") | isnull("latitude"), "no_position")
        .when(~in_box(box), "outside_box")
        .when(col("on_ground"), "on_ground")
        .when(has_invalid_value, "bad_value")
    )


def usable_vectors(vectors: DataFrame, box: BoundingBox = DEFAULTS.box) -> DataFrame:
    """Return the vectors that pass validation. The key and box checks are repeated for predicate pushdown."""
    return vectors.filter(has_key() & in_box(box) & rejection_reason(box).isNull())


def normalize_positions(vectors: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the observation columns plus ``extra_cols``, and clean the callsign."""
    return vectors.select(*OBSERVATION.names, *extra_cols).withColumn(
        "callsign", clean_callsign()
    )


def keep_first_arrivals(
    vectors: DataFrame, arrival_order: Sequence[str] = VECTOR_ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate by observation key, keeping the earliest arrival. Later corrections are ignored."""
    # Spark sorts by the key, and timestamps are cheaper to compare than address strings.
    return first_per_key(vectors, ["last_contact", "icao24"], arrival_order)


def positions_from_vectors(
    vectors: DataFrame, box: BoundingBox = DEFAULTS.box
) -> DataFrame:
    """Return one position per observation, from its first valid vector."""
    return keep_first_arrivals(
        normalize_positions(usable_vectors(vectors, box), *VECTOR_ARRIVAL_ORDER)
    )


def validate_polled_vectors(
    vectors: DataFrame,
    box: BoundingBox = DEFAULTS.box,
    lineage_cols: Sequence[str] = ("feed_id", *POLL_ARRIVAL_ORDER),
) -> DataFrame:
    """Normalize the output of ``parse_state_vectors``, retain ``lineage_cols``, and flag valid rows as ``kept``."""
    validated = vectors.withColumn(
        "kept", col("well_formed") & rejection_reason(box).isNull()
    )
    return normalize_positions(validated, *lineage_cols, "kept")


def positions_from_files(validated: DataFrame) -> DataFrame:
    """Return the first valid position per observation from saved responses. Files without a timestamp sort last."""
    valid_vectors = validated.filter("kept").withColumnRenamed(
        "response_time", "poll_time"
    )
    flagged = valid_vectors.withColumn("undated", isnull("poll_time"))
    return keep_first_arrivals(
        flagged, ["undated", "poll_time", "source_file", "pos"]
    ).drop("undated")


def positions_from_polls(validated: DataFrame) -> DataFrame:
    """Return the first valid position per observation from the output of ``validate_polled_vectors``."""
    return keep_first_arrivals(
        validated.filter("kept").drop("kept", "feed_id"), POLL_ARRIVAL_ORDER
    )


def ingest_stats(validated: DataFrame, inserted: DataFrame) -> DataFrame:
    """Count the vectors ``fetched`` and ``kept`` and the positions ``inserted`` per poll.

    Each delivery of a poll has exactly one first element, so dividing by the number of first elements
    corrects for duplicate deliveries without shuffling the vectors.
    """
    delivery_count = "count_if(pos IS NULL OR pos = 0)"
    poll_counts = validated.groupBy("poll_id", "feed_id", "poll_time").agg(
        expr(f"count(pos) div {delivery_count}").alias("fetched"),
        expr(f"count_if(kept) div {delivery_count}").alias("kept"),
    )
    insert_counts = inserted.groupBy("poll_id").agg(count("*").alias("inserted"))
    return poll_counts.join(insert_counts, "poll_id", "left").fillna(0, "inserted")


def dedupe_observations(vectors: DataFrame) -> DataFrame:
    """Return the first vector per observation, with counts of all copies and of those with a different speed.

    Copies are pre-aggregated by reported speed, so no task processes all copies of one observation.
    """
    value_cols = [*VECTOR_ARRIVAL_ORDER, "velocity", "longitude", "latitude"]
    received = (
        vectors.filter(has_key()).select(*OBSERVATION_KEY, *value_cols).distinct()
    )
    per_speed = received.groupBy(*OBSERVATION_KEY, "velocity").agg(
        F.min(struct(*value_cols)).alias("first"),
        count("*").alias("copies"),
        F.max("poll_time").alias("last_poll_time"),
    )
    observations = per_speed.groupBy(*OBSERVATION_KEY).agg(
        F.min("first").alias("first"),
        F.sum("copies").alias("copies"),
        (F.sum("copies") - min_by("copies", "first")).alias("corrections"),
        F.max("last_poll_time").alias("last_poll_time"),
    )
    first_arrival_cols = [
        f"first.{name}"
        for name in ("vector_id", "poll_time", "velocity", "longitude", "latitude")
    ]
    return observations.select(
        *OBSERVATION_KEY, *first_arrival_cols, "copies", "corrections", "last_poll_time"
    )


def latest_vectors(vectors: DataFrame, box: BoundingBox = DEFAULTS.box) -> DataFrame:
    """Return the latest valid observation per aircraft, breaking ties by earliest arrival."""
    valid_vectors = normalize_positions(
        usable_vectors(vectors, box), *VECTOR_ARRIVAL_ORDER
    )
    with_age = valid_vectors.withColumn("age", -unix_micros("last_contact"))
    return first_per_key(with_age, ["icao24"], ["age", *VECTOR_ARRIVAL_ORDER]).select(
        *OBSERVATION.names
    )


def merge_aircraft_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the last known position per aircraft, recording the ``action`` taken.

    An update applies only if it is strictly newer, so late-arriving data cannot overwrite more recent state.
    """
    combined = state.withColumn("known", lit(True)).unionByName(
        updates.withColumn("known", lit(False))
    )
    merged = combined.groupBy("icao24").agg(
        max_by(struct("*"), struct("last_contact", "known")).alias("winner"),
        bool_or("known").alias("known"),
    )
    action = (
        when(col("winner.known"), "unchanged")
        .when(col("known"), "updated")
        .otherwise("inserted")
    )
    return merged.select(
        *(f"winner.{name}" for name in OBSERVATION.names), action.alias("action")
    )


def last_known_positions(positions: DataFrame) -> DataFrame:
    """Return the latest row per aircraft, including any null values."""
    return last_per_key(positions, ["icao24"], ["last_contact"])
