"""Feed monitoring reports: failed polls, outages and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
)

from trackwatch.functions.numbers import is_finite
from trackwatch.functions.text import clean_callsign
from trackwatch.functions.times import HOUR, floor_time, gap_seconds, utc_day
from trackwatch.operators.ingest import has_key, is_late
from trackwatch.operators.sequences import Measure, Runs
from trackwatch.settings import DEFAULTS, Settings
from trackwatch.sources.snapshots import parse_polls

# API credits the provider charges per request for a bounding box of the default size.
CREDITS_PER_POLL = 2


def _classify_polls(polls: DataFrame) -> DataFrame:
    """Return one status row per poll. Response bodies are parsed before deduplication to avoid shuffling them."""
    return (
        parse_polls(polls)
        .select(
            "poll_id",
            "feed_id",
            "poll_time",
            "good",
            coalesce(array_size("states"), lit(0)).alias("vectors"),
            col("http_status").eqNullSafe(429).alias("rate_limited"),
        )
        .distinct()
    )


def feed_health(
    polls: DataFrame, credits_per_poll: int = CREDITS_PER_POLL
) -> DataFrame:
    """Count successful, empty, rate-limited and failed polls, and credits spent, per feed and UTC day."""
    return (
        _classify_polls(polls)
        .groupBy("feed_id", utc_day("poll_time").alias("day"))
        .agg(
            count("*").alias("polls"),
            count_if("good").alias("good"),
            expr("count_if(good AND vectors = 0)").alias("empty"),
            count_if("rate_limited").alias("rate_limited"),
            expr("count_if(NOT good AND NOT rate_limited)").alias("failed"),
            F.sum("vectors").alias("vectors"),
            (count("*") * credits_per_poll).alias("credits"),
        )
    )


def feed_outages(polls: DataFrame) -> DataFrame:
    """Return each run of consecutive failed polls per feed, with its recovery time."""
    runs = Runs(
        same=["good"], key="feed_id", time="poll_time", ties=["poll_id"]
    ).summarise(
        _classify_polls(polls),
        first=Measure(F.min, struct("poll_time", "poll_id")),
        rate_limited=Measure(F.sum, col("rate_limited").cast("long")),
    )
    return runs.filter("NOT good").select(
        col("first.poll_id").alias("first_poll_id"),
        "feed_id",
        "started_at",
        col("size").alias("failed_polls"),
        "rate_limited",
        col("next_started_at").alias("recovered_at"),
    )


def vector_quality(vectors: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the vectors with each data quality issue, per arrival hour and position source."""
    quality_checks = {
        "no_key": ~has_key(),
        "no_position": ~(is_finite("longitude") & is_finite("latitude")),
        "no_speed": ~is_finite("velocity"),
        "no_callsign": clean_callsign().isNull(),
        "grounded": col("on_ground"),
        "stale_fix": gap_seconds("time_position", "last_contact") > settings.max_gap,
        "early": col("last_contact") > col("poll_time"),
        "late": is_late(settings.lookback),
    }
    flagged = vectors.select(
        "vector_id",
        floor_time("poll_time", HOUR).alias("hour_start"),
        "position_source",
        *(condition.alias(name) for name, condition in quality_checks.items()),
    )
    return (
        flagged.distinct()
        .groupBy("hour_start", "position_source")
        .agg(
            count("*").alias("vectors"),
            *(count_if(name).alias(name) for name in quality_checks),
        )
    )
