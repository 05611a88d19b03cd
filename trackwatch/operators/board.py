"""Build the flight board: active aircraft with their sectors and recent speed anomalies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from trackwatch.functions.numbers import format_decimal, is_finite
from trackwatch.functions.text import display_callsign
from trackwatch.functions.times import timestamp_literal
from trackwatch.operators.detection import explain_anomalies, filter_recent
from trackwatch.operators.ingest import last_known_positions
from trackwatch.operators.keys import last_per_key, unseen_rows
from trackwatch.operators.spatial import SectorIndex
from trackwatch.schemas import BOARD, ANOMALY_DETAILS, OBSERVATION, DISPLAYED_ALERT
from trackwatch.settings import DEFAULTS, Settings


def latest_positions(
    positions: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest position of each aircraft observed within the active window."""
    recent = filter_recent(positions, "last_contact", as_of, settings.active_window)
    return last_known_positions(recent.select(*OBSERVATION.names))


def latest_anomalies(
    events: DataFrame, as_of: datetime, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest event for each aircraft within the flag lifetime.

    All events from one cycle share the same ``detected_at``, so ties are broken by the latest ``last_contact``.
    """
    recent = filter_recent(events, "detected_at", as_of, settings.flag_lifetime)
    return last_per_key(recent.drop("id"), ["icao24"], ["detected_at", "last_contact"])


def attach_anomalies(aircraft: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Left-join the stored evidence to each aircraft and add ``is_anomaly``. Unmatched events are dropped."""
    details = explain_anomalies(anomalies).select("icao24", *ANOMALY_DETAILS.names)
    joined = aircraft.withColumn("callsign", display_callsign()).join(
        details, "icao24", "left"
    )
    return joined.select(
        *aircraft.columns,
        isnotnull("detected_at").alias("is_anomaly"),
        *ANOMALY_DETAILS.names,
    )


def active_flights(
    positions: DataFrame,
    events: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the flight board without its sector columns."""
    aircraft = latest_positions(positions, as_of, settings)
    return attach_anomalies(aircraft, latest_anomalies(events, as_of, settings))


def past_flights(
    positions: DataFrame,
    events: DataFrame,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return a point-in-time snapshot of ``active_flights``, excluding rows later than ``as_of``."""
    positions = positions.filter(col("last_contact") <= timestamp_literal(as_of))
    return active_flights(
        positions,
        events.filter(col("detected_at") <= timestamp_literal(as_of)),
        as_of,
        settings,
    )


def flight_board(
    positions: DataFrame,
    events: DataFrame,
    sectors: SectorIndex,
    as_of: datetime,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return one row per active aircraft with its latest position, sector and latest unexpired anomaly."""
    return sectors.classify(active_flights(positions, events, as_of, settings)).select(
        *BOARD.names
    )


def newest_anomaly(board: DataFrame) -> DataFrame:
    """Return the aircraft with the most recently detected anomaly, if any. Ties go to the highest ``icao24``."""
    return (
        board.filter("is_anomaly").orderBy(desc("detected_at"), desc("icao24")).limit(1)
    )


def unannounced_anomaly(board: DataFrame, displayed_alerts: DataFrame) -> DataFrame:
    """Return the latest anomaly unless it has already been displayed. Never falls back to the next one."""
    return unseen_rows(newest_anomaly(board), displayed_alerts, DISPLAYED_ALERT.names)


def board_summary(board: DataFrame) -> DataFrame:
    """Aggregate the board into one row: active and flagged aircraft counts, and the latest anomaly."""
    anomaly = struct(
        "detected_at", "icao24", concat_ws(" — ", "callsign", "summary").alias("text")
    )
    totals = board.agg(
        count("*").alias("active"),
        count_if("is_anomaly").alias("flagged"),
        F.max(when(col("is_anomaly"), anomaly)).alias("newest"),
    )
    anomaly_exprs = (
        f"newest.{name} AS newest_{name}" for name in ("icao24", "detected_at", "text")
    )
    return totals.selectExpr("active", "flagged", *anomaly_exprs)


def board_changes(old_board: DataFrame, new_board: DataFrame) -> DataFrame:
    """Diff two boards, labelling each aircraft as entered, retained or departed, with its old and new flags."""
    before = old_board.select("icao24", col("is_anomaly").alias("was_flagged"))
    after = new_board.select("icao24", col("is_anomaly").alias("is_flagged"))
    change = when(isnull("was_flagged"), "entered").when(
        isnull("is_flagged"), "departed"
    )
    joined = before.join(after, "icao24", "full")
    return joined.select(
        "icao24",
        change.otherwise("retained").alias("change"),
        "was_flagged",
        "is_flagged",
    )


def _format_quantity(column: str, unit: str, decimals: int = 1) -> Column:
    return when(
        is_finite(column),
        concat(format_decimal(column, decimals, ties_away=True), lit(unit)),
    )


def flight_report(board: DataFrame) -> DataFrame:
    """Format the board as text with units. Missing values are shown as N/A, and ties round away from zero."""
    unknown = lit("N/A")
    sector = when(
        col("sector_name") != "", format_string("%s (%s)", "sector_name", "sector_code")
    )
    evidence = {
        "speed_before": _format_quantity("prev_velocity", " m/s"),
        "speed_after": _format_quantity("new_velocity", " m/s"),
        "speed_change": concat(
            _format_quantity("delta_v", " m/s in "),
            _format_quantity("time_gap_seconds", "s", 0),
        ),
        "acceleration": _format_quantity("implied_accel", " m/s²"),
        "threshold": _format_quantity("threshold", " m/s²"),
    }
    return board.select(
        "icao24",
        "callsign",
        coalesce(_format_quantity("velocity", " m/s"), unknown).alias("speed"),
        coalesce(_format_quantity("heading", "°"), unknown).alias("heading"),
        sector.otherwise("En route").alias("sector"),
        *(
            when(col("is_anomaly"), coalesce(text, unknown)).alias(name)
            for name, text in evidence.items()
        ),
    )
