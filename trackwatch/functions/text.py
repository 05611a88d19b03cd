"""Callsign normalisation and anomaly message formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, format_string, lit, nullif, regexp_replace

from trackwatch.functions.numbers import format_decimal

# Unicode whitespace and the four ASCII separators. The lookbehind only lets a trailing match begin at
# the start of a run, which keeps matching linear on strings with long runs of whitespace.
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_OUTER_WHITESPACE = rf"\A{_WHITESPACE}++|(?<!{_WHITESPACE}){_WHITESPACE}++\z"


def clean_callsign(callsign: Column | str = "callsign") -> Column:
    """Trim the whitespace that feeds pad callsigns with. Returns null if the result is empty."""
    return nullif(regexp_replace(callsign, _OUTER_WHITESPACE, ""), lit(""))


def display_callsign() -> Column:
    """Return ``callsign`` for display, falling back to UNKNOWN if it is null or empty."""
    return expr("coalesce(nullif(callsign, ''), 'UNKNOWN')")


def anomaly_summary() -> Column:
    """Format a one-sentence summary of an event's ``implied_accel``, ``time_gap_seconds`` and ``threshold``."""
    return format_string(
        "Implied acceleration %s m/s² over %ss exceeds the %s m/s² threshold",
        format_decimal("implied_accel", 1),
        format_decimal("time_gap_seconds", 0),
        format_decimal("threshold", 1),
    )


def alert_line() -> Column:
    """Format the alert line for an event. Requires a ``summary`` column."""
    return format_string(
        "[ANOMALY] %s (%s): %s", display_callsign(), "icao24", "summary"
    )
