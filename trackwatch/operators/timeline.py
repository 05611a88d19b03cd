"""Board state at every refresh over the full history.

The refreshes at which an aircraft is active or flagged are encoded as bitmasks, in blocks of sixty.
Map-side aggregation can then reduce an aircraft's rows to one bitmask per block before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, expr, struct

from trackwatch.functions.numbers import sequence_or_null
from trackwatch.functions.times import (
    floor_div,
    next_period_number,
    period_number,
    period_start,
    add_seconds,
)
from trackwatch.operators.keys import unseen_rows
from trackwatch.schemas import DISPLAYED_ALERT
from trackwatch.settings import DEFAULTS, Settings

_REFRESHES_PER_BLOCK = 60


def with_refresh_range(
    df: DataFrame, time_col: str, lifetime: float, interval: float
) -> DataFrame:
    """Add the indices of the ``first`` and ``last`` refresh within ``lifetime`` seconds after ``time_col``."""
    return df.withColumns(
        {
            "first": next_period_number(time_col, interval),
            "last": period_number(add_seconds(time_col, lifetime), interval),
        }
    )


def _explode_to_blocks(df: DataFrame) -> DataFrame:
    """Explode each row into the blocks covering refreshes ``first`` through ``last + 1``."""
    blocks = sequence_or_null(
        floor_div(col("first"), _REFRESHES_PER_BLOCK),
        floor_div(col("last") + 1, _REFRESHES_PER_BLOCK),
    )
    return df.withColumn("block", explode(blocks))


def _refresh_bitmask(delay: int = 0) -> Column:
    """Encode the row's refresh range, shifted later by ``delay`` refreshes, as a bitmask within its block."""

    def bit_sql(refresh: str) -> str:
        return f"shiftleft(1L, int(least(greatest({refresh} + {delay} - block * {_REFRESHES_PER_BLOCK}, 0), {_REFRESHES_PER_BLOCK})))"

    return expr(f"{bit_sql('last + 1')} - {bit_sql('first')}")


def _explode_set_bits(blocks: DataFrame, bitmask: str) -> DataFrame:
    """Return one row per set bit, with its ``offset`` in the block and its ``refresh`` index."""
    return (
        blocks.filter(f"({bitmask}) != 0")
        .withColumn("offset", expr(f"explode(sequence(0, {_REFRESHES_PER_BLOCK - 1}))"))
        .filter(f"getbit({bitmask}, offset) = 1")
        .withColumn("refresh", expr(f"block * {_REFRESHES_PER_BLOCK} + offset"))
    )


def _build_activity_bitmasks(positions: DataFrame, settings: Settings) -> DataFrame:
    active_ranges = with_refresh_range(
        positions, "last_contact", settings.active_window, settings.cycle_interval
    )
    return (
        _explode_to_blocks(active_ranges)
        .groupBy("icao24", "block")
        .agg(
            bit_or(_refresh_bitmask()).alias("active"),
            bit_or(_refresh_bitmask(delay=1)).alias("was_active"),
        )
    )


def board_timeline(
    positions: DataFrame, events: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active, flagged, entering and departing aircraft per refresh, omitting refreshes with none."""
    flag_masks = (
        _explode_to_blocks(
            with_refresh_range(
                events, "detected_at", settings.flag_lifetime, settings.cycle_interval
            )
        )
        .groupBy("icao24", "block")
        .agg(bit_or(_refresh_bitmask()).alias("flagged"))
    )
    aircraft_masks = _build_activity_bitmasks(positions, settings).join(
        flag_masks, ["icao24", "block"], "left"
    )
    metric_exprs = {
        "active": "active",
        "flagged": "active & coalesce(flagged, 0)",
        "entered": "active & ~was_active",
        "departed": "was_active & ~active",
    }
    return (
        _explode_set_bits(aircraft_masks, "active | was_active")
        .groupBy(
            period_start(col("refresh"), settings.cycle_interval).alias("refresh_time")
        )
        .agg(
            *(
                expr(f"sum(getbit({bitmask}, offset))").alias(name)
                for name, bitmask in metric_exprs.items()
            )
        )
    )


def announcements(
    positions: DataFrame,
    events: DataFrame,
    shown_alerts: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the alerts a viewer announces: the latest anomaly on the board at each refresh, each at most once.

    The selection at a refresh does not depend on earlier announcements, so all refreshes are evaluated
    together and each alert is announced at the first refresh that selects it.
    """
    candidates = (
        with_refresh_range(
            events, "detected_at", settings.flag_lifetime, settings.cycle_interval
        )
        .groupBy("icao24", "first")
        .agg(F.max("detected_at").alias("detected_at"), F.max("last").alias("last"))
    )
    flag_masks = _explode_to_blocks(candidates).withColumn(
        "flagged", _refresh_bitmask()
    )
    visible_alerts = _explode_set_bits(
        flag_masks.join(
            _build_activity_bitmasks(positions, settings), ["icao24", "block"]
        ),
        "flagged & active",
    )
    latest_per_refresh = visible_alerts.groupBy("refresh").agg(
        F.max(struct("detected_at", "icao24")).alias("pick")
    )
    first_announcements = latest_per_refresh.groupBy(
        "pick.icao24", "pick.detected_at"
    ).agg(period_start(F.min("refresh"), settings.cycle_interval).alias("announced_at"))
    new_alerts = unseen_rows(
        first_announcements, shown_alerts.distinct(), DISPLAYED_ALERT.names
    )
    return new_alerts.select("announced_at", *DISPLAYED_ALERT.names)
