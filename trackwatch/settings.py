"""Threshold and time window settings shared by all jobs and services."""

from __future__ import annotations

from dataclasses import dataclass, fields


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive bounds of the monitored airspace, in degrees. Defaults to the US Northeast corridor."""

    west: float = -78.0
    south: float = 38.0
    east: float = -70.0
    north: float = 43.0

    def __post_init__(self) -> None:
        if not (self.west <= self.east and self.south <= self.north):
            raise ValueError(f"{self} is empty")


@dataclass(frozen=True)
class Settings:
    """Pipeline settings. Durations are in seconds; those left as ``None`` are derived from the poll interval.

    Attributes:
        box: Bounding box outside which state vectors are rejected.
        poll_interval: How often each feed is polled.
        cycle_interval: How often the detector runs and the board is refreshed.
        threshold: Implied acceleration in m/s^2 above which a speed change is an anomaly.
        max_gap: Maximum time between two observations for them to be compared. Default: 2.5 poll intervals.
        lookback: Lookback window of a detector cycle. Default: ``max_gap`` plus one minute.
        active_window: Inactivity timeout for removing an aircraft from the board. Default: 3 poll intervals.
        flag_lifetime: How long an aircraft stays flagged after an anomaly.
        retention: Age at which history is pruned.
        prune_interval: How often the ingest service prunes history.
    """

    box: BoundingBox = BoundingBox()
    poll_interval: float = 10
    cycle_interval: float = 10
    threshold: float = 2.0
    max_gap: float | None = None
    lookback: float | None = None
    active_window: float | None = None
    flag_lifetime: float = 300
    retention: float = 24 * 3600
    prune_interval: float = 3600

    def __post_init__(self) -> None:
        self._default("max_gap", 2.5 * self.poll_interval)
        self._default("lookback", self.max_gap + 60)
        self._default("active_window", 3 * self.poll_interval)
        for field in fields(self):
            if field.name != "box" and not getattr(self, field.name) >= 0:
                raise ValueError(f"{field.name} must not be negative")
        if not (self.poll_interval and self.cycle_interval):
            raise ValueError("poll_interval and cycle_interval must be positive")

    def _default(self, name: str, value: float) -> None:
        if getattr(self, name) is None:
            object.__setattr__(self, name, value)


DEFAULTS = Settings()
