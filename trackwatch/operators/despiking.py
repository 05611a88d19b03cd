"""Filter out implausible speed readings (spikes).

Each reading is compared with the last one kept, so the result can depend on a whole day of earlier
readings. Slices are still processed in parallel, in three steps:

1. Each slice computes its exit state (the last reading kept) for every possible entry state.
   Nearly all give the same exit as a cold start, so only that default transition and the exceptions are emitted.
2. These few transitions are followed from slice to slice per aircraft to resolve the actual entry states.
3. Each slice is filtered starting from its resolved entry state.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from trackwatch.functions.numbers import is_finite
from trackwatch.operators.groups import map_groups, to_epoch_micros
from trackwatch.operators.sequences import OWN, SLICE, slices_with_carryover
from trackwatch.schemas import DOUBLE, LONG, OBSERVATION_KEY, STRING, TIMESTAMP, record
from trackwatch.settings import DEFAULTS, Settings

# Means "no reading kept in the carryover window before the slice", and sorts after every real timestamp.
_NO_ROW_SENTINEL = 2**63 - 1
_COMPARISON_BATCH_SIZE = 2**20


def find_spikes(positions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the readings to drop, each with the ``kept_contact`` and ``kept_velocity`` it conflicts with.

    Positions without a finite speed are ignored, so they are never dropped.
    """
    group_keys = ["icao24", SLICE]
    limits = (settings.threshold, settings.max_gap)
    readings = positions.filter(is_finite("velocity")).select(
        "id", *OBSERVATION_KEY, "velocity"
    )
    sliced = slices_with_carryover(
        readings, settings.max_gap, partial(_find_unresolved_rows, limits)
    )
    entry_schema = record(**{"icao24": STRING, SLICE: LONG, "entry": LONG})
    transitions = map_groups(
        sliced,
        group_keys,
        ["last_contact"],
        partial(_build_slice_transitions, limits),
        record(entry_schema, exit=LONG),
    )
    entries = map_groups(
        transitions, ["icao24"], [SLICE, "entry"], _resolve_slice_entries, entry_schema
    )
    return map_groups(
        sliced.join(entries, group_keys, "left"),
        group_keys,
        ["last_contact"],
        partial(_find_dropped_rows, limits, readings.columns),
        record(readings.schema, kept_contact=TIMESTAMP, kept_velocity=DOUBLE),
    )


def _find_next_compatible(
    limits: tuple[float, float], rows: pa.Table, bounds: np.ndarray
) -> np.ndarray:
    """For each row, return the index of the next compatible row in its group, or its own index if there is none."""
    threshold, max_gap = limits
    times = to_epoch_micros(rows["last_contact"])
    speeds = rows["velocity"].to_numpy()
    last_in_group = np.repeat(bounds[1:] - 1, np.diff(bounds))
    successors = np.arange(len(rows))
    pending = np.flatnonzero(successors < last_in_group)
    offset = 0
    window_size = 1
    while len(pending):
        current = pending[:, None]
        candidates = np.minimum(
            current + offset + np.arange(1, window_size + 1), last_in_group[current]
        )
        gaps = (times[candidates] - times[current]) / 1e6
        with np.errstate(over="ignore"):
            is_compatible = (gaps > max_gap) | (
                np.abs(speeds[candidates] - speeds[current]) / gaps <= threshold
            )
        found = is_compatible.any(axis=1)
        successors[pending[found]] = candidates[
            found, is_compatible[found].argmax(axis=1)
        ]
        pending = pending[~found & (candidates[:, -1] < last_in_group[pending])]
        offset += window_size
        window_size = min(
            2 * window_size, 1 + _COMPARISON_BATCH_SIZE // (1 + len(pending))
        )
    return successors


def _find_unresolved_rows(
    limits: tuple[float, float], rows: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Return the rows with no compatible successor in their slice. Only these can be its last kept reading."""
    return rows.filter(
        _find_next_compatible(limits, rows, bounds) == np.arange(len(rows))
    )


def _first_own_rows(in_slice: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    prev_in_slice = np.roll(in_slice, 1)
    prev_in_slice[bounds[:-1]] = False
    return in_slice & ~prev_in_slice


def _group_max(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the group maximum for each row."""
    return np.repeat(np.maximum.reduceat(values, bounds[:-1]), np.diff(bounds))


def _build_slice_transitions(
    limits: tuple[float, float], rows: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Compute each slice's last kept reading (``exit``) for a cold start, and for each ``entry`` that changes it."""
    in_slice = rows[OWN].to_numpy()
    times = to_epoch_micros(rows["last_contact"])
    exit_rows = _find_next_compatible(limits, rows, bounds)
    is_entry_candidate = ~in_slice & (
        in_slice[exit_rows] | (exit_rows == np.arange(len(rows)))
    )
    while not np.array_equal(next_exit_rows := exit_rows[exit_rows], exit_rows):
        exit_rows = next_exit_rows
    is_slice_start = _first_own_rows(in_slice, bounds)
    default_exit = _group_max(np.where(is_slice_start, exit_rows, -1), bounds)
    should_emit = is_slice_start | (
        is_entry_candidate & (default_exit >= 0) & (exit_rows != default_exit)
    )
    transitions = rows.select(["icao24", SLICE]).append_column(
        "entry", pa.array(np.where(in_slice, _NO_ROW_SENTINEL, times))
    )
    return transitions.append_column("exit", pa.array(times[exit_rows])).filter(
        should_emit
    )


def _resolve_slice_entries(links: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Resolve each slice's entry state, which is the exit state of the aircraft's previous slice."""
    slices, entries, exits = (
        links[name].to_numpy().tolist() for name in (SLICE, "entry", "exit")
    )
    selected_rows, resolved_entries = [], []
    for start, end in pairwise(bounds):
        last_kept = _NO_ROW_SENTINEL
        last_resolved_slice = None
        for row in range(start, end):
            if slices[row] != last_resolved_slice and entries[row] in (
                last_kept,
                _NO_ROW_SENTINEL,
            ):
                selected_rows.append(row)
                resolved_entries.append(last_kept)
                last_kept = exits[row]
                last_resolved_slice = slices[row]
    return (
        links.select(["icao24", SLICE])
        .take(selected_rows)
        .append_column("entry", pa.array(resolved_entries))
    )


def _find_dropped_rows(
    limits: tuple[float, float], columns: list[str], rows: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Return the rows skipped by the chain of kept readings from each slice's entry, using pointer doubling."""
    in_slice = rows[OWN].to_numpy()
    is_entry = (
        to_epoch_micros(rows["last_contact"])
        == rows["entry"].fill_null(_NO_ROW_SENTINEL).to_numpy()
    )
    is_kept = np.where(
        _group_max(is_entry, bounds), is_entry, _first_own_rows(in_slice, bounds)
    )
    successors = _find_next_compatible(limits, rows, bounds)
    while not is_kept[reached := successors[is_kept]].all():
        is_kept[reached] = True
        successors = successors[successors]
    last_kept = pa.array(
        np.maximum.accumulate(np.where(is_kept, np.arange(len(rows)), 0))
    )
    annotated = rows.select(columns).append_column(
        "kept_contact", rows["last_contact"].take(last_kept)
    )
    return annotated.append_column(
        "kept_velocity", rows["velocity"].take(last_kept)
    ).filter(in_slice & ~is_kept)
