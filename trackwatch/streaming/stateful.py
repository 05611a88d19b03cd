"""Anomaly detection as a stateful streaming transformation, for sinks other than store tables."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trackwatch.functions.times import (
    gap_seconds,
    seconds_to_micros,
    period_number,
    watermark_time,
)
from trackwatch.operators.detection import build_evidence
from trackwatch.operators.ingest import (
    VECTOR_ARRIVAL_ORDER,
    is_late,
    normalize_positions,
    usable_vectors,
)
from trackwatch.operators.sequences import SLICE, overlapping_slices, get_slice_seconds
from trackwatch.settings import DEFAULTS, Settings

_NUMPY_DTYPES = {"string": object, "long": np.int64, "double": np.float64}
_READING_FIELDS = {
    "time": "long",
    "arrival": "long",
    "vector_id": "long",
    "velocity": "double",
    "callsign": "string",
}
_KEYED_READING_FIELDS = {"icao24": "string", **_READING_FIELDS}
_DETECTION_FIELDS = {
    "icao24": "string",
    "callsign": "string",
    "prev_velocity": "double",
    "new_velocity": "double",
    "prev_contact": "long",
    "last_contact": "long",
    "detected_at": "long",
}
AIRCRAFT_PER_BUCKET = 4000

# Columnar data: maps column names to arrays of equal length.
Readings = dict[str, np.ndarray]


def estimate_bucket_count(
    vectors: DataFrame, aircraft_per_lane: int = AIRCRAFT_PER_BUCKET
) -> int:
    """Estimate ``lanes`` from recorded vectors, targeting ``aircraft_per_lane`` per bucket in the busiest slice."""
    slices = vectors.groupBy(period_number("last_contact", get_slice_seconds(vectors)))
    peak_aircraft = (
        slices.agg(approx_count_distinct("icao24").alias("aircraft"))
        .agg(F.max("aircraft"))
        .first()[0]
    )
    return math.ceil((peak_aircraft or 1) / aircraft_per_lane)


def detect_in_stream(
    vectors: DataFrame, settings: Settings = DEFAULTS, lanes: int | None = None
) -> DataFrame:
    """Detect anomalies in a stream of vectors ordered by arrival, emitting events without waiting for a cycle.

    A vector that arrives within the lookback is inserted into its track by event time and compared with
    the previous and next readings. An observation is flagged at most once, at the ``poll_time`` that
    completes the pair.

    State is keyed by aircraft and time slice. It holds only the readings needed to evaluate later vectors, and
    expires with them. Serializing a state row to Python and back takes milliseconds, far longer than processing one
    aircraft's readings. For heavy traffic, set ``lanes`` (see ``estimate_bucket_count``) to hash aircraft into that
    many buckets per slice, each with one state row; the output is the same. Neither the bucket count nor the slice
    width may change for an existing checkpoint.
    """
    on_time = usable_vectors(vectors, settings.box).where(~is_late(settings.lookback))
    micros_columns = {
        "time": unix_micros("last_contact"),
        "arrival": unix_micros("poll_time"),
    }
    normalized = (
        normalize_positions(on_time, *VECTOR_ARRIVAL_ORDER)
        .withColumns(micros_columns)
        .select(*_KEYED_READING_FIELDS)
    )
    readings = normalized.mapInPandas(
        _deduplicate_batches, normalized.schema
    ).withColumns(
        {
            "last_contact": timestamp_micros("time"),
            "clock": watermark_time(timestamp_micros("arrival")),
        }
    )
    group_col, state_fields = "icao24", _READING_FIELDS
    if lanes is not None:
        group_col, state_fields = "lane", _KEYED_READING_FIELDS
        readings = readings.withColumn(group_col, pmod(xxhash64("icao24"), lit(lanes)))
    detections = (
        overlapping_slices(readings, back=settings.max_gap)
        .select(group_col, SLICE, "clock", *state_fields)
        .withWatermark("clock", f"{settings.lookback + 1} seconds")
        .groupBy(group_col, SLICE)
        .applyInPandasWithState(
            partial(
                _update_slice_state,
                settings,
                seconds_to_micros(get_slice_seconds(vectors)),
                list(state_fields),
            ),
            ", ".join(
                f"{name} {data_type}" for name, data_type in _DETECTION_FIELDS.items()
            ),
            ", ".join(
                f"{name} array<{data_type}>" for name, data_type in state_fields.items()
            ),
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    timestamps = {
        name: timestamp_micros(name)
        for name, data_type in _DETECTION_FIELDS.items()
        if data_type == "long"
    }
    pairs = detections.withColumns(timestamps).withColumn(
        "time_gap_seconds", gap_seconds("prev_contact", "last_contact")
    )
    return build_evidence(pairs, settings.threshold, "detected_at")


def _deduplicate_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each pandas batch before the shuffle to avoid skew from heavily duplicated observations."""
    for batch in batches:
        yield batch.sort_values(["arrival", "vector_id"]).drop_duplicates(
            ["icao24", "time"]
        )


def _update_slice_state(
    settings: Settings,
    width: int,
    remembered: Sequence[str],
    key: tuple[str | int, int],
    batches: Iterable[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    """Merge new readings into the state for one time slice of an aircraft or bucket, and yield new detections."""
    if state.hasTimedOut:
        state.remove()
        return
    slice_start = int(key[1]) * width
    saved_state = (
        [{"icao24": key[0], **dict(zip(remembered, state.get))}] if state.exists else []
    )
    chunks = [_as_readings(row, is_new=False) for row in saved_state] + [
        _as_readings(batch, is_new=True) for batch in batches
    ]
    readings = _deduplicate_readings(
        {name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]}
    )
    # Retain an extra max_gap: a reading within the lookback needs its predecessor to tell if it was already flagged.
    latest_arrival = np.maximum.reduceat(
        readings["arrival"], np.flatnonzero(_starts(readings["aircraft"]))
    )
    retain_mask = readings["time"] >= latest_arrival[
        readings["aircraft"]
    ] - seconds_to_micros(settings.lookback + settings.max_gap)
    state.update(tuple(readings[name][retain_mask].tolist() for name in remembered))
    expiry_ms = (slice_start + width + seconds_to_micros(settings.lookback)) // 1000
    state.setTimeoutTimestamp(max(expiry_ms, state.getCurrentWatermarkMs()) + 1)

    readings = _take(readings, ~np.isnan(readings["velocity"]))
    prev_idx, curr_idx = _find_first_anomalous_pairs(readings, settings)
    emit_mask = (readings["is_new"][prev_idx] | readings["is_new"][curr_idx]) & (
        readings["time"][curr_idx] >= slice_start
    )
    if emit_mask.any():
        prev = _take(readings, prev_idx[emit_mask])
        curr = _take(readings, curr_idx[emit_mask])
        pair_values = (
            prev["velocity"],
            curr["velocity"],
            prev["time"],
            curr["time"],
            np.maximum(prev["arrival"], curr["arrival"]),
        )
        yield pd.DataFrame(
            dict(
                zip(_DETECTION_FIELDS, (curr["icao24"], curr["callsign"], *pair_values))
            )
        )


def _as_readings(
    columns: Mapping[str, Sequence] | pd.DataFrame, *, is_new: bool
) -> Readings:
    """Convert columns to NumPy arrays, broadcasting scalar values to all rows."""
    num_rows = len(columns["time"])
    arrays = {
        name: np.asarray(columns[name], _NUMPY_DTYPES[data_type])
        for name, data_type in _KEYED_READING_FIELDS.items()
    }
    return {
        name: np.broadcast_to(values, num_rows)
        for name, values in {**arrays, "is_new": is_new}.items()
    }


def _take(readings: Readings, indexer: np.ndarray) -> Readings:
    return {name: values[indexer] for name, values in readings.items()}


def _starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _deduplicate_readings(readings: Readings) -> Readings:
    """Keep the first arrival of each observation, sorted by an added zero-based ``aircraft`` index and by time."""
    aircraft = (
        pa.array(readings["icao24"], pa.string()).dictionary_encode().indices.to_numpy()
    )
    sort_idx = np.lexsort(
        (readings["vector_id"], readings["arrival"], readings["time"], aircraft)
    )
    is_first = _starts(aircraft[sort_idx]) | _starts(readings["time"][sort_idx])
    return _take({**readings, "aircraft": aircraft}, sort_idx[is_first])


def _find_first_anomalous_pairs(
    readings: Readings, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (previous, current) indices of the earliest-arriving anomalous pair ending at each reading.

    ``readings`` must be sorted by aircraft and time.
    """
    aircraft, time, arrival, velocity = (
        readings[name] for name in ("aircraft", "time", "arrival", "velocity")
    )
    row_idx = np.arange(len(time))
    last_idx = len(time) - 1
    arrival_rank = np.argsort(np.lexsort((readings["vector_id"], arrival)))
    prev_idx = np.concatenate(
        [_find_predecessor_indices(arrival_rank, aircraft), row_idx]
    )
    curr_idx = np.concatenate(
        [
            row_idx,
            last_idx
            - _find_predecessor_indices(arrival_rank[::-1], aircraft[::-1])[::-1],
        ]
    )
    is_paired = (prev_idx >= 0) & (curr_idx <= last_idx)
    prev_idx = prev_idx[is_paired]
    curr_idx = curr_idx[is_paired]

    gap = (time[curr_idx] - time[prev_idx]) / 1e6
    in_lookback = time[prev_idx] >= np.maximum(
        arrival[prev_idx], arrival[curr_idx]
    ) - seconds_to_micros(settings.lookback)
    with np.errstate(all="ignore"):
        exceeds_threshold = (
            np.abs(velocity[curr_idx] - velocity[prev_idx]) / gap > settings.threshold
        )
    flagged_idx = np.flatnonzero(
        (gap <= settings.max_gap) & in_lookback & exceeds_threshold
    )
    flagged_idx = flagged_idx[
        np.argsort(
            np.maximum(arrival_rank[prev_idx], arrival_rank[curr_idx])[flagged_idx]
        )
    ]
    first_pair_idx = flagged_idx[np.unique(curr_idx[flagged_idx], return_index=True)[1]]
    return prev_idx[first_pair_idx], curr_idx[first_pair_idx]


def _find_predecessor_indices(
    arrival_rank: np.ndarray, aircraft: np.ndarray
) -> np.ndarray:
    """For each row, return the index of the nearest preceding row of the same aircraft that arrived earlier, or -1."""
    prev_idx = np.where(_starts(aircraft), -1, np.arange(len(arrival_rank)) - 1)
    pending = np.arange(1, len(arrival_rank))
    while len(
        pending := pending[
            (prev_idx[pending] >= 0)
            & (arrival_rank[prev_idx[pending]] > arrival_rank[pending])
        ]
    ):
        prev_idx[pending] = prev_idx[prev_idx[pending]]
    return prev_idx
