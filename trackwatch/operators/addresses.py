"""Separate the tracks of aircraft that transmit the same ICAO address."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, unix_micros

from trackwatch.functions.geo import METRES_PER_DEGREE, has_valid_coordinates
from trackwatch.operators.detection import anomalous_pairs
from trackwatch.operators.groups import map_groups, to_epoch_micros
from trackwatch.operators.sequences import OWN, SLICE, slices_with_carryover
from trackwatch.schemas import LONG, OBSERVATION_KEY, record
from trackwatch.session import checkpoint
from trackwatch.settings import DEFAULTS, Settings

# A track ends after this many seconds without a position.
_TRACKLET_TIMEOUT_SECONDS = 60
# The maximum distance between positions allows for the reported speed with a margin, plus position noise.
# A missing speed defaults to that of a fast jet.
_SPEED_MARGIN = 1.5
_FIX_NOISE_M = 1000
_UNKNOWN_SPEED = 300
# Cost in metres added for a callsign mismatch when choosing between tracks that are within range.
_CALLSIGN_MISMATCH_PENALTY_M = 5000
# An overlapping track with fewer positions than this is treated as bad fixes rather than a second aircraft.
_MIN_POSITIONS = 3


def split_shared_addresses(
    positions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each position with valid coordinates to a physical ``track``.

    Tracks are numbered from 1 per address, and are confirmed once they have ``_MIN_POSITIONS`` positions.
    ``role`` is "shared" for confirmed tracks that overlap in time, "stray" for an unconfirmed track that
    overlaps a confirmed one, and "sole" otherwise. ``false_anomaly`` marks the positions that the
    detector flags only because it pairs two different tracks.

    Tracklets are built independently per slice, then merged using one summary row each. A new tracklet
    starts only out of range of all others, so their number is bounded by area and time, not by row count.
    """
    sliced = slices_with_carryover(
        positions.filter(has_valid_coordinates()),
        _TRACKLET_TIMEOUT_SECONDS,
        _tracklet_ends,
    )
    schema = record(positions.schema, tracklet=LONG, follows=LONG)
    assigned = checkpoint(
        map_groups(
            sliced,
            ["icao24", SLICE],
            ["last_contact"],
            partial(_build_tracklets, positions.columns),
            schema,
        )
    )
    summaries = assigned.groupBy("icao24", "tracklet", "follows").agg(
        F.max(unix_micros("last_contact")).alias("end"), count("*").alias("size")
    )
    tracks = map_groups(
        summaries,
        ["icao24"],
        ["tracklet"],
        _merge_tracklets,
        "icao24 string, tracklet long, track long, role string",
    )
    tracked = assigned.join(tracks, ["icao24", "tracklet"]).select(
        *positions.columns, "track", "role"
    )
    cross_track_pairs = anomalous_pairs(tracked, settings, "track").filter(
        "track != prev_track"
    )
    flags = cross_track_pairs.select(*OBSERVATION_KEY, lit(True).alias("false_anomaly"))
    flagged = tracked.join(flags, OBSERVATION_KEY, "left").fillna(
        False, "false_anomaly"
    )
    return flagged.select(*tracked.columns, "false_anomaly")


class _Motion:
    """Motion model over sorted positions, used to score whether two of them belong to the same track."""

    def __init__(self, rows: pa.Table) -> None:
        self.time = to_epoch_micros(rows["last_contact"])
        self.longitude = rows["longitude"].to_numpy()
        self.latitude = rows["latitude"].to_numpy()
        speed = rows["velocity"].to_numpy()
        heading = rows["heading"].to_numpy()
        has_speed = (speed >= 0) & (speed <= 1000)
        has_velocity = has_speed & (np.abs(heading) <= 360)
        self.speed = np.where(has_speed, speed, _UNKNOWN_SPEED)
        self.velocity = (
            has_velocity
            * self.speed
            * np.exp(1j * np.radians(90 - np.where(has_velocity, heading, 0)))
        )
        self.callsign = (
            pc.dictionary_encode(rows["callsign"].combine_chunks())
            .indices.fill_null(-1)
            .to_numpy()
        )

    def renamed(self, earlier, later) -> np.ndarray:
        prev_callsign = self.callsign[earlier]
        new_callsign = self.callsign[later]
        return (
            (prev_callsign != new_callsign) & (prev_callsign >= 0) & (new_callsign >= 0)
        )

    def cost(self, earlier, later) -> np.ndarray:
        """Return the dead-reckoning error in metres plus any callsign penalty, or infinity if out of range."""
        seconds = (self.time[later] - self.time[earlier]) / 1e6
        delta_lon = (self.longitude[later] - self.longitude[earlier] + 180) % 360 - 180
        delta_lat = self.latitude[later] - self.latitude[earlier]
        displacement = METRES_PER_DEGREE * (
            delta_lon * np.cos(np.radians(self.latitude[later])) + 1j * delta_lat
        )
        max_distance = (
            _SPEED_MARGIN * np.maximum(self.speed[earlier], self.speed[later]) * seconds
            + _FIX_NOISE_M
        )
        costs = np.abs(
            displacement - self.velocity[earlier] * seconds
        ) + _CALLSIGN_MISMATCH_PENALTY_M * self.renamed(earlier, later)
        return np.where(
            (seconds <= _TRACKLET_TIMEOUT_SECONDS)
            & (np.abs(displacement) <= max_distance),
            costs,
            np.inf,
        )


def _label_tracklets(motion: _Motion, bounds: np.ndarray) -> np.ndarray:
    """Label each row with the index of the first row in its tracklet.

    Consecutive compatible rows form a fragment. Each fragment extends the lowest-cost tracklet within range,
    or else starts a new one. Each iteration assigns the next fragment of every group at once.
    """
    row_indices = np.arange(bounds[-1])
    is_start = np.isinf(motion.cost(row_indices - 1, row_indices)) | motion.renamed(
        row_indices - 1, row_indices
    )
    is_start[bounds[:-1]] = True
    start_rows = np.flatnonzero(is_start)
    end_rows = np.append(start_rows[1:], len(row_indices)) - 1
    group_offsets = np.searchsorted(start_rows, bounds)
    group_ids = np.searchsorted(bounds, start_rows, "right") - 1
    labels = start_rows.copy()
    tails = group_offsets[:-1]
    for step in range(1, np.diff(group_offsets).max()):
        tails = tails[
            group_offsets[group_ids[tails]] + step < group_offsets[group_ids[tails] + 1]
        ]
        fragments = group_offsets[group_ids[tails]] + step
        costs = motion.cost(end_rows[tails], start_rows[fragments])
        order = np.lexsort((costs, fragments))
        best = order[np.diff(fragments[order], prepend=-1) > 0]
        matched = best[np.isfinite(costs[best])]
        labels[fragments[matched]] = labels[tails[matched]]
        is_active = (
            motion.time[end_rows[tails]]
            >= motion.time[start_rows[fragments]]
            - _TRACKLET_TIMEOUT_SECONDS * 1_000_000
        )
        is_active[matched] = False
        tails = np.concatenate([tails[is_active], fragments[best]])
    return labels[np.cumsum(is_start) - 1]


def _tracklet_ends(rows: pa.Table, bounds: np.ndarray) -> pa.Table:
    _, offsets_from_end = np.unique(
        _label_tracklets(_Motion(rows), bounds)[::-1], return_index=True
    )
    return rows.take(len(rows) - 1 - offsets_from_end)


def _build_tracklets(
    columns: list[str], rows: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Add each tracklet's first timestamp in the slice as ``tracklet``, and its last carryover one as ``follows``."""
    motion = _Motion(rows)
    in_slice = rows[OWN].to_numpy()
    row_indices = np.arange(len(rows))
    labels = _label_tracklets(motion, bounds)
    first_in_slice = np.full(len(rows), len(rows) - 1)
    last_carryover = np.full(len(rows), -1)
    np.minimum.at(first_in_slice, labels[in_slice], row_indices[in_slice])
    np.maximum.at(last_carryover, labels[~in_slice], row_indices[~in_slice])
    predecessor_times = pa.array(
        motion.time[last_carryover[labels]], mask=last_carryover[labels] < 0
    )
    labelled = rows.select(columns).append_column(
        "tracklet", pa.array(motion.time[first_in_slice[labels]])
    )
    return labelled.append_column("follows", predecessor_times).filter(in_slice)


def _merge_tracklets(tracklets: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Merge each address's tracklets into tracks, and classify each track by its time overlap with the others."""
    rows = list(
        zip(
            *(
                tracklets[name].to_pylist()
                for name in ("tracklet", "follows", "end", "size")
            )
        )
    )
    track_numbers, roles = [], []
    for group_start, group_end in zip(bounds[:-1], bounds[1:]):
        track_by_end_time, tracks, assignments = {}, [], []
        for start, predecessor_time, end, size in rows[group_start:group_end]:
            track = track_by_end_time.pop(predecessor_time, len(tracks))
            if track == len(tracks):
                tracks.append([start, end, size])
            else:
                tracks[track][1:] = end, tracks[track][2] + size
            track_by_end_time[end] = track
            assignments.append(track)
        track_numbers += [track + 1 for track in assignments]
        roles += _classify_tracks(*np.array(tracks).T)[assignments].tolist()
    merged = tracklets.select(["icao24", "tracklet"]).append_column(
        "track", pa.array(track_numbers)
    )
    return merged.append_column("role", pa.array(roles))


def _classify_tracks(
    start: np.ndarray, end: np.ndarray, size: np.ndarray
) -> np.ndarray:
    is_confirmed = size >= _MIN_POSITIONS
    num_started = np.searchsorted(start[is_confirmed], end, "right")
    num_ended = np.searchsorted(np.sort(end[is_confirmed]), start)
    has_overlap = num_started - num_ended - is_confirmed > 0
    return np.where(has_overlap, np.where(is_confirmed, "shared", "stray"), "sole")
