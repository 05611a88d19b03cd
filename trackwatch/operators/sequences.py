"""Skew-resistant operators for time-ordered rows.

A single transponder address can account for a large share of all rows, so a window partitioned only by
``icao24`` would not scale. Windows here are partitioned by key and time slice. Dependencies across slice
boundaries are handled in one of two ways:

* For a bounded lookback, the rows within the lookback are replicated into the next slice.
* For an unbounded lookback, each slice is reduced to a summary of its two boundaries, and only those
  summaries are merged across slices.

A key with more than ``spark.trackwatch.sliceRows`` rows in one slice of ``spark.trackwatch.sliceSeconds`` gets
narrower slices, in proportion to its row count. Neither session setting changes an exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    map_from_arrays,
    max_by,
    sequence,
    struct,
    unix_micros,
    when,
)

from trackwatch.functions.numbers import sequence_or_null
from trackwatch.functions.times import (
    floor_div,
    gap_seconds,
    seconds_to_micros,
    period_number,
)
from trackwatch.operators.groups import Kernel, map_groups
from trackwatch.operators.keys import last_per_key
from trackwatch.session import estimate_size_bytes

SLICE, OWN = "_slice", "_own"
SLICE_SECONDS_CONF = "spark.trackwatch.sliceSeconds"
DEFAULT_SLICE_SECONDS = 300
SLICE_ROWS_CONF = "spark.trackwatch.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000
# Lower bound on a position's size on disk, used to skip hot key detection for inputs too small to fill a slice.
_MIN_ROW_BYTES = 8
# Only the hottest keys get a custom slice width, which bounds the size of the lookup map.
_MAX_HOT_KEYS = 1000


def get_slice_seconds(df: DataFrame) -> float:
    """Return the slice width in seconds configured for the session of ``df``."""
    return float(
        df.sparkSession.conf.get(SLICE_SECONDS_CONF, str(DEFAULT_SLICE_SECONDS))
    )


def _hot_key_slice_widths(
    df: DataFrame, key: str = "icao24", time_col: str = "last_contact"
) -> dict[object, int]:
    """Map each key that exceeds the slice row limit to a slice width in microseconds that fits the limit."""
    max_rows = int(df.sparkSession.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))
    if df.isStreaming or estimate_size_bytes(df) <= max_rows * _MIN_ROW_BYTES:
        return {}
    count = F.count("*")
    span = F.max(unix_micros(time_col)) - F.min(unix_micros(time_col)) + 1
    slices = df.filter(isnotnull(key)).groupBy(
        key, period_number(time_col, get_slice_seconds(df))
    )
    widths = slices.agg(
        when(count > max_rows, ceil(span / count * max_rows)).alias("width")
    ).filter("width IS NOT NULL")
    return dict(
        widths.groupBy(key)
        .agg(F.min("width").alias("width"))
        .orderBy("width")
        .take(_MAX_HOT_KEYS)
    )


def _slice_width(
    df: DataFrame, hot_key_widths: Mapping[object, int], key: str = "icao24"
) -> Column:
    """Return the slice width in microseconds for each row's key."""
    default_width = lit(seconds_to_micros(get_slice_seconds(df)))
    if not hot_key_widths:
        return default_width
    return coalesce(
        map_from_arrays(lit(list(hot_key_widths)), lit(list(hot_key_widths.values())))[
            col(key)
        ],
        default_width,
    )


def _overlapping_slice_width(
    positions: DataFrame, overlap: float, key: str = "icao24"
) -> Column:
    """Return ``_slice_width`` without narrowing below ``overlap / 4``, as narrower slices mostly add replicas."""
    min_width = seconds_to_micros(min(overlap / 4, get_slice_seconds(positions)))
    return greatest(
        _slice_width(positions, _hot_key_slice_widths(positions, key), key),
        lit(min_width),
    )


def _with_slice(
    df: DataFrame, key: str = "icao24", time_col: str = "last_contact"
) -> DataFrame:
    return df.withColumn(
        SLICE,
        floor_div(
            unix_micros(time_col),
            _slice_width(df, _hot_key_slice_widths(df, key, time_col), key),
        ),
    )


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _slices_between(
    start_micros: Column, end_micros: Column, width: Column | int
) -> Column:
    return explode(
        sequence(floor_div(start_micros, width), floor_div(end_micros, width))
    )


def overlapping_slices(
    positions: DataFrame, back: float = 0, ahead: float = 0, width: float | None = None
) -> DataFrame:
    """Assign positions to slices with ``back`` seconds of lookback and ``ahead`` seconds of lookahead.

    Adds the columns ``SLICE`` and ``OWN``. ``OWN`` is false for rows replicated from another slice.
    """
    width_micros = (
        _overlapping_slice_width(positions, back + ahead)
        if width is None
        else seconds_to_micros(width)
    )
    time_micros = unix_micros("last_contact")
    sliced = positions.withColumn(
        SLICE,
        _slices_between(
            time_micros - seconds_to_micros(ahead),
            time_micros + seconds_to_micros(back),
            width_micros,
        ),
    )
    return sliced.withColumn(OWN, col(SLICE) == floor_div(time_micros, width_micros))


def _slices_with_sparse_overlap(
    positions: DataFrame,
    back: float,
    replicate: Callable[[DataFrame, Column], DataFrame],
) -> DataFrame:
    """Like ``overlapping_slices``, but limit the overlap for hot keys to the rows returned by ``replicate``.

    ``replicate`` receives the hot key rows and their slice width. This keeps slices small at any message rate.
    """
    hot_key_widths = _hot_key_slice_widths(positions)
    slice_seconds = get_slice_seconds(positions)
    if not hot_key_widths:
        return overlapping_slices(positions, back, width=slice_seconds)
    is_hot_key = col("icao24").isin(*hot_key_widths)
    width = _slice_width(positions, hot_key_widths)
    regular_rows = overlapping_slices(
        positions.filter(~is_hot_key.eqNullSafe(True)), back, width=slice_seconds
    )
    hot_rows = positions.filter(is_hot_key).withColumn(
        SLICE, floor_div(unix_micros("last_contact"), width)
    )
    replicas = replicate(hot_rows, width).withColumn(OWN, lit(False))
    return regular_rows.unionByName(hot_rows.withColumn(OWN, lit(True))).unionByName(
        replicas
    )


def slices_with_predecessor(positions: DataFrame, within: float) -> DataFrame:
    """Build slices that include each position's predecessor, if it is at most ``within`` seconds older."""

    def replicate_last_row(hot_rows: DataFrame, _: Column) -> DataFrame:
        next_slice = lead(SLICE).over(Window.partitionBy("icao24").orderBy(SLICE))
        last_rows = last_per_key(hot_rows, ["icao24", SLICE], ["last_contact"])
        return last_rows.withColumn(SLICE, next_slice).filter(isnotnull(SLICE))

    return _slices_with_sparse_overlap(positions, within, replicate_last_row)


def slices_with_carryover(
    positions: DataFrame, within: float, select_carryover: Kernel
) -> DataFrame:
    """Build slices with ``within`` seconds of lookback, limited for hot keys to rows from ``select_carryover``."""

    def replicate_carryover(hot_rows: DataFrame, width: Column) -> DataFrame:
        carryover = map_groups(
            hot_rows,
            ["icao24", SLICE],
            ["last_contact"],
            select_carryover,
            hot_rows.schema,
        )
        last_slice = floor_div(
            unix_micros("last_contact") + seconds_to_micros(within), width
        )
        return carryover.withColumn(
            SLICE, explode(sequence_or_null(col(SLICE) + 1, last_slice))
        )

    return _slices_with_sparse_overlap(positions, within, replicate_carryover)


def track_window() -> WindowSpec:
    """Return a window partitioned by aircraft and slice, ordered by time."""
    return Window.partitionBy("icao24", SLICE).orderBy("last_contact")


def with_previous(
    positions: DataFrame, columns: Sequence[str], within: float
) -> DataFrame:
    """Add values from the aircraft's previous position, if it is at most ``within`` seconds older.

    Adds ``prev_contact``, ``time_gap_seconds`` and ``prev_<column>``, all null if there is no such position.
    The slice column is retained so that ``Runs`` can be applied without another shuffle.
    """
    window = track_window()
    lag_sources = {
        "prev_contact": "last_contact",
        **{f"prev_{name}": name for name in columns},
    }
    sliced = slices_with_predecessor(positions, within)
    lagged = sliced.withColumns(
        {name: lag(source).over(window) for name, source in lag_sources.items()}
    )
    gap = gap_seconds("prev_contact", "last_contact")
    in_tolerance = gap <= within
    prev_values = {name: when(in_tolerance, col(name)) for name in lag_sources}
    return (
        lagged.filter(OWN)
        .drop(OWN)
        .withColumns({**prev_values, "time_gap_seconds": when(in_tolerance, gap)})
    )


def steps(positions: DataFrame, columns: Sequence[str], within: float) -> DataFrame:
    """Return the rows of ``with_previous`` that have a previous position."""
    return (
        with_previous(positions, columns, within)
        .filter(col("time_gap_seconds") > 0)
        .drop(SLICE)
    )


def changes(positions: DataFrame, column: str) -> DataFrame:
    """Return positions where ``column`` differs from the aircraft's previous position, regardless of the time gap.

    The output has the key, ``prev_contact``, ``prev_<column>`` and the column. Changes within a slice are
    detected locally; only the first and last row of each slice are compared across slices.
    """
    lag_exprs = {"prev_contact": lag("last_contact"), f"prev_{column}": lag(column)}
    has_changed = F.expr(f"prev_contact IS NOT NULL AND NOT prev_{column} <=> {column}")
    slice_window = track_window()
    merge_window = Window.partitionBy("icao24", "_lane").orderBy("last_contact")
    is_interior = isnotnull("prev_contact") & isnotnull("_next")
    return (
        _with_slice(positions)
        .withColumns(
            {
                name: expr.over(slice_window)
                for name, expr in {**lag_exprs, "_next": lead("last_contact")}.items()
            }
        )
        .filter(has_changed | ~is_interior)
        .withColumn("_lane", when(is_interior, col(SLICE)))
        .select(
            "icao24",
            "last_contact",
            *(
                when(isnull("prev_contact"), expr.over(merge_window))
                .otherwise(col(name))
                .alias(name)
                for name, expr in lag_exprs.items()
            ),
            column,
        )
        .filter(has_changed)
    )


def positions_near(
    positions: DataFrame,
    probes: DataFrame,
    at: Column,
    back: float,
    ahead: float,
    key: Sequence[str] = ("icao24",),
) -> DataFrame:
    """Prefilter positions to those from ``back`` seconds before to ``ahead`` seconds after a probe with the same key.

    The result may include extra rows. When probes are sparse, this cheap semi-join avoids sorting most of the history.
    """
    width = max(back, ahead, 1)
    probe_micros = unix_micros(at)
    period = _slices_between(
        probe_micros - seconds_to_micros(back),
        probe_micros + seconds_to_micros(ahead),
        seconds_to_micros(width),
    )
    probe_periods = probes.select(*key, period.alias("_period"))
    binned_positions = positions.withColumn(
        "_period", period_number("last_contact", width)
    )
    return binned_positions.join(
        probe_periods.distinct(), [*key, "_period"], "left_semi"
    ).select(*positions.columns)


def asof_join(
    probes: DataFrame,
    positions: DataFrame,
    at: Column,
    within: float,
    *,
    key: Sequence[str] = ("icao24",),
    forward: bool = False,
) -> DataFrame:
    """Join each probe to the latest position for its key at or before ``at``, added as the struct ``match``.

    With ``forward``, match the earliest position at or after ``at``. ``match`` is null if there is none
    within ``within`` seconds. The inputs are unioned and sorted, which avoids generating candidate pairs.
    """
    sign = -1 if forward else 1
    width = _overlapping_slice_width(positions, within, key[0])
    sort_time = col("_at")
    payload = struct(*(name for name in positions.columns if name not in key))
    candidates = positions.select(
        *key, (sign * unix_micros("last_contact")).alias("_at"), payload.alias("_offer")
    )
    candidates = candidates.withColumn(
        SLICE, _slices_between(sort_time, sort_time + seconds_to_micros(within), width)
    )
    sliced_probes = probes.withColumn("_at", sign * unix_micros(at)).withColumn(
        SLICE, floor_div(sort_time, width)
    )
    is_probe = isnull("_offer")
    window = cumulative_frame(Window.partitionBy(*key, SLICE).orderBy("_at", is_probe))
    merged = sliced_probes.unionByName(candidates, allowMissingColumns=True)
    matched = merged.withColumn(
        "match", last("_offer", ignorenulls=True).over(window)
    ).filter(is_probe)
    in_tolerance = sort_time - sign * unix_micros(
        "match.last_contact"
    ) <= seconds_to_micros(within)
    return matched.select(
        *probes.columns, when(in_tolerance, col("match")).alias("match")
    )


class Measure(NamedTuple):
    """A per-run aggregate. ``combine`` must also be able to merge partial aggregates, like sum, min and max."""

    combine: Callable[[Column | str], Column]
    value: Column | str


@dataclass(frozen=True)
class Runs:
    """Groups each key's rows into maximal consecutive runs (gaps and islands).

    Attributes:
        same: Columns that are constant within a run.
        max_gap: Maximum gap in seconds between consecutive rows of a run; unlimited if ``None``.
        key: The column to partition by.
        time: The timestamp column to order by.
        ties: Tiebreaker columns for rows with equal timestamps.
    """

    same: Sequence[str] = ()
    max_gap: float | None = None
    key: str = "icao24"
    time: str = "last_contact"
    ties: Sequence[str] = ()

    def summarise(
        self, df: DataFrame, min_size: int = 1, **measures: Measure
    ) -> DataFrame:
        """Aggregate to one row per run: key, ``same``, ``started_at``, ``ended_at``, ``size`` and the measures.

        ``next_started_at`` is the start of the key's next run, or null for its last run. Runs with fewer
        than ``min_size`` rows are dropped, most of them before the second shuffle.
        """
        meets_min_size = col("size") >= min_size
        partial_runs = self._pieces(self._cut(df), measures).filter(
            isnull("_lane") | meets_min_size
        )
        return (
            self._link(partial_runs)
            .groupBy(self.key, "_lane", "_run", *self.same)
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                max_by("next_started_at", SLICE).alias("next_started_at"),
                F.sum("size").alias("size"),
                *(
                    measure.combine(name).alias(name)
                    for name, measure in measures.items()
                ),
            )
            .filter(meets_min_size)
            .drop("_lane", "_run")
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``run_started_at`` and ``run_index``, the row's zero-based index within its run."""
        segmented = self._cut(df)
        run_window = Window.partitionBy(self.key, "_lane", "_run").orderBy(SLICE)
        preceding_frame = run_window.rowsBetween(Window.unboundedPreceding, -1)
        carryover = (
            self._link(self._pieces(segmented, {}))
            .select(
                self.key,
                SLICE,
                F.min("started_at").over(preceding_frame).alias("_carried_start"),
                F.sum("size").over(preceding_frame).alias("_carried_rows"),
            )
            .filter(isnotnull("_carried_rows"))
        )
        partial_window = cumulative_frame(
            Window.partitionBy(self.key, SLICE, "_piece").orderBy(self.time, *self.ties)
        )
        locally_labelled = segmented.withColumns(
            {
                "run_started_at": F.min(self.time).over(partial_window),
                "run_index": F.count("*").over(partial_window) - 1,
            }
        )
        is_continuation = "_piece = 1 AND _carried_rows IS NOT NULL"
        labels = {
            "run_started_at": F.expr(
                f"if({is_continuation}, _carried_start, run_started_at)"
            ),
            "run_index": F.expr(f"run_index + if({is_continuation}, _carried_rows, 0)"),
        }
        columns = [name for name in df.columns if name != SLICE]
        return (
            locally_labelled.join(carryover, [self.key, SLICE], "left")
            .withColumns(labels)
            .select(*columns, *labels)
        )

    def _continues(self, window: WindowSpec, end_col: str, start_col: str) -> Column:
        """Return whether each row belongs to the same run as the previous row in ``window``."""
        prev_end = lag(end_col).over(window)
        is_continuation = prev_end.isNotNull()
        if self.max_gap is not None:
            is_continuation &= gap_seconds(prev_end, start_col) <= self.max_gap
        for name in self.same:
            is_continuation &= lag(name).over(window).eqNullSafe(col(name))
        return is_continuation

    def _cut(self, df: DataFrame) -> DataFrame:
        """Add ``_piece``, which numbers the partial runs within each slice starting at 1."""
        if SLICE not in df.columns:
            df = _with_slice(df, self.key, self.time)
        window = Window.partitionBy(self.key, SLICE).orderBy(self.time, *self.ties)
        flagged = df.withColumns(
            {
                "_starts": ~self._continues(window, self.time, self.time),
                "_next": lead(self.time).over(window),
            }
        )
        return flagged.withColumn(
            "_piece", count_if("_starts").over(cumulative_frame(window))
        )

    def _pieces(
        self, segmented: DataFrame, measures: Mapping[str, Measure]
    ) -> DataFrame:
        """Aggregate to one row per partial run and add ``_lane``, the partition key used to merge them.

        Only the first and last partial run of a slice can cross a slice boundary. These get a null ``_lane``,
        so that partition has at most two rows per key and slice. Interior runs stay partitioned by slice.
        """
        partial_runs = segmented.groupBy(self.key, SLICE, "_piece", *self.same).agg(
            F.min(self.time).alias("started_at"),
            F.max(self.time).alias("ended_at"),
            F.expr("if(count(_next) = count(*), max(_next), NULL)").alias(
                "next_started_at"
            ),
            F.count("*").alias("size"),
            *(
                measure.combine(measure.value).alias(name)
                for name, measure in measures.items()
            ),
        )
        is_interior = (col("_piece") > 1) & isnotnull("next_started_at")
        return partial_runs.withColumn("_lane", when(is_interior, col(SLICE)))

    def _link(self, partial_runs: DataFrame) -> DataFrame:
        """Assign the same ``_run`` id to all parts of a run, unique within their key and ``_lane``."""
        merge_window = Window.partitionBy(self.key, "_lane").orderBy(SLICE, "_piece")
        is_continuation = (col("_piece") == 1) & self._continues(
            merge_window, "ended_at", "started_at"
        )
        next_start = coalesce("next_started_at", lead("started_at").over(merge_window))
        flagged = partial_runs.withColumns(
            {"_starts": ~is_continuation, "next_started_at": next_start}
        )
        return flagged.withColumn(
            "_run", count_if("_starts").over(cumulative_frame(merge_window))
        )
