"""Apply vectorized Arrow kernels to batches of small sorted groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Kernel = Callable[[pa.Table, np.ndarray], pa.Table]


def to_epoch_micros(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-null timestamp column to microseconds since the epoch."""
    return column.cast(pa.int64()).to_numpy()


def _group_bounds(
    table: pa.Table | pa.RecordBatch, key_cols: Sequence[str]
) -> np.ndarray:
    key_changed = np.zeros(len(table) - 1, dtype=bool)
    for name in key_cols:
        key_changed |= pc.not_equal(table[name][1:], table[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(table)]))


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    kernel: Kernel,
    schema: StructType | str,
) -> DataFrame:
    """Run ``kernel(table, bounds)`` on complete groups, each sorted by ``order_cols``.

    Group ``i`` is the slice ``bounds[i]:bounds[i + 1]``. Most groups have a few dozen rows, so the overhead
    of one call per group, as in ``applyInPandas``, would dominate the runtime. The grouping key must be
    non-null and must keep group sizes bounded.
    """

    def apply_kernel(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        return kernel(table, _group_bounds(table, key_cols)).to_batches()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            last_group_start = _group_bounds(batch, key_cols)[-2]
            if last_group_start:
                yield from apply_kernel([*buffered, batch[:last_group_start]])
                buffered = []
            buffered.append(batch[last_group_start:])
        if buffered:
            yield from apply_kernel(buffered)

    return (
        df.repartition(*key_cols)
        .sortWithinPartitions(*key_cols, *order_cols)
        .mapInArrow(process_partition, schema)
    )
