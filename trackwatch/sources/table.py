"""Partitioned Parquet tables, written to a staging directory and committed by rename.

Spark's append exposes files one at a time, and its overwrite deletes before it renames, so a crash can leave a
partition partially written. Here each write adds one directory (a part) to each affected partition::

    flight_positions/hour=492562/000000001.000000000/part-....parquet    first append
    flight_positions/hour=492562/000000002.000000000/part-....parquet    second append
    flight_positions/hour=492562/000000002.000000001/part-....parquet    rewrite, superseding all earlier parts

Writes are therefore atomic per partition, and a job interrupted between two partitions can simply be rerun.
This requires atomic directory renames, as on HDFS, and one appending writer per table at a time.

A ``Table`` instance only deletes parts that it wrote itself. Superseded parts from earlier runs are never read
again, but stay on disk; ``obsolete`` lists them for external cleanup.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, lit
from pyspark.sql.types import StructType

from trackwatch.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    seconds_to_micros,
    period_number,
    to_micros,
)
from trackwatch.session import repartition_for_write
from trackwatch.sources.files import Folder, escape_glob

_PERIOD_SECONDS = {"hour": HOUR, "day": DAY}
# Tombstone label for a rewrite that leaves a partition empty.
_EMPTY = "empty"


class Part(NamedTuple):
    """The directory for one write to one partition. Appends increment ``number``; rewrites increment ``revision``."""

    partition: str
    number: int = 0
    revision: int = 0
    label: str = ""

    @property
    def period(self) -> int:
        """The partition value for the table's time column, in hours or days since the epoch."""
        return int(self.partition.split("/")[0].partition("=")[2])

    def __str__(self) -> str:
        return f"{self.partition}/{self.number:09d}.{self.revision:09d}.{self.label}".rstrip(
            "."
        )


class Table:
    """A Parquet table partitioned by the UTC ``period`` (hour or day) of each column in ``time_cols``.

    The first is the ``time_column``, which determines row age. A second supports lookups by another timestamp.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        *time_cols: str,
        period: str = "hour",
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.root = Folder(spark, path)
        self.name = self.root.path.rpartition("/")[2]
        self.time_column = time_cols[0] if time_cols else None
        self._seconds = _PERIOD_SECONDS[period]
        self._levels = {
            col: period if col == time_cols[0] else f"{col}_{period}"
            for col in time_cols
        } or {None: "all"}

    def period(self, time_col: str | None = None) -> Column:
        """Return the period number of ``time_col`` (default: ``time_column``), or 0 if the table has no time column."""
        return (
            period_number(time_col or self.time_column, self._seconds)
            if self.time_column
            else lit(0)
        )

    def period_at(self, timestamp: datetime) -> int:
        return to_micros(timestamp) // seconds_to_micros(self._seconds)

    def partition(self) -> Column:
        """Return each row's partition path, in the format of ``Part.partition``."""
        segments = (
            concat(lit(f"{name}="), self.period(col))
            for col, name in self._levels.items()
        )
        return concat_ws("/", *segments)

    def exists(self) -> bool:
        return self.root.exists("")

    def was_written(self) -> bool:
        """Return whether the table has ever contained a row."""
        return self.root.last_name("*=*") is not None

    def create(self) -> None:
        self.root.make("")

    def parts(
        self, periods: Iterable[int] | None = None, time_col: str | None = None
    ) -> list[Part]:
        """Return the active, non-empty parts, optionally pruning the listing to ``periods`` of ``time_col``."""
        part_groups = self._written(periods, time_col).values()
        return [
            part
            for parts in part_groups
            for part in _get_active_parts(parts)
            if part.label != _EMPTY
        ]

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read rows at or after ``since``, without listing older partitions. A missing table reads as empty."""
        if since is None:
            return self.read_parts(self.parts())
        periods = (Part(name).period for name in self.root.names("*=*"))
        df = self.read_parts(
            self.parts(period for period in periods if period >= self.period_at(since))
        )
        return df.filter(F.col(self.time_column) >= timestamp_literal(since))

    def read_parts(self, parts: Iterable[Part]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(
            *(escape_glob(f"{self.root.path}/{part}") for part in parts)
        )

    def added_since(
        self, offsets: Mapping[str, int]
    ) -> tuple[list[Part], dict[str, int]]:
        """Return the parts appended since the per-partition ``offsets`` from an earlier call, and the new offsets.

        If new rows have since been compacted, their part also contains older rows.
        """
        parts = self.parts()
        new_parts = [
            part for part in parts if part.number > offsets.get(part.partition, 0)
        ]
        return new_parts, {part.partition: part.number for part in parts}

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append ``df`` and return the rows as stored.

        Partitions whose latest append has the same ``label`` are skipped, so retrying a labelled append is idempotent.
        """
        return self._write(self._balanced(df), {}, label)

    def replace(
        self,
        df: DataFrame | None,
        parts: Collection[Part] | None = None,
        *,
        arranged: bool = False,
    ) -> DataFrame:
        """Overwrite the partition contents listed in ``parts`` (default: the whole table) with ``df``.

        Rows appended after ``parts`` was listed are preserved. Set ``arranged`` if ``df`` is already partitioned
        into the desired output files; rows are then only sorted by time within each file. The old files stay
        readable until the next ``replace`` or ``sweep``.
        """
        parts = self.parts() if parts is None else parts
        if arranged:
            df = self._conformed(df).sortWithinPartitions(
                *self._levels.values(), self.time_column
            )
        elif df is not None:
            df = self._balanced(df)
        stored_df = self._write(df, {part.partition: part for part in parts}, "")
        self.sweep(keep=parts)
        return stored_df

    def obsolete(self) -> list[Part]:
        """Return the superseded parts that are still on disk."""
        return [
            part
            for parts in self._written().values()
            for part in parts[: -len(_get_active_parts(parts))]
        ]

    def sweep(self, keep: Collection[Part] = ()) -> None:
        """Delete the obsolete parts written by this instance, except those in ``keep``."""
        self.root.remove_own(map(str, {*self.obsolete()} - {*keep}))

    def _written(
        self, periods: Iterable[int] | None = None, time_col: str | None = None
    ) -> dict[str, list[Part]]:
        """List all parts on disk, grouped by partition, oldest first."""
        period_globs = (
            {}
            if periods is None
            else {time_col or self.time_column: f"{{{','.join(map(str, periods))}}}"}
        )
        partition_glob = "/".join(
            f"{name}={period_globs.get(col, '*')}" for col, name in self._levels.items()
        )
        parts_by_partition = defaultdict(list)
        for partition, _, name in (
            path.rpartition("/") for path in self.root.names(f"{partition_glob}/[0-9]*")
        ):
            number, revision, *label = name.split(".", 2)
            parts_by_partition[partition].append(
                Part(partition, int(number), int(revision), *label)
            )
        return parts_by_partition

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, filling missing columns with null, and add the partition columns."""
        return df.to(self.schema).withColumns(
            {name: self.period(col) for col, name in self._levels.items()}
        )

    def _balanced(self, df: DataFrame) -> DataFrame:
        conformed_df = self._conformed(df)
        return (
            repartition_for_write(conformed_df, *self._levels.values())
            if self.time_column
            else conformed_df
        )

    def _write(
        self, df: DataFrame | None, replaced: Mapping[str, Part], label: str
    ) -> DataFrame:
        """Stage ``df`` and commit each partition. ``replaced`` maps rewritten partitions to their last replaced part."""
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        committed_parts = []
        try:
            if df is not None:
                df.write.partitionBy(*self._levels.values()).parquet(
                    f"{self.root.path}/{staging_dir}"
                )
            staged = {
                path.partition("/")[2]
                for path in self.root.names(staging_dir + "/*=*" * len(self._levels))
            }
            existing_parts = self._written(
                {Part(partition).period for partition in (*staged, *replaced)}
            )
            if any(
                part not in _get_active_parts(existing_parts[partition])
                for partition, part in replaced.items()
            ):
                raise RuntimeError(
                    f"another job has rewritten {self.root.path}; run this one again"
                )
            for partition in sorted({*staged, *replaced}):
                last_part = replaced.get(partition) or max(
                    existing_parts[partition], default=Part(partition)
                )
                if partition in replaced:
                    part = last_part._replace(revision=last_part.revision + 1)
                elif label and label == last_part.label:
                    continue
                else:
                    part = Part(partition, last_part.number + 1, 0, label)
                if partition in staged:
                    committed_parts.append(part)
                else:
                    part = part._replace(label=_EMPTY)
                    self.root.make(f"{staging_dir}/{partition}")
                self.root.rename(f"{staging_dir}/{partition}", str(part))
        finally:
            self.root.remove(staging_dir)
        return self.read_parts(committed_parts)


def _get_active_parts(parts: list[Part]) -> list[Part]:
    """Return a partition's latest rewrite and all subsequent appends."""
    return parts[
        max((index for index, part in enumerate(parts) if part.revision), default=0) :
    ]
