"""Inserts and upserts by key."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    lit,
    octet_length,
    shiftrightunsigned,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from trackwatch.operators.keys import unseen_rows
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.session import cached
from trackwatch.sources.table import Table

# Broadcast a batch's keys up to this size to avoid shuffling the existing rows.
BROADCAST_KEY_BYTES = 16 * 2**20
# Estimated broadcast size per key, excluding its string data.
_KEY_BYTES = 64


def with_id(rows: DataFrame) -> DataFrame:
    """Add a deterministic, retry-safe ``id`` by hashing the observation key, which remains the unique key."""
    return rows.withColumn("id", shiftrightunsigned(xxhash64(*OBSERVATION_KEY), 1))


def read_candidate_rows(
    table: Table, rows: DataFrame, key: Sequence[str], time: str
) -> DataFrame:
    """Read a superset of the existing rows whose key appears in ``rows``.

    Rows with the same key must have the same ``time``, which the table is partitioned by. Only the partitions
    covered by ``rows`` are read. For small batches, a broadcast semi-join filters them by key to avoid a shuffle.
    """
    micros = unix_micros(time)
    keys = rows.select(*key)
    key_text = concat_ws(
        "", *(name for name, dtype in keys.dtypes if dtype == "string")
    )
    key_bytes = F.sum(octet_length(key_text) + _KEY_BYTES)
    size, periods, *span = rows.agg(
        key_bytes, collect_set(table.period(time)), F.min(micros), F.max(micros)
    ).first()
    in_time_range = col(time).between(*(timestamp_micros(lit(bound)) for bound in span))
    existing = table.read_parts(table.parts(periods, time)).filter(in_time_range)
    return (
        existing.join(broadcast(keys), list(key), "left_semi")
        if (size or 0) <= BROADCAST_KEY_BYTES
        else existing
    )


@contextmanager
def new_rows(
    table: Table,
    rows: DataFrame,
    key: Sequence[str] = OBSERVATION_KEY,
    time: str = "last_contact",
    source: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the rows whose key is not yet in the table, for use within a ``with`` block.

    To avoid caching ``rows``, pass a ``source`` that is cheaper to read and contains all of their keys.
    """
    if not table.was_written():
        yield rows
        return
    with cached(rows) if source is None else nullcontext(source) as key_source:
        yield unseen_rows(rows, read_candidate_rows(table, key_source, key, time), key)


def insert_new(
    table: Table,
    rows: DataFrame,
    key: Sequence[str] = OBSERVATION_KEY,
    time: str = "last_contact",
    source: DataFrame | None = None,
) -> DataFrame:
    """Append and return the rows selected by ``new_rows``. ``rows`` must be unique on the key."""
    with new_rows(table, rows, key, time, source) as rows_to_insert:
        return table.append(rows_to_insert)


def upsert(table: Table, rows: DataFrame, key: Sequence[str]) -> None:
    """Upsert ``rows`` by key, rewriting only the affected partitions."""
    if not table.was_written():
        table.append(rows)
        return
    with cached(rows):
        if periods := rows.agg(collect_set(table.period())).first()[0]:
            affected_parts = table.parts(periods)
            unmatched_rows = unseen_rows(table.read_parts(affected_parts), rows, key)
            table.replace(
                unmatched_rows.unionByName(rows.select(*table.schema.names)),
                affected_parts,
            )
