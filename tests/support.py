"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackwatch import schemas
from trackwatch.plans import AS_OF
from trackwatch.session import get_session
from trackwatch.sources.archive import Archive
from trackwatch.sources.files import Folder
from trackwatch.sources.memory import StateCheckpoint
from trackwatch.sources.table import Table

NAN, INF = math.nan, math.inf
TABLES = {
    "poll_snapshots": schemas.POLL,
    "state_vectors": schemas.VECTOR,
    "flight_positions": schemas.POSITION,
    "anomaly_events": schemas.EVENT,
    "event_reviews": schemas.REVIEW,
    "shown_alerts": schemas.DISPLAYED_ALERT,
    "sectors": schemas.SECTOR,
    "sector_drafts": schemas.SECTOR_DRAFT,
}

Record = dict[str, Any]
_serial = count(1)


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_local_session(checkpoint_dir: Path) -> SparkSession:
    config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(checkpoint_dir),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return get_session(config)


def create_session_with_config(
    spark: SparkSession, config: Mapping[str, str]
) -> SparkSession:
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, value)
    return session


def run_query(
    query: Callable[..., DataFrame], archive: Archive, **options: Any
) -> DataFrame:
    return query(archive.spark, archive.path, **options)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``AS_OF``, the reference time of the queries."""
    return AS_OF + timedelta(seconds=seconds)


def position(seconds: float, velocity: float | None = 100.0, **changes: Any) -> Record:
    location = {"longitude": -74.5, "latitude": 40.5, "heading": 90.0}
    row = {
        "id": next(_serial),
        "icao24": "a1",
        "callsign": "TST1",
        "velocity": velocity,
        "last_contact": at(seconds),
    }
    return {**row, **location, **changes}


def make_vector(
    seconds: float,
    velocity: float | None = 100.0,
    arrives: float | None = None,
    **changes: Any,
) -> Record:
    ingest_fields = {
        "vector_id": next(_serial),
        "poll_time": at(seconds if arrives is None else arrives),
    }
    return position(
        seconds, velocity, **{**ingest_fields, "on_ground": False, **changes}
    )


def event(seconds: float, detected: float | None = None, **changes: Any) -> Record:
    metrics = {
        "prev_velocity": 100.0,
        "new_velocity": 150.0,
        "delta_v": 50.0,
        "implied_accel": 5.0,
        "threshold": 2.0,
    }
    times = {
        "time_gap_seconds": 10.0,
        "prev_contact": at(seconds - 10),
        "last_contact": at(seconds),
    }
    row = {"id": next(_serial), "icao24": "a1", "callsign": "TST1"}
    return {
        **row,
        **metrics,
        **times,
        "detected_at": at(seconds if detected is None else detected),
        **changes,
    }


def slots(row: Record) -> list:
    """Convert a state vector to the JSON array format that a feed sends."""
    values = (row.get(name) for name in schemas.VECTOR_FIELDS.names)
    return [
        value.timestamp() if isinstance(value, datetime) else value for value in values
    ]


def poll(seconds: float, states: Any, **changes: Any) -> Record:
    body = json.dumps({"time": int(at(seconds).timestamp()), "states": states})
    row = {
        "poll_id": next(_serial),
        "feed_id": 1,
        "poll_time": at(seconds),
        "http_status": 200,
        "body": body,
    }
    return {**row, **changes}


def make_ring(*vertices: tuple[float, float]) -> list[Record]:
    return [{"x": float(x), "y": float(y)} for x, y in (*vertices, vertices[0])]


def box(west: float, south: float, east: float, north: float) -> list[Record]:
    return make_ring((west, south), (east, south), (east, north), (west, north))


def sector(
    sector_id: int, code: str, *rings: list[Record], name: str | None = None
) -> Record:
    return {
        "id": sector_id,
        "code": code,
        "name": f"Sector {code}" if name is None else name,
        "rings": list(rings),
    }


def make_arrow_table(records: Iterable[Record], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession,
    records: Iterable[Record],
    schema: StructType = schemas.POSITION,
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def collect_records(result: DataFrame | pa.Table, *sort_columns: str) -> list[Record]:
    """Collect rows as dictionaries with timezone-aware timestamps, sorted by ``sort_columns``."""
    rows = (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    return sorted(rows, key=lambda row: [_sort_key(row[name]) for name in sort_columns])


def values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = [
        tuple(row.values()) for row in collect_records(df.select(*columns), *columns)
    ]
    return rows if len(columns) > 1 else [value for (value,) in rows]


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_before(table: Table | StateCheckpoint, renames: int = 0) -> Iterator[None]:
    """Allow ``renames`` commits to ``table``, inject a crash before the next one, and assert that the block raises."""
    original_rename = Folder.rename
    rename_counter = count()

    def rename_or_crash(folder: Folder, name: str, new_name: str) -> None:
        if folder.path == table.root.path and next(rename_counter) >= renames:
            raise SimulatedCrash("simulated crash")
        original_rename(folder, name, new_name)

    with patch.object(Folder, "rename", rename_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


def write_archive(folder: Path, **tables: list[Record]) -> str:
    """Write an archive with the given rows and return its path. Unspecified tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    legacy_table = make_arrow_table(
        tables.get("legacy_positions", []), schemas.POSITION
    )
    legacy_types = {"id": pa.int32(), "last_contact": pa.timestamp("us")}
    legacy_schema = pa.schema(
        [
            (field.name, legacy_types.get(field.name, field.type))
            for field in legacy_table.schema
        ]
    )
    pq.write_table(
        legacy_table.cast(legacy_schema), folder / "legacy_positions.parquet"
    )
    return str(folder)


def run_duckdb_query(statement: str, folder: str) -> pa.Table:
    """Run a DuckDB statement against the tables of an archive and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in (*TABLES, "legacy_positions"):
            if name in statement:
                # Load into a table to avoid predicate pushdown, which relies on Parquet statistics that exclude NaN.
                connection.execute(
                    f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')"
                )
        return connection.sql(statement).to_arrow_table()


def _sort_key(value: Any) -> tuple:
    if value is None or value != value:
        return (0 if value is None else 2,)
    return (1, str(value) if isinstance(value, (list, dict)) else value)


def _mismatch_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_nested(actual.type):
        return np.array(
            [
                left != right
                for left, right in zip(actual.to_pylist(), expected.to_pylist())
            ],
            dtype=bool,
        )
    if pa.types.is_floating(actual.type):
        equal = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9, equal_nan=True
        )
    else:
        equal = pc.equal(actual, expected).fill_null(True).to_numpy()
    return ~equal | (actual.is_null().to_numpy() != expected.is_null().to_numpy())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order. Floating-point columns are compared with a tolerance."""
    actual, expected = (
        rows.toArrow() if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    count_message = f"{len(actual)} rows for {len(expected)} expected"
    min_rows = min(len(actual), len(expected))
    actual_sorted = actual.sort_by(sort_keys)[:min_rows]
    expected_sorted = expected.sort_by(sort_keys)[:min_rows]
    first_mismatch = np.flatnonzero(
        np.any(
            [
                _mismatch_mask(actual_sorted[name], expected_sorted[name])
                for name in actual_sorted.column_names
            ],
            axis=0,
        )
    )[:1]
    assert not len(
        first_mismatch
    ), f"{count_message}; got\n{actual_sorted.take(first_mismatch).to_pylist()}\nexpected\n{expected_sorted.take(first_mismatch).to_pylist()}"
    assert len(actual) == len(expected), count_message
