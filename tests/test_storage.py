"""Tests for stored tables and the jobs that prune, compact and migrate them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import rpad

from tests.support import (
    assert_same_rows,
    at,
    crash_before,
    event,
    make_dataframe,
    position,
    values,
    make_vector,
)
from trackwatch.functions.times import DAY, HOUR
from trackwatch.jobs import maintenance, migration, scheduled
from trackwatch.jobs.detection import store_and_alert
from trackwatch.jobs.scheduled import run_batch
from trackwatch.jobs.writes import (
    BROADCAST_KEY_BYTES,
    insert_new,
    read_candidate_rows,
    upsert,
)
from trackwatch.plans.maintenance import compact_positions
from trackwatch.schemas import EVENT, OBSERVATION_KEY, POSITION, STORED_POSITION, VECTOR
from trackwatch.session import checkpoint
from trackwatch.sources.store import Store


def add(store: Store, *seconds: float) -> None:
    store.positions.append(make_dataframe(store.spark, map(position, seconds)))


def stored_time_offsets(store: Store) -> list[float]:
    return [
        (time - at(0)).total_seconds()
        for time in values(store.positions.read(), "last_contact")
    ]


def files_on_disk(store: Store) -> list[str]:
    return [str(path) for path in Path(store.positions.root.path).rglob("*.parquet")]


@contextmanager
def after_each_call(
    owner: type, method: str, rival: Callable[[], object]
) -> Iterator[None]:
    """Simulate a concurrent writer by running ``rival`` after each call to ``method`` within the context."""
    original = getattr(owner, method)

    def wrapper(*args):
        result = original(*args)
        with patch.object(owner, method, original):
            rival()
        return result

    with patch.object(owner, method, wrapper):
        yield


def test_checkpoint_uses_configured_directory(spark):
    files = checkpoint(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_missing_tables_read_as_empty(store):
    assert store.positions.read().schema == STORED_POSITION
    assert maintenance.scan_history(store, at(0)).isEmpty()


def test_read_since_skips_older_partitions(store):
    add(store, -2 * HOUR, -1, 0, HOUR)
    recent = store.positions.read(since=at(0))
    assert values(recent, "last_contact") == [at(0), at(HOUR)]
    assert len(recent.inputFiles()) == 2


def test_store_path_can_contain_glob_characters(spark, tmp_path):
    store = Store(spark, str(tmp_path / "a[1] {b}*"))
    add(store, 0)
    assert stored_time_offsets(store) == [0]


def test_failed_append_leaves_no_rows_or_orphan_files(store):
    add(store, 0)
    with crash_before(store.positions):
        add(store, 1, HOUR)
    assert stored_time_offsets(store) == [0]
    assert len(files_on_disk(store)) == 1


@pytest.mark.parametrize(
    "write", [insert_new, lambda table, df: table.append(df, "batch-7")]
)
def test_retry_completes_partially_committed_write(store, write):
    df = make_dataframe(store.spark, map(position, (0, HOUR, 2 * HOUR)))
    with crash_before(store.positions, renames=1):
        write(store.positions, df)
    assert stored_time_offsets(store) == [0]
    write(Store(store.spark, store.path).positions, df)
    assert stored_time_offsets(store) == [0, HOUR, 2 * HOUR]


def test_key_lookup_prunes_partitions_by_event_time_not_detection_time(store):
    existing = [
        event(-5 * HOUR, detected=0),
        event(-HOUR),
        event(0),
        event(1, detected=DAY),
    ]
    store_and_alert(store, make_dataframe(store.spark, existing, EVENT))
    batch = make_dataframe(store.spark, [event(1), event(2)], EVENT)
    candidate_dfs = (
        read_candidate_rows(table, batch, OBSERVATION_KEY, "last_contact")
        for table in (store.events, store.alerts)
    )
    assert [len(df.inputFiles()) for df in candidate_dfs] == [2, 1]
    assert values(store_and_alert(store, batch), "last_contact") == [at(2)]


@pytest.mark.parametrize(
    ("length", "broadcast"), [(6, True), (BROADCAST_KEY_BYTES, False)]
)
def test_key_broadcast_depends_on_byte_size_not_row_count(
    strained, tmp_path, capsys, length, broadcast
):
    store = Store(strained, str(tmp_path))
    add(store, 0)
    df = store.positions.read().withColumn("icao24", rpad("icao24", length, "x"))
    read_candidate_rows(store.positions, df, OBSERVATION_KEY, "last_contact").explain()
    assert ("BroadcastExchange" in capsys.readouterr().out) == broadcast


def test_replace_raises_on_write_conflict(store):
    add(store, 0)
    stale_parts = store.positions.parts()
    Store(store.spark, store.path).positions.replace(
        make_dataframe(store.spark, [position(1)])
    )
    with pytest.raises(RuntimeError, match="another job"):
        store.positions.replace(make_dataframe(store.spark, [position(2)]), stale_parts)
    assert stored_time_offsets(store) == [1]


def test_upsert_rewrites_only_affected_partitions(store):
    add(store, -HOUR, 0, 1)
    unaffected_part = store.positions.parts()[0]
    upsert(
        store.positions,
        make_dataframe(
            store.spark, [position(1, 7.0), position(2, 8.0)], STORED_POSITION
        ),
        OBSERVATION_KEY,
    )
    assert values(store.positions.read(), "velocity") == [7.0, 8.0, 100.0, 100.0]
    assert unaffected_part in store.positions.parts()


def test_concurrent_compaction_and_insert_preserve_rows(store):
    add(store, 0)
    add(store, 1)
    concurrent_store = Store(store.spark, store.path)
    with after_each_call(DataFrameWriter, "parquet", lambda: add(concurrent_store, 2)):
        maintenance.compact_table(store.positions)
    with after_each_call(
        DataFrameWriter,
        "parquet",
        lambda: maintenance.compact_table(concurrent_store.positions),
    ):
        insert_new(
            store.positions, make_dataframe(store.spark, [position(2), position(3)])
        )
    assert stored_time_offsets(store) == [0, 1, 2, 3]


def test_pruning_uses_strict_cutoff_on_per_table_timestamp_and_recovers_from_crash(
    store,
):
    add(store, -2 * DAY, -DAY - 0.000001, -DAY, HOUR)
    store.events.append(
        make_dataframe(
            store.spark,
            [event(-2 * DAY, detected=-DAY), event(0, detected=-DAY - 1)],
            EVENT,
        )
    )
    with crash_before(store.positions):
        maintenance.prune_history(store, at(0))
    assert len(stored_time_offsets(store)) == 4
    for expected in ([2, 1], [0, 0]):
        assert [
            sum(hourly_counts.values())
            for hourly_counts in maintenance.prune_history(store, at(0)).values()
        ] == expected
    assert stored_time_offsets(store) == [-DAY, HOUR]
    assert values(store.events.read(), "last_contact") == [at(-2 * DAY)]
    assert ds.dataset(files_on_disk(store)).count_rows() == 2


def test_pruned_files_from_earlier_runs_are_listed_as_obsolete_but_not_deleted(store):
    add(store, -2 * DAY, 0)
    reopened_store = Store(store.spark, store.path)
    maintenance.prune_history(reopened_store, at(0))
    assert stored_time_offsets(reopened_store) == [0]
    (obsolete,) = maintenance.list_obsolete_paths(reopened_store.positions)
    assert values(
        store.spark.read.parquet(f"{store.positions.root.path}/{obsolete}"),
        "last_contact",
    ) == [at(-2 * DAY)]


def test_compaction_preserves_rows_even_when_interrupted(store):
    for second in range(3):
        add(store, second, second + HOUR)
    expected = store.positions.read().toArrow()
    with crash_before(store.positions):
        maintenance.compact_table(store.positions)
    assert_same_rows(store.positions.read(), expected)
    for files_before in ([3, 3], [1, 1]):
        assert list(maintenance.compact_table(store.positions).values()) == files_before
    assert_same_rows(store.positions.read(), expected)
    assert len(files_on_disk(store)) == 2


def test_compaction_reports_stats_per_hour(store):
    add(store, 0, HOUR)
    add(store, 1)
    columns = [
        "positions",
        "aircraft",
        "first_contact",
        "last_contact",
        "files_before",
        "files_after",
    ]
    expected = [(1, 1, at(HOUR), at(HOUR), 1, 1), (2, 1, at(0), at(1), 2, 1)]
    assert values(compact_positions(store.positions), *columns) == expected


def test_compaction_splits_large_partition_into_multiple_files(store):
    for start in range(0, 600, 100):
        add(store, *range(start, start + 100))
    maintenance.compact_table(store.positions, rows_per_file=120)
    assert stored_time_offsets(store) == list(range(600))
    assert 1 < len(files_on_disk(store)) <= 5


def test_upgrade_is_noop_for_current_schema(awkward):
    assert set(migration.pending_column_upgrades(awkward.legacy_positions.schema)) == {
        "id",
        "last_contact",
    }
    upgraded = migration.upgrade_positions(
        awkward.legacy_positions, awkward.working_store().positions
    )
    assert upgraded.schema == POSITION
    target = awkward.working_store().positions
    assert migration.upgrade_positions(upgraded, target) is upgraded
    assert not target.exists()


def test_resumed_migration_matches_fresh_store(awkward):
    legacy_store = awkward.working_store()
    fresh_store = awkward.working_store()
    awkward.legacy_positions.write.parquet(legacy_store.positions.root.path)
    for table, renames in (
        (legacy_store.positions, 0),
        (legacy_store.positions, 1),
        (legacy_store.sectors, 0),
    ):
        with crash_before(table, renames):
            migration.migrate_store(legacy_store, awkward.drafts)
    for store in (legacy_store, fresh_store):
        migration.migrate_store(store, awkward.drafts)
        assert store.positions.exists() and store.events.exists()
    assert_same_rows(
        legacy_store.positions.read().select(*POSITION.names),
        migration.upgrade_rows(awkward.legacy_positions),
    )
    assert_same_rows(legacy_store.sectors.read(), fresh_store.sectors.read())


def test_concurrent_startup_registers_each_sector_once(store):
    def register_sectors(_):
        migration.ensure_sectors(Store(store.spark, store.path))

    with ThreadPoolExecutor() as pool:
        list(pool.map(register_sectors, range(3)))
    assert values(store.sectors.read(), "id", "code") == [
        (1, "N90"),
        (2, "A90"),
        (3, "PHL"),
        (4, "PCT"),
    ]


def test_scheduled_runs_pair_across_batches_and_recover_from_crashes(store):
    rows = [
        make_vector(-DAY, 50),
        make_vector(-5, 100),
        make_vector(5, 150),
        make_vector(2 * HOUR),
    ]
    vectors = make_dataframe(store.spark, rows, VECTOR)
    assert run_batch(store, vectors, at(0))[0] == (
        "flight_positions",
        2,
        0,
        2,
        at(-DAY),
    )
    for target in (
        store.positions,
        store.events,
        store.alerts,
        store.memory("batches"),
        store.positions,
    ):
        with crash_before(target):
            run_batch(Store(store.spark, store.path), vectors, at(HOUR))
    run_batch(Store(store.spark, store.path), vectors, at(HOUR))
    assert stored_time_offsets(store) == [-5, 5]
    for table in (store.events, store.alerts):
        assert values(table.read(), "last_contact", "detected_at") == [
            (at(5), at(HOUR))
        ]


def test_large_scheduled_run_pairs_positions_without_self_join(store):
    history = [
        position(-30, 10),
        position(-20, 50),
        position(-10, 50),
        position(10, 200),
    ]
    store.positions.append(make_dataframe(store.spark, history))
    aircraft_df = store.spark.range(120_000).selectExpr(
        "id AS vector_id", "concat('a', id) AS icao24"
    )
    vectors = aircraft_df.crossJoin(
        make_dataframe(store.spark, [make_vector(0, 100)], VECTOR).drop(
            *aircraft_df.columns
        )
    )
    with patch.object(
        scheduled, "positions_near", wraps=scheduled.positions_near
    ) as positions_near_spy:
        positions, events = run_batch(store, vectors, at(0))
    assert (positions.inserted, events.inserted) == (120_000, 2)
    assert values(store.events.read(), "prev_contact", "last_contact") == [
        (at(-10), at(0)),
        (at(0), at(10)),
    ]
    positions_near_spy.assert_not_called()
