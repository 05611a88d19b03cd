"""Jobs that ingest feed data into the store."""

from __future__ import annotations

import logging
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from trackwatch.functions.text import clean_callsign
from trackwatch.jobs.writes import insert_new, read_candidate_rows, upsert, with_id
from trackwatch.operators import ingest
from trackwatch.schemas import OBSERVATION, OBSERVATION_KEY
from trackwatch.session import (
    cached,
    checkpoint,
    checkpointed,
    packing_small_files,
    run_concurrently,
    ensure_parallelism,
)
from trackwatch.settings import DEFAULTS, BoundingBox
from trackwatch.sources.snapshots import (
    explode_vectors,
    parse_responses,
    parse_state_vectors,
)
from trackwatch.sources.store import Store

log = logging.getLogger(__name__)


class IngestReport(NamedTuple):
    """Counts of vectors fetched, vectors kept and positions inserted in one run."""

    fetched: int
    kept: int
    inserted: int


def ingest_polls(
    store: Store, polls: DataFrame, box: BoundingBox = DEFAULTS.box
) -> IngestReport:
    """Insert new observations from ``polls`` and record statistics for each new poll.

    Each position records its source poll, so the statistics are correct even if a previous
    attempt failed between the two writes.
    """
    vectors = explode_vectors(ensure_parallelism(polls), keep_empty_polls=True)
    with checkpointed(ingest.validate_polled_vectors(vectors, box)) as validated:
        valid = validated.filter("kept")
        has_history = store.positions.was_written()
        inserted = insert_new(
            store.positions,
            with_id(ingest.positions_from_polls(validated)),
            source=valid,
        )
        stored = (
            read_candidate_rows(store.positions, valid, OBSERVATION_KEY, "last_contact")
            if has_history
            else inserted
        )
        with cached(ingest.ingest_stats(validated, stored)) as stats:
            totals = stats.agg(F.sum("fetched"), F.sum("kept"))
            write_stats = partial(
                insert_new,
                store.poll_stats,
                stats,
                ["poll_id"],
                "poll_time",
                source=stats,
            )
            (n_fetched, n_valid), n_inserted, _ = run_concurrently(
                store.spark, call, [totals.first, inserted.count, write_stats]
            )
    return _log_report(IngestReport(n_fetched or 0, n_valid or 0, n_inserted))


def ingest_response_files(
    store: Store, files: DataFrame, box: BoundingBox = DEFAULTS.box
) -> IngestReport:
    """Insert new observations from raw response files, using each response's ``time`` as its arrival time.

    Files that do not contain a JSON object are recorded in the ``unreadable_files`` table.
    """
    with packing_small_files(files.sparkSession), checkpointed(
        _validate_response_files(files, box)
    ) as validated:
        inserted = insert_new(
            store.positions,
            with_id(ingest.positions_from_files(validated)),
            source=validated.filter("kept"),
        )
        n_fetched, n_valid, n_unreadable = validated.selectExpr(
            "count(pos)", "count_if(kept)", "count_if(NOT good)"
        ).first()
        if n_unreadable:
            log.warning(
                "%d files hold no JSON object; see %s",
                n_unreadable,
                store.unreadable_files.root.path,
            )
            unreadable_files = (
                validated.filter("NOT good")
                .select("source_file", "saved_at")
                .distinct()
            )
            insert_new(
                store.unreadable_files,
                unreadable_files,
                unreadable_files.columns,
                "saved_at",
            )
    return _log_report(IngestReport(n_fetched, n_valid, inserted.count()))


def _validate_response_files(files: DataFrame, box: BoundingBox) -> DataFrame:
    vectors = parse_state_vectors(
        parse_responses(ensure_parallelism(files)), keep_empty=True
    )
    return ingest.validate_polled_vectors(
        vectors, box, ["source_file", "saved_at", "good", "response_time", "pos"]
    )


def ingest_landed(
    store: Store, df: DataFrame, box: BoundingBox = DEFAULTS.box
) -> IngestReport:
    """Insert new observations from polls or raw response files, depending on the input schema."""
    return (ingest_response_files if "source_file" in df.columns else ingest_polls)(
        store, df, box
    )


def arrival_times(df: DataFrame) -> DataFrame:
    """Return the ``poll_time`` of polls or response files. A file's response time is capped at its ``saved_at``."""
    if "source_file" not in df.columns:
        return df
    responses = parse_responses(df).filter("response_time IS NOT NULL")
    return responses.select(least("response_time", "saved_at").alias("poll_time"))


def _log_report(report: IngestReport) -> IngestReport:
    log.info("%d vectors fetched, %d kept, %d positions inserted", *report)
    return report


def append_vectors(
    store: Store, vectors: DataFrame, box: BoundingBox = DEFAULTS.box
) -> DataFrame:
    """Insert new positions from a backlog of typed vectors, and return the inserted rows."""
    positions = with_id(ingest.positions_from_vectors(vectors, box))
    inserted = insert_new(
        store.positions, positions, source=vectors.filter(ingest.has_key())
    )
    log.info("%d positions inserted", inserted.count())
    return inserted


def quarantine_vectors(
    store: Store, vectors: DataFrame, box: BoundingBox = DEFAULTS.box
) -> tuple[DataFrame, DataFrame]:
    """Route vectors to the ``usable_vectors`` and ``quarantine`` tables. Returns the rows inserted into each.

    Valid vectors have their callsign trimmed. Rejected vectors are stored unchanged, with a rejection reason.
    """
    valid = (
        ingest.usable_vectors(vectors, box)
        .distinct()
        .withColumn("callsign", clean_callsign())
    )
    rejected = (
        vectors.withColumn("reason", ingest.rejection_reason(box))
        .filter("reason IS NOT NULL")
        .distinct()
    )
    return (
        insert_new(
            store.usable_vectors, valid, ["vector_id"], "poll_time", source=vectors
        ),
        insert_new(store.quarantine, rejected, ["vector_id"], "poll_time"),
    )


def upsert_aircraft_state(
    store: Store,
    vectors: DataFrame,
    box: BoundingBox = DEFAULTS.box,
    positions: DataFrame | None = None,
) -> DataFrame:
    """Upsert the latest valid vector for each aircraft. Returns the merged state with an ``action`` column.

    The first run initialises the state from ``positions``, which defaults to the stored positions.
    """
    state = store.aircraft_state
    if not state.exists():
        history = store.positions.read() if positions is None else positions
        state.replace(ingest.last_known_positions(history.select(*OBSERVATION.names)))
    merged = checkpoint(
        ingest.merge_aircraft_state(state.read(), ingest.latest_vectors(vectors, box))
    )
    upsert(state, merged.filter("action != 'unchanged'"), ["icao24"])
    return merged
