"""Test each query that has a SQL equivalent against its reference SQL in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module

import pyarrow as pa
import pytest

from tests.support import (
    assert_same_rows,
    run_query,
    create_session_with_config,
    run_duckdb_query,
)
from trackwatch.operators.sequences import SLICE_ROWS_CONF
from trackwatch.plans.catalogue import QUERIES
from trackwatch.sources.archive import Archive

MAX_CONCURRENT_QUERIES = 6
REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def _collect_query_result(name: str, archive: Archive) -> pa.Table:
    return run_query(QUERIES[name], archive).toArrow()


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield result futures for all selected cases. Planning time dominates small queries, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {
        (case["name"], case["source"]): pool.submit(
            _collect_query_result, case["name"], request.getfixturevalue(case["source"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REFERENCE_SQL)
@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(request, results, source, name):
    expected = run_duckdb_query(
        REFERENCE_SQL[name], request.getfixturevalue(source).path
    )
    assert_same_rows(results[name, source].result(), expected)


def test_streaming_results_are_independent_of_batch_count(awkward):
    def assert_matches_reference(name):
        assert_same_rows(
            run_query(QUERIES[name], awkward, installments=5),
            run_duckdb_query(REFERENCE_SQL[name], awkward.path),
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        list(
            pool.map(
                assert_matches_reference,
                [name for name in QUERIES if name.startswith("stream_")],
            )
        )


def test_smaller_time_slices_for_skewed_aircraft_preserve_results(sample):
    small_slice_session = create_session_with_config(
        sample.spark, {SLICE_ROWS_CONF: "25"}
    )

    def assert_matches_reference(name):
        assert_same_rows(
            QUERIES[name](small_slice_session, sample.path),
            run_duckdb_query(REFERENCE_SQL[name], sample.path),
        )

    query_names = "pair_observations despike_tracks flight_legs resample_tracks sector_flows frozen_positions"
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        list(pool.map(assert_matches_reference, query_names.split()))
