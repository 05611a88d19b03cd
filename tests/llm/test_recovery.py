"""Tests that operators which assign row IDs or persist rows return the same result after shuffle output is lost."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.outages import losing_shuffle_output
from tests.support import assert_same_rows, data_dir
from trackwatch.llm import queries


@pytest.mark.parametrize(
    "query", [queries.exact_duplicates, queries.token_counts, corpus_pipeline.run]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, query):
    expected = query(spark, data_dir("sf0.001")).toArrow()
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, data_dir("sf0.001")), expected)
