"""Test that jobs produce the same results after losing shuffle output."""

from __future__ import annotations

import time

import pytest
from pyspark.sql.functions import udf

from tests.outages import losing_shuffle_output
from tests.support import assert_same_rows, run_query
from trackwatch.plans.detection import anomaly_clusters
from trackwatch.plans.ingest import append_positions
from trackwatch.plans.tracks import despike_tracks


def test_lost_shuffle_output_triggers_task_recomputation(spark):
    call_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def slow_identity(value):
        call_count.add(1)
        time.sleep(0.5)
        return value

    shuffled_df = (
        spark.range(1, numPartitions=1)
        .select(slow_identity("id").alias("id"))
        .repartition(2)
    )
    with losing_shuffle_output(spark):
        shuffled_df.collect()
        spark.range(1).select(slow_identity("id")).collect()
    calls_before = call_count.value
    shuffled_df.collect()
    assert call_count.value == calls_before + 1


@pytest.mark.parametrize("query", [append_positions, anomaly_clusters, despike_tracks])
def test_lost_shuffle_output_does_not_change_results(sample, query):
    expected = run_query(query, sample).toArrow()
    with losing_shuffle_output(sample.spark):
        assert_same_rows(run_query(query, sample), expected)
