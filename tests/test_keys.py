"""Test salted joins on skewed join keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests.support import assert_same_rows, create_session_with_config, values
from trackwatch.operators.keys import salted_join

ROWS, PARTITIONS = 30_000, 30


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE skew handling disabled."""
    config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    return create_session_with_config(
        spark, {**config, "spark.sql.shuffle.partitions": str(PARTITIONS)}
    )


def max_partition_rows(df):
    return max(
        values(
            df.groupBy(spark_partition_id()).agg(
                count("*").alias("rows"), F.max("figure")
            ),
            "rows",
        )
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_and_distributes_hot_and_null_keys(unaided, how):
    left_df = unaided.range(ROWS).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 2000 END AS key", "id"
    )
    right_df = unaided.range(3000).selectExpr(
        "nullif(id % 1500, 3) AS key", "id AS figure"
    )
    unsalted_df = left_df.join(right_df, "key", how)
    salted_df = salted_join(left_df, right_df, ["key"], "id", how)
    assert_same_rows(salted_df, unsalted_df)
    assert (
        max_partition_rows(salted_df)
        < 3 * unsalted_df.count() / PARTITIONS
        < max_partition_rows(unsalted_df) / 3
    )


def test_salted_join_handles_wrong_or_missing_key_counts_and_empty_inputs(unaided):
    left_df = unaided.range(50).selectExpr("id % 5 AS key", "id")
    right_df = unaided.range(3).selectExpr("id AS key", "1 AS figure")
    for key_counts in (
        right_df.selectExpr("key", "nullif(key, 0) * 1e9"),
        right_df.limit(0),
    ):
        assert_same_rows(
            salted_join(left_df, right_df, ["key"], "id", loads=key_counts),
            left_df.join(right_df, "key", "left"),
        )
    assert salted_join(left_df.limit(0), right_df, ["key"], "id").isEmpty()
    assert salted_join(left_df, right_df.limit(0), ["key"], "id").count() == 50
