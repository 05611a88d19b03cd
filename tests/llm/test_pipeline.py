"""End-to-end tests for the corpus pipeline, and query plan checks for its native Spark operators."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from tests.support import assert_same_rows, values
from trackwatch.llm import queries
from trackwatch.llm.__main__ import main
from trackwatch.llm.corpus import read_table
from trackwatch.session import checkpoint


def run_stages(spark, docs, sf_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = checkpoint(stage(spark, docs, sf_dir))
    return results


def test_each_stage_produces_expected_output(spark, corpus, tmp_path):
    docs = read_table(spark, corpus, "documents")
    results = run_stages(spark, docs, corpus)
    filtered, deduped, clean, mixed, sharded = (
        values(df, "doc_id") for df in results.values()
    )
    assert filtered == values(
        queries.quality_scores(spark, corpus).where("predicted = 1"), "doc_id"
    )
    assert {*deduped} < {*filtered} and len(
        {*values(results["near_duplicates"], "text")}
    ) == len(deduped)
    assert (
        {*clean}
        == {*deduped} - {*values(queries.benchmark_leaks(spark, corpus), "doc_id")}
        != {*deduped}
    )
    assert {*mixed} < {*clean} and len({*mixed}) < len(mixed) and mixed == sharded
    assert [df.columns == docs.columns for df in results.values()] == [True] * 4 + [
        False
    ]
    corpus_pipeline.main([corpus, output := str(tmp_path / "shards")])
    assert_same_rows(
        spark.read.parquet(output).select(results["sharding"].columns),
        results["sharding"],
    )


def test_cli_runs_query(spark, corpus, tmp_path):
    main(["document_licenses", corpus, output := str(tmp_path / "licenses")])
    assert (
        spark.read.parquet(output).count()
        == read_table(spark, corpus, "documents").count()
    )


@pytest.mark.parametrize("table", ["odd", "nothing"])
def test_handles_edge_case_and_empty_input(request, spark, corpus, table):
    docs = request.getfixturevalue(table)
    *intermediate_dfs, sharded = run_stages(spark, docs, corpus).values()
    assert all(
        df.columns == docs.columns and df.subtract(docs).isEmpty()
        for df in intermediate_dfs
    )
    assert sharded.count() == intermediate_dfs[-1].count()


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.exact_duplicates, queries.document_shards]
)
def test_native_operators_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, corpus, capsys, query
):
    query(spark, corpus).explain()
    plan = capsys.readouterr().out
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop|SinglePartition", plan
    )
