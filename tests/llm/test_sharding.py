"""Tests for sharding with virtual slots."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import assert_same_rows, values
from trackwatch.llm import queries
from trackwatch.llm.corpus import read_table
from trackwatch.llm.sharding import assign_shards, load_shard_map, route, write_shards


@pytest.fixture
def docs(spark):
    return documents(spark, [generate_text(i % 2500, 20) for i in range(3000)])


def shard_sizes(sharded, position_col="position"):
    """Return the size of each shard in bytes, asserting that its positions are contiguous from 0."""
    sizes_by_shard = defaultdict(list)
    for shard, position, size in values(sharded, "shard", position_col, "size"):
        assert position == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    return [sum(sizes_by_shard[shard]) for shard in range(max(sizes_by_shard) + 1)]


def test_sample_corpus_shards_are_balanced_and_checksums_match(spark, corpus):
    sharded = queries.document_shards(spark, corpus)
    source_docs = read_table(spark, corpus, "documents")
    sizes = shard_sizes(sharded, "slot")
    assert len(sizes) == 24 and max(sizes) <= 1.02 * min(sizes)
    encoded = (
        (doc_id, text.encode())
        for doc_id, text in values(source_docs, "doc_id", "text")
    )
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert values(sharded, "doc_id", "size", "text_crc32") == expected


def test_colocates_duplicate_texts_unless_they_cause_skew(spark, docs, tmp_path):
    hot_key_docs = documents(
        spark, [generate_text(-7, 21)] * 1500, doc_id=list(range(3000, 4500))
    )
    sharded = assign_shards(docs.union(hot_key_docs), 8, str(tmp_path))
    sizes = shard_sizes(sharded)
    assert max(sizes) <= 1.02 * min(sizes)
    assert len(set(values(sharded.filter("doc_id < 3000"), "text", "shard"))) == 2500


def test_shard_map_rebalances_only_when_needed_and_retains_old_versions(
    spark, docs, tmp_path
):
    def compute_assignments(df, num_shards):
        return dict(
            values(assign_shards(df, num_shards, str(tmp_path)), "doc_id", "shard")
        )

    initial = compute_assignments(docs, 8)
    assert (
        compute_assignments(docs.repartition(3), 8) == initial
        and load_shard_map(spark, str(tmp_path)).version == 1
    )
    resharded = compute_assignments(docs, 9)
    assert (
        sum(initial[doc_id] != resharded[doc_id] for doc_id in initial)
        <= 1.2 * len(initial) / 9
    )
    assert (
        dict(
            values(
                route(docs, load_shard_map(spark, str(tmp_path), 1)), "doc_id", "shard"
            )
        )
        == initial
    )

    skewed_docs = docs.filter(
        docs.doc_id.isin([doc_id for doc_id in resharded if resharded[doc_id]])
    )
    for df, num_shards in ((skewed_docs, 9), (docs, 5)):
        sizes = shard_sizes(assign_shards(df, num_shards, str(tmp_path)))
        assert len(sizes) == num_shards and max(sizes) <= 1.02 * min(sizes)
    assert load_shard_map(spark, str(tmp_path)).version == 4


def test_edge_case_rows_round_trip_through_shard_files(spark, odd, nothing, tmp_path):
    sharded = assign_shards(odd, 3, str(tmp_path / "map"))
    write_shards(sharded, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        stored.select(sharded.columns).drop("position"), sharded.drop("position")
    )
    assert values(stored, "doc_id", "text") == sort_rows(EDGE_CASE_ROWS)
    assert len(shard_sizes(stored)) == 3
    assert assign_shards(nothing, 3, str(tmp_path / "empty")).isEmpty()
