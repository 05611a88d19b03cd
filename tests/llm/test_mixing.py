"""Tests for mixing sources to target weights."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.support import documents
from tests.support import collect_records, values
from trackwatch.llm.corpus import read_table
from trackwatch.llm.mixing import cycled_weights, mix_sources, plan_mix


def expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]
    return targets


def assert_mix_is_near_its_targets(docs):
    rows_by_source = defaultdict(list)
    mix_plan = plan_mix(docs, cycled_weights(docs))
    assert {*mix_plan.columns} == {
        *docs.columns,
        "size",
        "source_size",
        "target",
        "copies",
    }
    for row in collect_records(mix_plan):
        assert row["size"] == len((row["text"] or "").encode().split())
        rows_by_source[row["source"]].append(row)
    assert sum(map(len, rows_by_source.values())) == docs.count()
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        rows = rows_by_source[source]
        copies = {row["copies"] for row in rows}
        assert (rows[0]["source_size"], rows[0]["target"]) == (
            sizes[source],
            pytest.approx(target),
        )
        assert max(copies) <= min(min(copies) + 1, 3)
        assert (
            abs(sum(row["size"] * row["copies"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_mix_meets_targets_on_sample_corpus_and_edge_cases(spark, corpus, odd):
    assert_mix_is_near_its_targets(read_table(spark, corpus, "documents"))
    assert_mix_is_near_its_targets(odd)


def test_caps_upsampling_at_three_copies_and_redistributes_remainder(spark):
    doc_counts = {"Z": 900, "a": 5, "b": 100, "￿": 60, "\U00010000": 140, None: 1}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    texts = ["word " * (1 + i % 7) for i in range(len(sources))]
    assert_mix_is_near_its_targets(
        documents(spark, [*texts, ""], source=[*sources, "wordless"])
    )


def test_sampling_follows_inclusion_odds_and_is_deterministic_per_seed(spark):
    docs = documents(spark, ["word " * (1 if i % 2 else 99) for i in range(4000)])
    weights = cycled_weights(docs)

    def sample_ids(df, seed):
        return values(mix_sources(df, weights, total_share=0.5, seed=seed), "doc_id")

    baseline_ids = sample_ids(docs, 0)
    p_long, p_short = (
        sum(doc_id % 2 == parity for doc_id in baseline_ids) / 2000 for parity in (0, 1)
    )
    assert (p_long / (1 - p_long)) / (p_short / (1 - p_short)) == pytest.approx(
        (0.5 + 99 / 149) / (0.5 + 1 / 51), rel=0.2
    )
    assert baseline_ids == sample_ids(docs.repartition(5), 0) != sample_ids(docs, 1)


def test_mix_upsamples_rows_unchanged_and_drops_unweighted_sources(odd, nothing):
    weights = cycled_weights(odd).filter(col("source") == "a")
    mixed = mix_sources(odd, weights)
    source_rows = values(odd.filter("source = 'a'"), *odd.columns)
    assert mixed.columns == odd.columns
    assert Counter(values(mixed, *odd.columns)) == Counter(source_rows * 3)
    assert mix_sources(nothing, cycled_weights(nothing)).isEmpty()
