"""Tests for SimHash near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import documents, sort_rows, generate_text
from tests.support import values
from trackwatch.llm import queries
from trackwatch.llm.corpus import read_table
from trackwatch.llm.simhash import find_near_duplicate_edges, drop_near_duplicates


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_groups(fingerprints, distance):
    edges = (
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    )
    return connected_components(fingerprints, edges)


def test_fingerprints_and_components_match_reference(spark, corpus, odd, tmp_path):
    edited_docs = documents(
        spark,
        (f"{generate_text(0, 900)} {generate_text(n, 4)}" for n in range(200)),
        doc_id=list(range(2000, 2200)),
    )
    docs = (
        read_table(spark, corpus, "documents")
        .unionByName(odd, True)
        .unionByName(edited_docs, True)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = [
        (doc_id, fingerprint(text)) for doc_id, text in values(docs, "doc_id", "text")
    ]
    groups = near_duplicate_groups({simhash for _, simhash in rows}, 2)
    assert max(map(len, groups.values())) > 10

    def get_component_id(simhash):
        return min(
            (
                doc_id
                for doc_id, other in rows
                if other in groups[simhash] and doc_id is not None
            ),
            default=None,
        )

    actual = values(
        queries.near_duplicates(spark, str(tmp_path)),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == sort_rows(
        (doc_id, f"{simhash:016x}", get_component_id(simhash))
        for doc_id, simhash in rows
    )


@pytest.mark.parametrize(("distance", "bucket_rows"), [(0, 4), (1, 2), (2, 8), (3, 64)])
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_rows):
    rng = Random(distance)
    bits = [*range(0, 64, 4), *range(3, 64, 12)]
    bitmasks = {
        sum(1 << bit for bit in rng.sample(bits, rng.randrange(10))) for _ in range(700)
    }
    fingerprints = np.array(list(bitmasks), np.uint64).view(np.int64)
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
        distance,
        bucket_rows,
    )
    assert connected_components(
        fingerprints.tolist(), values(edges, "node", "root")
    ) == near_duplicate_groups(fingerprints.tolist(), distance)


def test_deduplication_keeps_one_unmodified_row_per_group(odd, nothing):
    deduplicated_df = drop_near_duplicates(odd)
    assert values(deduplicated_df, "doc_id") == [
        None,
        0,
        3,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        13,
        13,
    ]
    assert (
        deduplicated_df.columns == odd.columns
        and deduplicated_df.exceptAll(odd).isEmpty()
    )
    assert drop_near_duplicates(nothing).isEmpty()
