"""Tests for exact duplicate detection, using a DuckDB GROUP BY on the full text as the reference."""

from __future__ import annotations

import duckdb
import pytest

from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, create_session_with_config, values
from trackwatch.llm import queries
from trackwatch.llm.chunk_recipes import (
    exact_duplicate_groups,
    build_chunk_recipes,
    split_into_chunks,
)
from trackwatch.llm.corpus import read_table
from trackwatch.llm.queries_sql import EXACT_DUPLICATES


def run_reference_sql(docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return connection.sql(EXACT_DUPLICATES).to_arrow_table()


def test_matches_reference_on_sample_corpus(spark, corpus):
    assert_same_rows(
        queries.exact_duplicates(spark, corpus),
        run_reference_sql(read_table(spark, corpus, "documents")),
    )


@pytest.mark.parametrize("table", ["odd", "nothing"])
def test_matches_reference_on_edge_case_and_empty_input(request, table):
    docs = request.getfixturevalue(table)
    assert_same_rows(exact_duplicate_groups(docs), run_reference_sql(docs))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_hash_collisions_and_reordered_chunks_cause_no_false_duplicates(
    spark, broadcast_bytes
):
    texts = [f"{i:b}" for i in range(400)] + [
        " ".join(f"{i:b}") for i in range(0, 400, 3)
    ]
    docs = documents(spark, [*texts, "a b", "ab", "a\x0bb", "a\x1cb"])
    groups = exact_duplicate_groups(
        docs, min_bytes=2, digest_bits=1, broadcast_bytes=broadcast_bytes
    )
    assert_same_rows(groups, run_reference_sql(docs))


def test_chunk_id_assignment_adds_no_extra_shuffle(spark, capsys):
    session = create_session_with_config(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
    build_chunk_recipes(documents(session, [generate_text(0, 1000)] * 3)).explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "hashpartitioning" in line
    ]
    assert len(shuffles) == 1 and "chunk" not in shuffles[0]


@pytest.mark.parametrize(
    "letters", ["abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуф"]
)
def test_chunks_reconstruct_text_and_resynchronize_after_insertion(spark, letters):
    text = generate_text(0, 8000, letters)
    chunks = values(
        split_into_chunks(documents(spark, [text, "inserted" + text]), 256),
        "doc_id",
        "place",
        "chunk",
    )
    original, shifted = (
        [chunk for doc_id, _, chunk in chunks if doc_id == target_id]
        for target_id in (0, 1)
    )
    assert b"".join(original) == text.replace(" ", "").encode()
    assert len({*original} & {*shifted}) > 0.9 * len(original) > 20
