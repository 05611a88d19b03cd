"""Tests for excluding documents by key."""

from __future__ import annotations

import pytest

from tests.llm.support import make_edge_case_documents, generate_text
from tests.support import assert_same_rows, create_session_with_config
from trackwatch.llm.corpus import document_key, exclude_by_keys
from trackwatch.session import checkpoint


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_keys_only_within_limit(spark, capsys, limit, join):
    docs = make_edge_case_documents(
        create_session_with_config(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        )
    )
    is_excluded = docs["text"].eqNullSafe(generate_text(3, 50))
    result = exclude_by_keys(
        docs,
        checkpoint(docs.filter(is_excluded).select(document_key(docs).alias("key"))),
        limit,
    )
    result.explain()
    assert join in capsys.readouterr().out
    assert_same_rows(result, docs.filter(~is_excluded))
