"""Tests for license scanning, using a brute-force search as the reference."""

from __future__ import annotations

import re
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_records, values
from trackwatch.llm import queries
from trackwatch.llm.corpus import read_table
from trackwatch.llm.license_notices import NOTICES, Notice
from trackwatch.llm.licenses import scan_licenses

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
SUMMARY_COLUMNS = [
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
]


def brute_force_scan(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def scan_notice_scores(spark, texts):
    rows = collect_records(scan_licenses(documents(spark, texts)), "doc_id")
    return [
        {match["notice"]: match["score"] for match in row["licenses"]} for row in rows
    ]


def test_base_license_references_match_brute_force_scan(spark, corpus, odd, tmp_path):
    rng = Random(1)
    fragments = [
        "under the",
        "MIT",
        "mit-license",
        "Apache License,",
        "version",
        "2.0",
        "CC",
        "by_nc",
    ]
    random_docs = documents(
        spark,
        (" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)),
    )
    docs = (
        read_table(spark, corpus, "documents")
        .unionByName(odd, True)
        .unionByName(random_docs, True)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = sort_rows(
        brute_force_scan(*row) for row in values(docs, "doc_id", "text")
    )
    assert (
        values(queries.document_licenses(spark, str(tmp_path)), *SUMMARY_COLUMNS)
        == expected
    )


def test_detects_every_notice_at_end_of_text(spark):
    doc_scores = scan_notice_scores(
        spark, [f"{generate_text(0, 500)} {notice.text.upper()}" for notice in NOTICES]
    )
    assert [scores.get(notice.name) for notice, scores in zip(NOTICES, doc_scores)] == [
        1.0
    ] * len(NOTICES)


def test_notice_matching_tolerates_edits_but_requires_key_phrases_and_order(spark):
    grant = next(notice.text for notice in NOTICES if notice.name == "mit-grant")
    edited = grant.replace("any person", "every person or body").replace(
        "associated ", ""
    )
    negated = grant.replace("without restriction", "with restriction")
    fragmented = grant.replace(" a ", generate_text(0, 90))
    edited_scores, *other_scores = scan_notice_scores(
        spark, [edited, negated, fragmented, "under the MIT", "License"]
    )
    assert 0.7 <= edited_scores["mit-grant"] < 1
    assert other_scores == [{}] * 4


def test_handles_edge_case_and_empty_input_and_rejects_invalid_notices(nothing, odd):
    assert scan_licenses(nothing).isEmpty()
    assert scan_licenses(odd).count() == len(EDGE_CASE_ROWS)
    with pytest.raises(ValueError, match="not in its text"):
        scan_licenses(nothing, [Notice("own", "own", "some words", ("other words",))])
