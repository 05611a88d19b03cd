"""Tests for benchmark decontamination, using synthetic benchmark items and edited copies of them."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_session_with_config, values
from trackwatch.llm import queries
from trackwatch.llm.alignment import align
from trackwatch.llm.corpus import read_table
from trackwatch.llm.decontamination import drop_contaminated, find_leaks

BENCHMARK_ITEM = generate_text(100, 40)


def benchmark(spark, *texts):
    table = pa.table(
        {
            "item_id": pa.array(range(len(texts)), pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for row, column in np.ndindex(len(item), len(passage)):
        diagonal = scores[row, column] + (2 if item[row] == passage[column] else -1)
        scores[row + 1, column + 1] = max(
            0, diagonal, scores[row, column + 1] - 1, scores[row + 1, column] - 1
        )
    return scores.max()


def test_alignment_matches_smith_waterman_reference():
    rng = np.random.default_rng(0)
    for _ in range(200):
        item, passage = (
            rng.integers(4, size=rng.integers(1, size)) for size in (12, 30)
        )
        score, first, last = align(item, passage)
        assert (
            score
            == reference_alignment_score(item, passage)
            == reference_alignment_score(item, passage[first : last + 1])
        )


def test_sample_corpus_leaks_match_substring_search(spark, corpus):
    def normalize(rows):
        return [
            (key, " ".join(text.lower().replace(",", "").replace(".", "").split()))
            for key, text in rows
        ]

    docs = normalize(values(read_table(spark, corpus, "documents"), "doc_id", "text"))
    items = normalize(values(read_table(spark, corpus, "benchmark"), "item_id", "text"))
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    ]
    assert (
        expected
        and values(queries.benchmark_leaks(spark, corpus), "doc_id", "item_id")
        == expected
    )


def test_detects_edited_and_partial_copies_but_not_short_or_scrambled_ones(spark):
    words = BENCHMARK_ITEM.split()
    copies = [
        BENCHMARK_ITEM.upper().replace(" ", " — "),
        " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words)),
        " ".join(word for i, word in enumerate(words) if i % 5),
        " ".join(
            f"{word} indeed" if i % 5 == 0 else word for i, word in enumerate(words)
        ),
        " ".join(words[20:] + words[:20]),
        " ".join(words[10:23]),
    ]
    clean = [" ".join(words[10:18]), " ".join(Random(0).sample(words, 40))]
    texts = [
        f"{generate_text(n, 5000)} {passage} {generate_text(-n, 30)}"
        for n, passage in enumerate(copies + clean, 1)
    ]
    no_broadcast_session = create_session_with_config(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    leaks = find_leaks(
        documents(no_broadcast_session, texts),
        benchmark(no_broadcast_session, BENCHMARK_ITEM),
    )
    actual = values(leaks, "doc_id", "score", "first_word", "last_word")
    assert [row[0] for row in actual] == list(range(len(copies)))
    assert actual[0] == (0, 1.0, 5000, 5039)


def test_detects_copies_with_no_shared_trigrams(spark):
    words = BENCHMARK_ITEM.split()
    replaced = " ".join("other" if i % 3 == 2 else word for i, word in enumerate(words))
    copies = [
        replaced,
        replaced.replace("other", ""),
        " indeed ".join(map(" ".join, zip(words[::2], words[1::2]))),
    ]
    texts = [
        f"{generate_text(n, 300)} {passage} {generate_text(-n, 30)}"
        for n, passage in enumerate(copies, 1)
    ]
    leaks = find_leaks(documents(spark, texts), benchmark(spark, BENCHMARK_ITEM))
    assert values(leaks, "doc_id", "score", "first_word") == [
        (0, 41 / 80, 300),
        (1, 41 / 80, 300),
        (2, 61 / 80, 300),
    ]


def test_detects_high_frequency_item_in_every_document(spark):
    cjk_item = "".join(chr(0x4E00 + 7 * i) for i in range(30))
    docs = documents(
        spark,
        [f"{generate_text(n, 20)} {BENCHMARK_ITEM}" for n in range(101, 401)]
        + [f"前文{cjk_item}。"],
    )
    leaks = find_leaks(docs, benchmark(spark, BENCHMARK_ITEM, BENCHMARK_ITEM, cjk_item))
    assert values(leaks.groupBy("item_id").count(), "item_id", "count") == [
        (0, 300),
        (1, 300),
        (2, 1),
    ]


@pytest.mark.parametrize("copies", [50, 101, 5000])
def test_detects_excerpts_regardless_of_document_frequency(spark, copies):
    items = [generate_text(-1, 59), generate_text(-2, 59)]
    first_words, second_words = (item.split() for item in items)
    excerpts = [
        " ".join(first_words[20:33]),
        " ".join([*second_words[20:27], "other", *second_words[28:35]]),
    ]
    # Pad with digit-only words so the padding cannot accidentally extend a match.
    docs = documents(
        spark,
        [
            f"{generate_text(n, 10, '0123456789')} {excerpts[n % 2]}"
            for n in range(2 * copies)
        ],
    )
    actual = values(
        find_leaks(docs, benchmark(spark, *items)), "doc_id", "item_id", "first_word"
    )
    assert actual == [(n, n % 2, 10) for n in range(2 * copies)]


def test_detects_close_matches_of_short_items_except_common_phrases(spark):
    items = [
        generate_text(-1, 3),
        generate_text(-2, 5),
        generate_text(-3, 6),
        generate_text(-4, 8),
        "all of the above",
    ]
    words = items[3].split()
    passages = [
        *items[:3],
        " ".join([*words[:3], "other", *words[4:]]),
        " ".join(words[:5]),
        items[4],
    ]
    texts = [
        f"{generate_text(n, 10)} {passage} {generate_text(n + 100, 10)}"
        for n, passage in enumerate(passages, 10)
    ]
    boilerplate = [
        f"the {generate_text(n, 3)} of {items[1]} above all" for n in range(200, 500)
    ]
    docs = documents(spark, texts + boilerplate).union(
        documents(spark, [items[2]] * 2000, doc_id=[999] * 2000)
    )
    actual = values(
        find_leaks(docs, benchmark(spark, *items)), "doc_id", "item_id", "score"
    )
    boilerplate_leaks = [(n, 1, 1.0) for n in range(6, 306)]
    assert actual == [
        (0, 0, 1.0),
        (1, 1, 1.0),
        (2, 2, 1.0),
        (3, 3, 13 / 16),
        *boilerplate_leaks,
        (999, 2, 1.0),
    ]


def test_deduplicates_leaks_from_duplicate_documents_and_items(spark, odd):
    items = benchmark(spark, generate_text(2, 80))
    assert values(find_leaks(odd, items.union(items)), "doc_id", "item_id") == [
        (11, 0),
        (12, 0),
    ]


def test_drops_only_contaminated_rows_despite_null_or_duplicate_ids(
    spark, odd, nothing
):
    leaked = {generate_text(2, 80), generate_text(3, 50)}
    items = benchmark(spark, None, "", "two words", *leaked)
    result = drop_contaminated(odd, items.union(items))
    assert result.columns == odd.columns
    assert sorted(map(str, values(result, "text"))) == sorted(
        str(text) for _, text in EDGE_CASE_ROWS if text not in leaked
    )
    assert drop_contaminated(odd, benchmark(spark)).count() == len(EDGE_CASE_ROWS)
    assert drop_contaminated(nothing, items).isEmpty()
