"""Tests for token counts against encoding each text directly with the tokenizer."""

from __future__ import annotations

import os
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import documents, sort_rows
from tests.support import values
from trackwatch.llm import queries
from trackwatch.llm.corpus import read_table
from trackwatch.llm.tokens import count_tokens


def tokenizer_file(name=queries.TOKENIZER):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(docs, name=queries.TOKENIZER):
    ids, texts = zip(
        *((doc_id, text or "") for doc_id, text in values(docs, "doc_id", "text"))
    )
    if name.endswith(".model"):
        encodings = SentencePieceProcessor(model_file=tokenizer_file(name)).encode(
            list(texts)
        )
    else:
        encodings = Tokenizer.from_file(tokenizer_file(name)).encode_batch(
            list(texts), add_special_tokens=False
        )
    return sort_rows(
        zip(ids, (len(text.encode()) for text in texts), map(len, encodings))
    )


def test_sample_corpus_counts_match_reference(spark, corpus):
    expected = [
        (*row, row[2] > 2048)
        for row in reference_token_counts(read_table(spark, corpus, "documents"))
    ]
    assert (
        values(
            queries.token_counts(spark, corpus),
            "doc_id",
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        (queries.TOKENIZER, 0),
        (queries.TOKENIZER, 2000),
        ("byte_bpe_50k.json", 2000),
        ("piece_bpe_32k.model", 2000),
    ],
)
def test_edge_case_and_random_texts_match_reference_with_low_broadcast_limit(
    spark, odd, name, broadcast_bytes
):
    rng = Random(2)
    fragments = [
        *"    \n\t\x1c\x85 　aBs'7!.,é́Σ東の",
        "'ll",
        "<|endoftext|>",
        "<|",
        "</s>",
        "\u2581",
    ]
    random_docs = documents(
        spark,
        ("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)),
    )
    docs = odd.unionByName(random_docs, allowMissingColumns=True)
    counts = count_tokens(docs, tokenizer_file(name), broadcast_bytes)
    assert values(counts, "doc_id", "n_bytes", "n_tokens") == reference_token_counts(
        docs, name
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "piece_bpe_32k.model"])
def test_handles_empty_table_and_null_or_empty_text(spark, nothing, name):
    assert count_tokens(nothing, tokenizer_file(name)).isEmpty()
    assert values(
        count_tokens(documents(spark, [None, ""]), tokenizer_file(name)), "n_tokens"
    ) == [0, 0]


def test_rejects_tokenizer_without_pre_tokenizer(nothing, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenizer.pre_tokenizer = None
    tokenizer.save(str(tmp_path / "whole.json"))
    with pytest.raises(ValueError, match="does not split"):
        count_tokens(nothing, str(tmp_path / "whole.json"))
