"""Tests for the text array helpers against plain Python equivalents."""

from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import generate_text
from trackwatch.llm.texts import NON_WHITESPACE, slice_by_bytes, split_words, hash_words

TEXTS = st.lists(st.text(" \t\n\x00aB.é東", max_size=30), min_size=1, max_size=20)


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS)
def test_split_words_on_sliced_array_matches_python_split(texts):
    data, offsets, bounds = split_words(
        pa.array(["before", *texts])[1:], NON_WHITESPACE
    )
    actual = [
        data[offsets[start] : offsets[end]].tobytes() for start, end in pairwise(bounds)
    ]
    assert actual == [
        b"".join(word + b" " for word in text.encode().lower().split())
        for text in texts
    ]


@settings(database=None, deadline=None, derandomize=True)
@given(TEXTS, st.integers(1, 2000))
def test_slices_cover_every_text_once(texts, chunk_bytes):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in slice_by_bytes(pa.array(texts), chunk_bytes)
    ]
    assert all(chunks) and sum(chunks, []) == texts


def test_word_hash_is_independent_of_position_in_long_text():
    text = generate_text(0, 100_000)
    pairs = set(
        zip(
            text.split(),
            hash_words(split_words(pa.array([text]), NON_WHITESPACE)).tolist(),
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )
