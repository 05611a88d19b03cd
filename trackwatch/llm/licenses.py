"""License notice detection using a positional index of each notice's rarest words.

The first pass computes the document frequency of every notice word. A notice's anchors are its words with the highest
inverse document frequency (IDF). The second pass indexes the anchor positions in each text, intersects the posting
lists using the anchors' relative offsets in the notice, and verifies the key phrases at the remaining candidates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackwatch.llm.license_notices import NOTICES, Notice
from trackwatch.llm.texts import (
    ALPHANUMERIC,
    split_at_offsets,
    collect_by_group,
    group_ids_from_bounds,
    map_text_slices,
    map_texts,
    split_words,
)

_MAX_ANCHORS = 6
# Maximum distance, in words, from a word's expected position. Allows for insertions and deletions.
_MAX_SHIFT = 6
_SHIFTS = range(-_MAX_SHIFT, _MAX_SHIFT + 1)
_SCAN_SCHEMA = "struct<n_words: long, licenses: array<struct<word: long, notice: string, label: string, score: double>>>"


class _Template(NamedTuple):
    """A notice encoded as word ids. ``anchors`` and ``phrases`` index into ``words``; anchor 0 is in phrase 0."""

    words: np.ndarray
    weights: np.ndarray
    anchors: np.ndarray
    phrases: list[np.ndarray]


def scan_licenses(
    docs: DataFrame, notices: Sequence[Notice] = NOTICES, min_score: float = 0.7
) -> DataFrame:
    """Add ``n_words`` and ``licenses``: every match as (``word``, ``notice``, ``label``, ``score``), in text order.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match must contain at least
    half of the notice's anchors, all of its key phrases, and ``min_score`` of its words weighted by IDF. ``word`` is
    the zero-based word offset of the first key phrase. An empty text has no words and no matches.
    """
    words = sorted({word for notice in notices for word in _words(notice.text)})
    vocabulary = pa.array([word + b" " for word in words], pa.large_binary())
    word_to_id = {word: word_id for word_id, word in enumerate(words)}
    idf = _compute_idf(docs, vocabulary)
    templates = {notice: _build_template(notice, word_to_id, idf) for notice in notices}
    scan_result = map_texts(
        docs, partial(_scan_batch, vocabulary, templates, min_score), _SCAN_SCHEMA
    )
    return docs.withColumns(
        {"n_words": scan_result["n_words"], "licenses": scan_result["licenses"]}
    )


def _words(text: str) -> list[bytes]:
    return text.encode().translate(ALPHANUMERIC).split()


def _encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of each word (-1 if out of vocabulary) and the word bounds of each text."""
    words = split_words(texts, ALPHANUMERIC)
    return (
        pc.index_in(split_at_offsets(words.data, words.offsets), vocabulary)
        .fill_null(-1)
        .to_numpy(),
        words.bounds,
    )


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    vocab_size = len(vocabulary)

    def count_doc_freqs(texts: pa.Array) -> pa.Table:
        word_ids, bounds = _encode_words(texts, vocabulary)
        doc_word_keys = np.sort(
            (group_ids_from_bounds(bounds) * vocab_size + word_ids)[word_ids >= 0]
        )
        counts = np.bincount(
            doc_word_keys[np.diff(doc_word_keys, prepend=-1) > 0] % vocab_size,
            minlength=vocab_size,
        )
        return pa.table(
            {
                "word": np.arange(vocab_size + 1),
                "documents": np.append(counts, len(texts)),
            }
        )

    # The extra entry after the last word holds the total document count.
    counts = dict(
        map_text_slices(docs, count_doc_freqs, "word long, documents long")
        .groupBy("word")
        .agg(F.sum("documents"))
        .collect()
    )
    doc_freqs = np.array([counts.get(word_id, 0) for word_id in range(vocab_size + 1)])
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _build_template(
    notice: Notice, word_to_id: dict[bytes, int], idf: np.ndarray
) -> _Template:
    words, phrases = _words(notice.text), []
    for phrase in map(_words, notice.key_phrases or [notice.text]):
        start = next(
            (
                start
                for start in range(len(words))
                if words[start : start + len(phrase)] == phrase
            ),
            None,
        )
        if start is None or not phrase:
            raise ValueError(f"a key phrase of {notice.name} is not in its text")
        phrases.append(np.arange(start, start + len(phrase)))
    word_ids = np.array([word_to_id[word] for word in words])
    idf_order = np.argsort(-idf[word_ids], kind="stable")
    pivot = idf_order[np.isin(idf_order, phrases[0])][0]
    anchors = np.append(pivot, idf_order[idf_order != pivot])[:_MAX_ANCHORS]
    return _Template(word_ids, idf[word_ids] / idf[word_ids].sum(), anchors, phrases)


class _AnchorIndex:
    """A positional inverted index of the anchor words in a batch of texts."""

    def __init__(
        self, word_ids: np.ndarray, bounds: np.ndarray, anchor_ids: np.ndarray
    ) -> None:
        self._words, self._bounds = word_ids, bounds
        positions = np.flatnonzero(np.isin(word_ids, anchor_ids))
        self._positions = positions[np.argsort(word_ids[positions], kind="stable")]
        self._keys = word_ids[self._positions]

    def _postings(self, word_id: int) -> np.ndarray:
        return self._positions[
            slice(*np.searchsorted(self._keys, [word_id, word_id + 1]))
        ]

    def _candidates(self, template: _Template) -> np.ndarray:
        """Return the start positions implied by the first anchor's postings where at least half the anchors match."""
        pivot = template.anchors[0]
        starts = self._postings(template.words[pivot]) - pivot
        votes = np.zeros(len(starts), int)
        for anchor in template.anchors if len(starts) else ():
            postings = self._postings(template.words[anchor])
            expected = starts + anchor
            votes += np.searchsorted(postings, expected - _MAX_SHIFT) < np.searchsorted(
                postings, expected + _MAX_SHIFT + 1
            )
        return starts[2 * votes >= len(template.anchors)]

    def matches(
        self, template: _Template, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of the first key phrase and the score for each verified candidate."""
        starts = self._candidates(template)
        if not len(starts):
            return starts, np.zeros(0)
        text_ids = (
            np.searchsorted(self._bounds, starts + template.anchors[0], "right") - 1
        )
        text_start = self._bounds[text_ids, None]
        text_end = self._bounds[text_ids + 1, None]

        def match_words(offsets: np.ndarray, shift: int) -> np.ndarray:
            positions = starts[:, None] + offsets + shift
            return (
                (text_start <= positions)
                & (positions < text_end)
                & (self._words.take(positions, mode="clip") == template.words[offsets])
            )

        verified = match_words(template.phrases[0], 0).all(axis=1)
        for phrase in template.phrases[1:]:
            verified &= np.any(
                [match_words(phrase, shift).all(axis=1) for shift in _SHIFTS], axis=0
            )
        is_present = np.any(
            [match_words(np.arange(len(template.words)), shift) for shift in _SHIFTS],
            axis=0,
        )
        scores = np.round(is_present @ template.weights, 9)
        verified &= scores >= min_score
        return starts[verified] + template.phrases[0][0], scores[verified]


def _scan_batch(
    vocabulary: pa.Array,
    templates: dict[Notice, _Template],
    min_score: float,
    texts: pa.Array,
) -> pa.Array:
    word_ids, bounds = _encode_words(texts, vocabulary)
    index = _AnchorIndex(
        word_ids,
        bounds,
        np.concatenate(
            [template.words[template.anchors] for template in templates.values()]
        ),
    )
    positions, scores = zip(
        *(index.matches(template, min_score) for template in templates.values())
    )
    notice_ids = np.repeat(np.arange(len(templates)), [len(hits) for hits in positions])
    order = np.argsort(np.concatenate(positions), kind="stable")
    sorted_positions = np.concatenate(positions)[order]
    sorted_scores = np.concatenate(scores)[order]
    notice_ids = notice_ids[order]
    text_ids = np.searchsorted(bounds, sorted_positions, "right") - 1
    fields = {
        "word": sorted_positions - bounds[text_ids],
        "notice": pa.array([notice.name for notice in templates]).take(notice_ids),
        "label": pa.array([notice.label for notice in templates]).take(notice_ids),
        "score": sorted_scores,
    }
    matches = collect_by_group(
        pa.record_batch(fields).to_struct_array(), text_ids, len(texts)
    )
    return pa.record_batch(
        {"n_words": np.diff(bounds), "licenses": matches}
    ).to_struct_array()
