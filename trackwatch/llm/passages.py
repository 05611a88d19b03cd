"""Split texts into passages and encode each passage as a compact, vocabulary-free feature vector."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from trackwatch.llm.texts import (
    NON_WHITESPACE,
    split_at_offsets,
    flatten_to_bytes,
    histograms_by_group,
    group_ids_from_bounds,
    slice_by_bytes,
    split_words,
    hash_words,
)

PASSAGE_BYTES = 512

# Character classes used for the bigram features. All other ASCII bytes map to class 0.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:'\"-()",
    "!?",
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 2
_LENGTH_BINS = 8
_WORD_BUCKETS = 32
NUM_FEATURES = _NUM_CHAR_CLASSES**2 + _LENGTH_BINS + _WORD_BUCKETS + 4


def _build_char_class_table() -> bytes:
    class_by_byte = {
        ord(char): class_id
        for class_id, chars in enumerate(_CHAR_CLASSES, 1)
        for char in chars
    }
    return bytes(
        class_by_byte.get(byte, 0) if byte < 128 else _NUM_CHAR_CLASSES - 1
        for byte in range(256)
    )


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with ``NUM_FEATURES`` features per passage, and the row bounds of each text.

    Each text is split into evenly sized passages of at most ``PASSAGE_BYTES``; an empty text yields one empty passage.
    The features are character-class bigrams, word lengths, hashed words, three repetition rates and passage length.
    """
    data, text_offsets = flatten_to_bytes(texts)
    sizes = np.diff(text_offsets)
    passage_counts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    bounds = np.append(0, np.cumsum(passage_counts))
    text_ids = group_ids_from_bounds(bounds)
    n_passages = bounds[-1]
    offsets = np.append(
        text_offsets[text_ids]
        + (np.arange(n_passages) - bounds[text_ids])
        * sizes[text_ids]
        // passage_counts[text_ids],
        len(data),
    )
    passages = split_at_offsets(data, offsets)
    return (
        np.vstack(
            [
                _extract_features(passages[batch_slice])
                for batch_slice in slice_by_bytes(passages)
            ]
        ),
        bounds,
    )


def _extract_features(passages: pa.Array) -> np.ndarray:
    (data, offsets), n_passages = flatten_to_bytes(passages), len(passages)
    classes = np.frombuffer(
        data.tobytes().translate(_build_char_class_table()), np.uint8
    )
    prev_classes = np.roll(classes, 1)
    prev_classes[offsets[offsets < len(data)]] = _build_char_class_table()[ord(" ")]
    bigram_counts = histograms_by_group(
        prev_classes * _NUM_CHAR_CLASSES + classes,
        _NUM_CHAR_CLASSES**2,
        group_ids_from_bounds(offsets),
        n_passages,
    )

    words = split_words(passages, NON_WHITESPACE)
    hashes = (hash_words(words) >> 33).astype(np.int64)
    passage_ids = group_ids_from_bounds(words.bounds)
    prev_hashes = np.where(np.diff(passage_ids, prepend=-1), -1, np.roll(hashes, 1))
    length_counts = histograms_by_group(
        np.minimum(np.diff(words.offsets) // 2 - 1, _LENGTH_BINS - 1),
        _LENGTH_BINS,
        passage_ids,
        n_passages,
    )
    bucket_counts = histograms_by_group(
        hashes % _WORD_BUCKETS, _WORD_BUCKETS, passage_ids, n_passages
    )
    repeat_counts = np.column_stack(
        [
            np.bincount(passage_ids[hashes == prev_hashes], minlength=n_passages),
            _count_repeated_hashes(hashes, passage_ids, n_passages),
            _count_repeated_hashes(
                hashes ^ prev_hashes << 1 & 0xFFFFFFFF, passage_ids, n_passages
            ),
        ]
    )
    n_bytes = np.diff(offsets)[:, None]
    n_words = np.maximum(np.diff(words.bounds), 1)[:, None]
    normalized = [
        np.sqrt(bigram_counts / np.maximum(n_bytes, 1)),
        np.hstack([length_counts, bucket_counts, repeat_counts]) / n_words,
    ]
    return np.hstack([*normalized, n_bytes / PASSAGE_BYTES])


def _count_repeated_hashes(
    hashes: np.ndarray, passage_ids: np.ndarray, n_passages: int
) -> np.ndarray:
    """Count, per passage, the 32-bit hashes that duplicate an earlier hash in the same passage."""
    keys = np.sort(passage_ids << 32 | hashes)
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=n_passages)
