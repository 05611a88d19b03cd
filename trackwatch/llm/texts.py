"""Vectorized text kernels, and two helpers for applying a kernel to a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from trackwatch.llm.corpus import text_or_empty

SPACE = 0x20
# Kernels allocate several values per input byte; at this slice size they still fit in the CPU cache.
SLICE_BYTES = 2**19
# Per-row overhead added to each text's size, so that a slice of empty texts is also bounded.
_ROW_BYTES = 256
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**64)
_WORD_BATCH_SIZE = 2**15


def build_translation_table(is_word_byte: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lowercases A-Z and maps bytes that fail ``is_word_byte`` to spaces."""
    all_bytes = (bytes([value]) for value in range(256))
    return b"".join(byte.lower() if is_word_byte(byte) else b" " for byte in all_bytes)


NON_WHITESPACE = build_translation_table(lambda byte: not byte.isspace())
ALPHANUMERIC = build_translation_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> list[slice]:
    """Split the array into contiguous slices, each at most ``size`` bytes plus one text."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    split_points = (np.flatnonzero(np.diff(cumulative_bytes // size)) + 1).tolist()
    return [
        slice(start, end) for start, end in pairwise([0, *split_points, len(texts)])
    ]


def sanitize_text(docs: DataFrame, column: str = "text") -> Column:
    """Prepare a text column for kernels: replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(text_or_empty(docs, column))


def map_texts(
    docs: DataFrame,
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Column:
    """Apply ``kernel`` to each slice in an Arrow UDF. It must return one ``return_type`` value per text."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in slice_by_bytes(texts, size)]
        )

    return arrow_udf(apply_kernel, return_type)(sanitize_text(docs))


def map_text_slices(
    docs: DataFrame,
    kernel: Callable[..., pa.Table],
    schema: str,
    *extra_columns: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel(texts, *extra_columns)`` to each slice and return its output rows, such as partial counts."""

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for row_slice in slice_by_bytes(batch.column(0), size):
                yield from kernel(*batch[row_slice].columns).to_batches()

    return docs.select(sanitize_text(docs).alias("text"), *extra_columns).mapInArrow(
        apply_kernel, schema
    )


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the segments of ``data`` between consecutive offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def group_ids_from_bounds(bounds: np.ndarray) -> np.ndarray:
    """Return each element's group id, where group ``i`` spans ``bounds[i]:bounds[i + 1]``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def collect_by_group(
    values: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Collect the values into one list per group. They must already be sorted by group id."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32), values
    )


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def histograms_by_group(
    values: np.ndarray, num_bins: int, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Compute one histogram per group for integer values in ``range(num_bins)``."""
    return np.bincount(
        group_ids * num_bins + values, minlength=num_groups * num_bins
    ).reshape(num_groups, num_bins)


def count_set_bits(
    byte_rows: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the rows in each group that have each bit set, least significant bit first."""
    bit_table = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    return np.hstack(
        [
            histograms_by_group(column, 256, group_ids, num_groups) @ bit_table
            for column in byte_rows.T
        ]
    )


class Words(NamedTuple):
    """The words of a batch of texts in one flat buffer, each followed by a single space.

    Word ``i`` starts at ``data[offsets[i]]``, and text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Normalize the texts with a table from ``build_translation_table`` and split them on spaces."""
    data, text_offsets = flatten_to_bytes(texts)
    data = np.frombuffer(
        np.insert(data, text_offsets[1:], SPACE).tobytes().translate(translation_table),
        np.uint8,
    )
    in_word = data != SPACE
    ends_word = ~in_word & np.roll(in_word, 1)
    bounds = np.searchsorted(
        np.flatnonzero(ends_word), text_offsets + np.arange(len(text_offsets))
    )
    data = data[in_word | ends_word]
    return Words(data, np.concatenate(([0], np.flatnonzero(data == SPACE) + 1)), bounds)


def hash_words(words: Words) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each word's bytes, normalized to be independent of its offset."""
    hashes = []
    for batch_start in range(0, len(words.offsets), _WORD_BATCH_SIZE):
        offsets = words.offsets[batch_start : batch_start + _WORD_BATCH_SIZE + 1]
        data, starts = words.data[offsets[0] : offsets[-1]], offsets[:-1] - offsets[0]
        powers, inverse_powers = (
            np.full(len(data), factor, np.uint64).cumprod()
            for factor in (_HASH_MULTIPLIER, _HASH_MULTIPLIER_INVERSE)
        )
        hashes.append(
            splitmix64_mix(
                np.add.reduceat(data * powers, starts) * inverse_powers[starts]
            )
        )
    return np.concatenate(hashes)
