"""Language identification with bit-sliced Bloom filters.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are interleaved, with one bit
per language in every slot, so a single lookup returns a bitmask of all languages that contain an n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit

from trackwatch.llm.texts import (
    SLICE_BYTES,
    SPACE,
    build_translation_table,
    count_set_bits,
    group_ids_from_bounds,
    map_text_slices,
    map_texts,
    splitmix64_mix,
    split_words,
)
from trackwatch.session import checkpoint

UNDETERMINED = "und"
# N-gram lengths in bytes. Short n-grams cover unseen words; long ones distinguish closely related languages.
_NGRAM_LENGTHS = (3, 5)
_NUM_HASHES = 3
_LETTERS = build_translation_table(lambda byte: byte.isalpha() or not byte.isascii())
_COUNT_WINDOW_BYTES = 2**21


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, most frequent language first. Bit ``i`` of each slot maps to ``languages[i]``."""

    languages: tuple[str, ...]
    slots: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    docs: DataFrame,
    min_share: float = 2e-6,
    slot_bits: int = 22,
    max_languages: int = 256,
) -> LanguageFilters:
    """Build a Bloom filter per language from the n-gram counts of documents with a non-null ``lang``.

    A filter includes only n-grams with a relative frequency of at least ``min_share`` in its language. This caps it
    at ``1 / min_share`` entries and keeps occasional foreign words from saturating it. The model uses
    ``2 ** slot_bits`` bits per language. More than ``max_languages`` distinct languages raises ``ValueError``, which
    bounds the size of the model sent to the executors.
    """
    labelled = docs.select("text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    partial_counts = map_text_slices(
        labelled,
        _count_ngrams,
        "lang string, gram long, n long",
        "lang",
        size=_COUNT_WINDOW_BYTES,
    )
    counts = checkpoint(
        partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    languages = tuple(
        row.lang
        for row in totals.orderBy(desc("total"), "lang").take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the documents name more than {max_languages} languages")

    def build_filter(ngrams: pa.Table) -> pa.Table:
        bits = np.zeros(2**slot_bits, bool)
        bits[
            np.concatenate(_slots(ngrams["gram"].to_numpy().view(np.uint64), len(bits)))
        ] = True
        return pa.table(
            {"lang": ngrams["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    frequent_ngrams = counts.join(broadcast(totals), "lang").filter(
        col("n") >= min_share * col("total")
    )
    filters = (
        frequent_ngrams.select("lang", "gram")
        .groupBy("lang")
        .applyInArrow(build_filter, "lang string, bits binary")
    )
    slots = np.zeros((2**slot_bits, -(-len(languages) // 8)), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang, packed_bits in filters.collect():
        lang_index, bits = languages.index(lang), np.unpackbits(
            np.frombuffer(packed_bits, np.uint8)
        )
        slots[:, lang_index // 8] |= bits << lang_index % 8
        fill_ratios[lang_index] = bits.mean()
    return LanguageFilters(languages, slots, fill_ratios**_NUM_HASHES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of n-grams found in that language, corrected for false positives.

    Ties go to the language with more training text. Null texts and texts without letters are labelled ``und`` with
    score 0, as are all texts if there was no training data.
    """
    if not filters.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    prediction = map_texts(
        docs,
        partial(_identify_batch, filters),
        "struct<lang_pred: string, score: double>",
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _iter_ngrams(
    texts: pa.Array, window_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams ending at each byte, and the text bounds, for every window and n-gram length.

    Each n-gram's bytes are packed into one integer. An n-gram never extends past the space preceding its word.
    """
    words = split_words(pc.utf8_lower(texts), _LETTERS)
    for start in range(0, len(words.data), window_bytes):
        overlap = min(start, max(_NGRAM_LENGTHS))
        data = words.data[start - overlap : start + window_bytes]
        ngrams = data.astype(np.uint64)
        word_starts = np.append(0, np.flatnonzero(data[:-1] == SPACE) + 1)
        bounds = np.clip(words.offsets[words.bounds] - start, 0, len(data) - overlap)
        for length in range(2, max(_NGRAM_LENGTHS) + 1):
            ngrams = np.roll(ngrams, 1)
            ngrams[word_starts] = SPACE
            ngrams <<= 8
            ngrams |= data
            if length in _NGRAM_LENGTHS:
                yield ngrams[overlap:], bounds


def _slots(ngrams: np.ndarray, num_slots: int) -> list[np.ndarray]:
    base_hash = splitmix64_mix(ngrams).view(np.int64)
    step = base_hash >> 32 | 1
    return [(base_hash + i * step) & (num_slots - 1) for i in range(_NUM_HASHES)]


def _count_ngrams(texts: pa.Array, langs: pa.Array) -> pa.Table:
    tables = [
        pa.schema(
            {"lang": langs.type, "gram": pa.int64(), "n": pa.int64()}
        ).empty_table()
    ]
    for lang in langs.unique():
        for ngrams, _ in _iter_ngrams(
            texts.filter(pc.equal(langs, lang)), _COUNT_WINDOW_BYTES
        ):
            unique_ngrams, counts = np.unique(ngrams.view(np.int64), return_counts=True)
            tables.append(
                pa.table(
                    {
                        "lang": pa.repeat(lang, len(unique_ngrams)),
                        "gram": unique_ngrams,
                        "n": counts,
                    }
                )
            )
    return pa.concat_tables(tables)


def _identify_batch(filters: LanguageFilters, texts: pa.Array) -> pa.Array:
    hits = np.zeros((len(texts), len(filters.languages)))
    ngram_counts = np.zeros(len(texts))
    for ngrams, bounds in _iter_ngrams(texts, SLICE_BYTES):
        masks = np.bitwise_and.reduce(
            [
                filters.slots.take(indices, axis=0)
                for indices in _slots(ngrams, len(filters.slots))
            ]
        )
        hits += count_set_bits(masks, group_ids_from_bounds(bounds), len(texts))[
            :, : len(filters.languages)
        ]
        ngram_counts += np.diff(bounds)
    hit_rates = hits / np.maximum(ngram_counts, 1)[:, None]
    # Correct for false positives, which would otherwise bias the prediction towards more saturated filters.
    fp_rates = filters.false_positive_rates
    scores = np.clip((hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1)
    has_letter = pc.match_substring_regex(texts, r"\pL")
    predictions = pc.if_else(
        has_letter,
        pa.array(filters.languages).take(scores.argmax(axis=1)),
        UNDETERMINED,
    )
    return pa.StructArray.from_arrays(
        [predictions, pc.if_else(has_letter, scores.max(axis=1), 0.0)],
        ["lang_pred", "score"],
    )
