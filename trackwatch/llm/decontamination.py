"""Seed-and-extend detection of benchmark items in training documents, including edited or paraphrased copies.

Every n-gram of an item is a seed. Joining the seeds to the document n-grams yields candidate passages, which are
verified with Smith-Waterman alignment. The benchmark can be arbitrarily large: only a bounded-size Bloom filter is
sent to the executors, and all matching is done with joins.

In both items and documents, an n-gram may skip one word before its last word (a skip-gram). Seeds therefore still
match when every third word is substituted, deleted or inserted.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trackwatch.llm.alignment import MATCH_SCORE, Alignment, align
from trackwatch.llm.corpus import document_key, exclude_by_keys
from trackwatch.llm.key_filter import BloomFilter
from trackwatch.llm.texts import (
    ALPHANUMERIC,
    collect_by_group,
    map_text_slices,
    map_texts,
    splitmix64_mix,
    split_words,
    hash_words,
)
from trackwatch.operators.keys import salted_join, with_group_stats
from trackwatch.session import checkpoint

# Tokenize scripts without spaces by character, and treat non-ASCII symbols as word separators, like ASCII ones.
_WORD_BREAKS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\x00-\x7F\pL\pN\pM]"
# Maximum shift, in words, that insertions and deletions may cause between consecutive seeds of a match.
_MAX_ALIGNMENT_DRIFT = 16
# A short match is discarded as a common phrase if its expected number of chance occurrences in the corpus exceeds this.
_MAX_EXPECTED_RANDOM_MATCHES = 0.001
_ITEM_FEATURES_SCHEMA = (
    "struct<words: array<long>, grams: array<struct<offset: long, gram: long>>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    min_score: float = 0.5,
    min_words: int = 7,
    enough_words: int = 13,
    close_score: float = 0.75,
) -> DataFrame:
    """Return one row per document ``key`` and matched ``item_id``, with the best ``score`` and its word span.

    Matching ignores case and punctuation. An alignment gains 2 points per matching word and loses 1 per edit, and
    ``score`` normalizes the points by those of an exact copy. An item matches if it reaches ``min_score`` (the default
    allows a third of its words to be substituted) or the points of ``enough_words`` matching words. Matches with fewer
    points than ``min_words`` matching words may be coincidental. They are kept only if they reach ``close_score`` and
    the item's words are too rare elsewhere in the corpus to co-occur by chance. Null items and items shorter than
    ``seed_words`` have no n-grams and never match.

    A passage is aligned if it has two seeds at consistent offsets, or its item's only seed. Seeds have no frequency
    cap, so every occurrence of a heavily duplicated item or excerpt is found. Rows with the same id and text are
    deduplicated in the result.
    """
    features = map_texts(
        benchmark, partial(_extract_item_features, seed_words), _ITEM_FEATURES_SCHEMA
    )
    item_features = benchmark.select("item_id", features.alias("described")).select(
        "item_id", "described.*"
    )
    item_features = checkpoint(
        item_features.withColumn("item", xxhash64("words"))
    ).filter(size("words") >= seed_words)
    items = item_features.drop("item_id").dropDuplicates(["item"])
    candidates = _candidates(
        docs, _find_seed_ngrams(docs, items, seed_words), seed_words
    )

    keyed_docs = docs.select(document_key(docs).alias("key"), "text")
    candidate_docs = keyed_docs.filter(
        BloomFilter(candidates.select("key.text_hash")).may_hold_column(
            col("key.text_hash")
        )
    )
    items_per_doc = collect_list(struct("item", "words", "starts")).alias("wanted")
    candidate_items = salted_join(
        candidates, items.drop("grams"), ["item"], "key", "inner"
    )
    alignment_inputs = candidate_docs.dropDuplicates(["key"]).join(
        candidate_items.groupBy("key").agg(items_per_doc), "key"
    )
    schema = "key struct<doc_id: long, text_hash: long>, item long, points long, first_word long, last_word long"
    alignments = map_text_slices(
        alignment_inputs, _align_candidates, schema, "key", "wanted"
    )

    item_lookup = item_features.select(
        "item", "item_id", (MATCH_SCORE * size("words")).alias("perfect")
    ).distinct()
    with_item_ids = salted_join(
        alignments,
        item_lookup,
        ["item"],
        "key",
        "inner",
        candidates.select("item", lit(1)),
    )
    scored = with_item_ids.withColumn("score", col("points") / col("perfect"))
    matches = scored.filter(
        (col("score") >= min_score) | (col("points") >= MATCH_SCORE * enough_words)
    )
    is_long = col("points") >= MATCH_SCORE * min_words
    if item_features.filter(close_score * size("words") < min_words).isEmpty():
        leaks = matches.filter(is_long)
    else:
        matches = checkpoint(matches.filter(is_long | (col("score") >= close_score)))
        leaks = matches.filter(is_long).unionByName(
            _filter_significant_matches(docs, items, matches.filter(~is_long))
        )
    return leaks.select(
        "key", "key.doc_id", "item_id", "score", "first_word", "last_word"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the rest unchanged."""
    return exclude_by_keys(
        docs,
        checkpoint(find_leaks(docs, benchmark, **thresholds).select("key").distinct()),
    )


def _filter_significant_matches(
    docs: DataFrame, items: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep the matches that are unlikely to occur by chance under a unigram model of the corpus.

    Word frequencies exclude the item's own copies. An edited copy is assumed to retain the most frequent words.
    """
    copy_counts = matches.groupBy("item").agg(count("*").alias("copies"))
    item_words = checkpoint(
        items.join(copy_counts, "item").select(
            "item", "copies", explode("words").alias("word")
        )
    )
    # Duplicate rows count as one copy, so weight them to count their words only once as well.
    keyed_docs = docs.select(document_key(docs).alias("key"), "text")
    duplicate_counts = (
        keyed_docs.groupBy("key").agg(count("*").alias("rows")).filter("rows > 1")
    )
    weighted_docs = with_group_stats(keyed_docs, duplicate_counts, ["key"]).fillna(
        1, ["rows"]
    )
    count_words = partial(_count_words, BloomFilter(item_words.select("word")))
    partial_counts = map_text_slices(
        weighted_docs, count_words, "word long, places double", "rows"
    )
    word_counts = checkpoint(
        partial_counts.groupBy("word").agg(F.round(F.sum("places")).alias("places"))
    )
    total_words = word_counts.agg(F.sum("places")).first()[0] or 1.0
    word_prob = greatest(col("places") - col("copies"), lit(1)) / total_words
    sorted_probs = sort_array(collect_list(word_prob), asc=False).alias("shares")
    item_probs = (
        salted_join(item_words, word_counts, ["word"], "item")
        .groupBy("item")
        .agg(sorted_probs)
    )
    matched_probs = F.slice("shares", 1, ceil(col("points") / MATCH_SCORE).cast("int"))
    expected_count = aggregate(
        matched_probs, lit(total_words), lambda acc, prob: acc * prob
    )
    return (
        salted_join(matches, item_probs, ["item"], "key")
        .filter(expected_count <= _MAX_EXPECTED_RANDOM_MATCHES)
        .select(*matches.columns)
    )


def _find_seed_ngrams(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Return the item n-grams that occur in the documents.

    ``offset`` is the position in the item, ``places`` the corpus frequency, and ``alone`` flags an item's only n-gram.
    """
    ngrams = checkpoint(
        items.select("item", (size("grams") == 1).alias("alone"), inline("grams"))
    )
    partial_counts = map_text_slices(
        docs,
        partial(_count_ngrams, length, BloomFilter(ngrams.select("gram"))),
        "gram long, places long",
    )
    ngram_counts = partial_counts.groupBy("gram").agg(F.sum("places").alias("places"))
    return checkpoint(salted_join(ngrams, ngram_counts, ["gram"], "item", "inner"))


def _candidates(docs: DataFrame, seeds: DataFrame, length: int) -> DataFrame:
    """Return the candidate start positions (``starts``) for each document ``key`` and ``item``.

    A position must be supported by two seeds, unless the item has only one.
    """
    keyed_docs = docs.select(document_key(docs).alias("key"), "text")
    schema = "key struct<doc_id: long, text_hash: long>, gram long, word long"
    hits = map_text_slices(
        keyed_docs,
        partial(_locate_ngrams, length, BloomFilter(seeds.select("gram"))),
        schema,
        "key",
    )
    vote = struct((col("word") - col("offset")).alias("start"), "offset")
    seed_hits = salted_join(
        hits,
        seeds.drop("places"),
        ["gram"],
        "key",
        "inner",
        seeds.select("gram", "places"),
    )
    votes = seed_hits.groupBy("key", "item", "alone").agg(
        sort_array(collect_set(vote)).alias("votes")
    )
    paired_votes = F.filter(
        "votes",
        lambda x, i: get("votes", i + 1)["start"] - x["start"] <= _MAX_ALIGNMENT_DRIFT,
    )
    accepted_votes = when(col("alone"), col("votes")).otherwise(paired_votes)
    starts = array_distinct(accepted_votes["start"]).alias("starts")
    return checkpoint(votes.select("key", "item", starts).filter(size("starts") > 0))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _WORD_BREAKS, r" \1 "),
        ALPHANUMERIC,
    )
    return hash_words(words).view(np.int64), words.bounds


def _hash_ngrams(
    words: np.ndarray,
    bounds: np.ndarray,
    length: int,
    wanted: BloomFilter | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each n-gram's hash, text index and word offset, ordered by text and optionally filtered by ``wanted``."""
    prefix_hashes = np.zeros(len(words) + 1, np.uint64)
    chunks = []
    for shift in range(length - 1):
        prefix_hashes = splitmix64_mix(
            prefix_hashes[:-1] + words[shift:].view(np.uint64)
        )
    for last_offset in (length - 1, length):
        ngrams = (
            prefix_hashes[: len(words[last_offset:])].view(np.int64)
            + words[last_offset:]
        )
        positions = (
            np.arange(len(ngrams))
            if wanted is None
            else np.flatnonzero(wanted.may_hold(ngrams))
        )
        text_ids = np.searchsorted(bounds, positions, "right") - 1
        chunks.append(
            np.array([ngrams[positions], text_ids, positions - bounds[text_ids]])[
                :, positions + last_offset < bounds[text_ids + 1]
            ]
        )
    ngrams, text_ids, offsets = np.hstack(chunks)
    order = np.argsort(text_ids, kind="stable")
    return ngrams[order], text_ids[order], offsets[order]


def _extract_item_features(length: int, texts: pa.Array) -> pa.Array:
    words, bounds = _hash_words(texts)
    ngrams, text_ids, offsets = _hash_ngrams(words, bounds, length)
    ngram_structs = pa.record_batch(
        {"offset": offsets, "gram": ngrams}
    ).to_struct_array()
    fields = [
        pa.ListArray.from_arrays(bounds.astype(np.int32), words),
        collect_by_group(ngram_structs, text_ids, len(texts)),
    ]
    return pa.StructArray.from_arrays(fields, ["words", "grams"])


def _count_ngrams(length: int, wanted: BloomFilter, texts: pa.Array) -> pa.Table:
    ngrams, _, _ = _hash_ngrams(*_hash_words(texts), length, wanted)
    return pa.table(list(np.unique(ngrams, return_counts=True)), ["gram", "places"])


def _count_words(wanted: BloomFilter, texts: pa.Array, rows: pa.Array) -> pa.Table:
    """Count the words that pass ``wanted``, grouping all others under word 0. Each text has weight ``1 / rows``."""
    words, bounds = _hash_words(texts)
    unique_words, inverse = np.unique(
        np.where(wanted.may_hold(words), words, 0), return_inverse=True
    )
    counts = np.bincount(inverse, np.repeat(1 / rows.to_numpy(), np.diff(bounds)))
    return pa.table({"word": unique_words, "places": counts.astype(float)})


def _locate_ngrams(
    length: int, wanted: BloomFilter, texts: pa.Array, keys: pa.Array
) -> pa.Table:
    ngrams, text_ids, offsets = _hash_ngrams(*_hash_words(texts), length, wanted)
    return pa.table({"key": keys.take(text_ids), "gram": ngrams, "word": offsets})


def _best_alignment(
    item: np.ndarray, text: np.ndarray, starts: np.ndarray
) -> Alignment:
    """Align the item around each cluster of nearby starts and return the best alignment, the earliest on a tie."""
    margin = _MAX_ALIGNMENT_DRIFT + len(item) // 2
    best = Alignment(0, 0, 0)
    for cluster in np.split(
        starts, np.flatnonzero(np.diff(starts) > len(item) + 2 * margin) + 1
    ):
        window_start = max(cluster[0] - margin, 0)
        points, first, last = align(
            item, text[window_start : cluster[-1] + len(item) + margin]
        )
        if points > best.points:
            best = Alignment(points, window_start + first, window_start + last)
    return best


def _align_candidates(texts: pa.Array, keys: pa.Array, wanted: pa.Array) -> pa.Table:
    (words, bounds), text_ids, candidates = (
        _hash_words(texts),
        pc.list_parent_indices(wanted),
        wanted.flatten(),
    )
    alignments = [
        _best_alignment(
            item.values.to_numpy(),
            words[bounds[text_id] : bounds[text_id + 1]],
            starts.values.to_numpy(),
        )
        for text_id, item, starts in zip(
            text_ids.to_numpy(), candidates.field("words"), candidates.field("starts")
        )
    ]
    columns = [
        keys.take(text_ids),
        candidates.field("item"),
        *np.array(alignments, np.int64).T,
    ]
    return pa.table(columns, ["key", "item", "points", "first_word", "last_word"])
