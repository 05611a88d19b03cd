"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking (Manku et al., 2007).

Each fingerprint is split into k + 2 blocks. Two fingerprints within Hamming distance k match on at least two blocks,
so they share the bucket keyed by those blocks. Fingerprints in oversized buckets are re-split into twice as many
blocks, of which near duplicates still share all but k. No pairs are missed, and each iteration halves the free bits.
"""

from __future__ import annotations

import json
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    from_json,
    isnull,
    lit,
    row_number,
    struct,
    to_json,
)

from trackwatch.llm.corpus import document_key, unique_column_name, exclude_by_keys
from trackwatch.llm.texts import (
    NON_WHITESPACE,
    count_set_bits,
    group_ids_from_bounds,
    map_texts,
    split_words,
)
from trackwatch.operators.components import connected_components, label_components
from trackwatch.operators.groups import map_groups
from trackwatch.operators.keys import salted_join
from trackwatch.session import checkpoint

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
# Buckets are keyed by the mask of bits allowed to differ (free) and the values of the remaining bits (fixed).
_BUCKET_KEY = ["free", "fixed"]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row per document: ``key``, ``doc_id``, ``fingerprint``, ``component_id``, ``group_size``, ``kept``.

    A fingerprint bit is set if more than half of the text's XXH64 shingle hashes have it set. A text shorter than a
    shingle counts as one shingle, and a text with no words has fingerprint 0. Groups are the connected components of
    fingerprints within Hamming distance ``max_distance``. The minimum id identifies the group and is marked ``kept``.
    """
    fingerprint = map_texts(docs, partial(_compute_fingerprints, shingle_words), "long")
    fingerprints = checkpoint(
        docs.select(document_key(docs).alias("key"), fingerprint.alias("fingerprint"))
    )
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = salted_join(fingerprints, components, ["fingerprint"], "key").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    groups = checkpoint(
        members.groupBy("root").agg(
            min_key.alias("first"), count("*").alias("group_size")
        )
    )
    return salted_join(
        members, groups, ["root"], "key", loads=groups.select("root", "group_size")
    ).selectExpr(
        "key",
        "key.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "group_size",
        "key = first AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, even if that row occurs more than once."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    duplicate_keys = checkpoint(
        groups.groupBy("key", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = exclude_by_keys(docs, duplicate_keys)
    repeated_kept_keys = duplicate_keys.filter("kept")
    if repeated_kept_keys.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_kept_keys, document_key(docs) == repeated_kept_keys["key"], "left_semi"
    )
    row_number_col = unique_column_name(docs, "copy")
    key_window = Window.partitionBy(document_key(repeated_docs)).orderBy(
        to_json(struct("*"))
    )
    deduplicated = repeated_docs.withColumn(
        row_number_col, row_number().over(key_window)
    ).filter(col(row_number_col) == 1)
    return unique_docs.union(deduplicated.drop(row_number_col))


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int = 256
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` with the same connected components as all near-duplicate pairs.

    Fingerprints are deduplicated first, and buckets larger than ``bucket_rows`` are split before comparison.
    """
    if not 0 <= max_distance < bucket_rows.bit_length():
        raise ValueError("max_distance must be from 0 to log2(bucket_rows)")
    pending = fingerprints
    n_blocks = max_distance + 2
    small_buckets = []
    while True:
        buckets = _explode_to_buckets(
            checkpoint(pending.select("fingerprint").distinct()), n_blocks, max_distance
        )
        oversized = checkpoint(
            buckets.groupBy(*_BUCKET_KEY).count().filter(col("count") > bucket_rows)
        )
        if oversized.isEmpty():
            break
        flagged = salted_join(
            buckets, oversized, _BUCKET_KEY, "fingerprint", loads=oversized
        )
        small_buckets.append(flagged.filter("count IS NULL").drop("count"))
        pending = flagged.filter("count IS NOT NULL")
        n_blocks = min(2 * n_blocks, 64)
    verify = partial(_verify_candidates, max_distance)
    return map_groups(
        reduce(DataFrame.unionByName, small_buckets, buckets),
        _BUCKET_KEY,
        [],
        verify,
        "node long, root long",
    )


def _explode_to_buckets(
    fingerprints: DataFrame, n_blocks: int, max_distance: int
) -> DataFrame:
    """Explode each fingerprint into one row per combination of ``max_distance`` blocks allowed to differ."""
    bits = (np.int64(1) << np.arange(64)).tolist()
    masks = map(
        sum,
        combinations(
            (sum(bits[start::n_blocks]) for start in range(n_blocks)), max_distance
        ),
    )
    exploded = fingerprints.withColumn(
        "free", explode(from_json(lit(json.dumps(list(masks))), "array<long>"))
    )
    return exploded.selectExpr("free", "fingerprint & ~free AS fixed", "fingerprint")


def _verify_candidates(
    max_distance: int, buckets: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Self-join each bucket on Hamming distance, and emit at most one edge per fingerprint instead of all pairs."""
    fingerprints = buckets["fingerprint"].to_numpy()
    bucket_ends = bounds[1:][group_ids_from_bounds(bounds)]
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    rows = np.arange(len(fingerprints))
    src_ids = []
    dst_ids = []
    for offset in range(1, np.diff(bounds).max() + 1):
        rows = rows[rows + offset < bucket_ends[rows]]
        matches = rows[
            np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        src_ids.append(node_ids[matches])
        dst_ids.append(node_ids[matches + offset])
    roots = nodes[
        label_components(len(nodes), np.concatenate(src_ids), np.concatenate(dst_ids))
    ]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, NON_WHITESPACE)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    bounds = np.append(0, np.cumsum(shingle_counts))
    text_ids = group_ids_from_bounds(bounds)
    start_word = np.arange(len(text_ids)) + (words.bounds - bounds)[text_ids]
    end_word = np.minimum(start_word + shingle_words, words.bounds[text_ids + 1])
    data = words.data.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        words.offsets[start_word].tolist(), (words.offsets[end_word] - 1).tolist()
    )
    hashes = np.fromiter(
        (digest(data[start:stop], _SEED) for start, stop in spans), "<u8", len(text_ids)
    )
    majority_bits = (
        2 * count_set_bits(hashes.view(np.uint8).reshape(-1, 8), text_ids, len(texts))
        > shingle_counts[:, None]
    )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
