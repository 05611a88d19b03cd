"""Exact duplicates by content-defined chunk recipes, with built-in functions only.

Texts are cut into chunks where their own bytes say so. Each distinct chunk gets an identifier, and a text's recipe
is its list of identifiers, about a hundredth of its size. Chunks are shuffled once, to verify that no two of them
share an identifier. All else works on recipes, and no task ever receives a whole text.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    decode,
    encode,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    xxhash64,
)

from trackwatch.llm.corpus import WHITESPACE_CHARS, text_or_empty
from trackwatch.operators.keys import salted_join
from trackwatch.session import checkpoint

# Gives each byte a character of its own, so that a pattern can look at the bytes of any script.
_BYTE_ENCODING = "ISO-8859-1"


def chunk_pattern(min_bytes: int) -> str:
    """A pattern whose successive matches are chunks of ``min_bytes`` to eight times as many, and a shorter last one.

    A chunk ends where each of its last k bytes lies in its own random half of all byte values. That is a rolling
    hash of k bits, which finds the same ends wherever in a text a passage stands.
    """
    halves = (
        random.Random(bit).sample(range(256), 128)
        for bit in range(max(min_bytes.bit_length() - 3, 1))
    )
    boundary = "".join(
        "[" + "".join(f"\\x{value:02x}" for value in sorted(half)) + "]"
        for half in halves
    )
    return (
        f"(?s).{{{min_bytes},{8 * min_bytes}}}?(?<={boundary})|.{{1,{8 * min_bytes}}}"
    )


def split_into_chunks(docs: DataFrame, min_bytes: int) -> DataFrame:
    """One row for each ``chunk`` of each text without its blanks, by ``place``. An empty text has one null chunk."""
    text = text_or_empty(docs)
    squeezed = regexp_replace(text, f"[{WHITESPACE_CHARS}]+", "").cast("binary")
    texts = docs.select(
        "doc_id", length(text).alias("length"), squeezed.alias("squeezed")
    )
    chunks = regexp_extract_all(
        decode("squeezed", _BYTE_ENCODING), lit(chunk_pattern(min_bytes)), 0
    )
    hashed = texts.withColumn("text_sha256", sha2("squeezed", 256))
    pieces = hashed.select(
        "doc_id",
        "length",
        "text_sha256",
        posexplode_outer(chunks).alias("place", "chunk"),
    )
    return pieces.withColumn("chunk", encode("chunk", _BYTE_ENCODING))


def build_chunk_recipes(
    docs: DataFrame,
    min_bytes: int = 1024,
    digest_bits: int = 64,
    broadcast_bytes: int = 32 * 2**20,
) -> DataFrame:
    """One row for each document, with its ``recipe``. Recipes are equal just if the texts without blanks are.

    A chunk's identifier is its digest and its number among the different chunks that have that digest. The chunks
    that share a digest, a few hundred in 100 TB, go to the texts if they fit ``broadcast_bytes``. Otherwise all
    chunks are shuffled again, the frequent ones over many tasks.
    """
    digest = shiftrightunsigned(xxhash64("chunk"), 64 - digest_bits)
    chunks = split_into_chunks(docs, min_bytes).withColumn("digest", digest)
    shared = (
        chunks.groupBy("digest")
        .agg(collect_set("chunk").alias("contents"))
        .filter(size("contents") > 1)
    )
    variants = checkpoint(
        shared.select(
            "digest", posexplode(sort_array("contents")).alias("variant", "chunk")
        )
    )
    if (
        variants.selectExpr("sum(64L + octet_length(chunk))").first()[0] or 0
    ) <= broadcast_bytes:
        identified = chunks.join(broadcast(variants), ["digest", "chunk"], "left")
    else:
        identified = salted_join(
            chunks, variants, ["digest", "chunk"], struct("doc_id", "place")
        )

    step = struct("place", struct("digest", "variant").alias("identifier"))
    recipe = sort_array(collect_set(step))["identifier"]
    rows = count_if(coalesce("place", lit(0)) == 0)
    texts = identified.groupBy("doc_id", "length", "text_sha256").agg(
        recipe.alias("recipe"), rows.alias("rows")
    )
    return texts.withColumn("rows", explode(sequence(lit(1), "rows"))).drop("rows")


def exact_duplicate_groups(docs: DataFrame, **chunking: int) -> DataFrame:
    """One row for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are identical without their ASCII white space, so all empty ones form one group. In each
    group the row with the longest original text is kept, and then that with the least id. If that row is repeated,
    exactly one of its copies is kept.
    """
    rows = checkpoint(
        build_chunk_recipes(docs, **chunking).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    best = F.min(struct(-col("length"), isnull("doc_id"), "doc_id", "row"))
    groups = checkpoint(
        rows.groupBy("recipe")
        .agg(best.alias("best"), count("*").alias("size"))
        .filter("size > 1")
    )
    return salted_join(
        rows, groups, ["recipe"], "row", loads=groups.select("recipe", "size")
    ).selectExpr(
        "doc_id",
        "if(best IS NULL, doc_id, best.doc_id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "best IS NULL OR row = best.row AS kept",
        "text_sha256",
    )
