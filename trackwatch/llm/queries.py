"""Predefined queries over a directory containing the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    size,
    sort_array,
)

from trackwatch.llm.attention import Weights
from trackwatch.llm.chunk_recipes import exact_duplicate_groups
from trackwatch.llm.corpus import is_held_out, read_table, text_or_empty
from trackwatch.llm.decontamination import find_leaks
from trackwatch.llm.language import identify_languages, fit_language_filters
from trackwatch.llm.license_notices import BASE_NOTICES
from trackwatch.llm.licenses import scan_licenses
from trackwatch.llm.mixing import cycled_weights, plan_mix
from trackwatch.llm.quality import THRESHOLD, fit_quality_model, quality_score
from trackwatch.llm.sharding import assign_shards
from trackwatch.llm.simhash import near_duplicate_groups
from trackwatch.llm.site_templates import extract_main_text, find_templates
from trackwatch.llm.tokens import count_tokens
from trackwatch.session import new_scratch_path

SHARDS = 24
TOKEN_LIMIT = 2048
TOKENIZER = "word_bpe_49k.json"


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language for routing or filtering. One third is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_filters(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, find_templates(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses and the word offsets of the three base notices, for usage decisions."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(col(matches_col)["label"])), ",")

    base_matches = F.filter(
        "licenses",
        lambda match: match["notice"].isin([notice.name for notice in BASE_NOTICES]),
    )
    scanned = scan_licenses(read_table(spark, data_dir, "documents")).withColumn(
        "base", base_matches
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("licenses").alias("labels"),
        coalesce(array_max("licenses.score"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select(
        "doc_id",
        fingerprint_hex.alias("fingerprint"),
        "component_id",
        "group_size",
        "kept",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count tokens and flag documents over the context length. The default tokenizer is read from $TOKENIZER_DIR."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    mix_plan = plan_mix(docs, cycled_weights(docs))
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and flag the one to keep in each group."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


def quality_model(docs: DataFrame, data_dir: str) -> Weights | None:
    """Train the quality classifier for ``docs`` on the labels in ``data_dir``, excluding the held-out set."""
    return fit_quality_model(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality filtering. One third is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(docs, quality_model(docs, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents containing an exact or edited benchmark item, with the item, match score and position."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).drop("key")


def document_shards(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign each document to one of 24 shards balanced by byte size, with its position (``slot``) in the shard.

    Pass the ``map_dir`` of a previous run to minimize data movement.
    """
    docs = read_table(spark, data_dir, "documents")
    with_checksum = docs.select(
        "doc_id", "text", crc32(text_or_empty(docs)).alias("text_crc32")
    )
    sharded = assign_shards(
        with_checksum, SHARDS, map_dir or new_scratch_path(spark, "shard-map")
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "position AS slot",
        "int(NULL) AS grown_shard",
        "virtual_slot",
    )
