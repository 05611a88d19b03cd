"""Corpus table access and column expressions shared across operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, struct, xxhash64

# Body of a regex character class: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty(df: DataFrame, col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return coalesce(df[col_name].cast("string"), lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a composite key of ID and text hash that distinguishes documents even with null or duplicate IDs."""
    return struct(
        docs["doc_id"].cast("long").alias("doc_id"),
        xxhash64(text_or_empty(docs)).alias("text_hash"),
    )


def exclude_by_keys(
    docs: DataFrame, keys: DataFrame, max_broadcast_keys: int = 1_000_000
) -> DataFrame:
    """Return the documents whose ``document_key`` is not in the ``key`` column of the materialised ``keys`` table.

    Keys have a fixed size, so up to ``max_broadcast_keys`` are broadcast. Above that, the documents are shuffled once.
    """
    keys = keys.select("key")
    if keys.count() <= max_broadcast_keys:
        keys = broadcast(keys)
    return docs.join(keys, document_key(docs) == keys["key"], "left_anti")


def is_held_out() -> Column:
    """Return whether a row is in the holdout set, the third of IDs excluded from training. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name
