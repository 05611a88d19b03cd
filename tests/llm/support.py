"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "key size score count row rank band plan origin draw copies fingerprint chunk digest shard position slot "
    "n_words licenses lang_pred pre_token item gram word weight _own _plan _record _slot _lane _copy"
).split()


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate deterministic text of random words with occasional punctuation."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [12, 1, 1])[0] for word in words)


def documents(
    spark: SparkSession, texts: Iterable[str | None], **overrides: list
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0. ``overrides`` replaces default column values."""
    texts = list(texts)
    data = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    }
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    return spark.createDataFrame(pa.table({**data, **overrides}, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


# (doc_id, text) pairs: nulls, blanks, multiple scripts, very long texts and words, duplicate rows and a reused ID.
EDGE_CASE_ROWS = [
    (0, None),
    (1, ""),
    (2, " \t\n\x0b\x0c\r"),
    (3, "x"),
    (4, "Two  WORDS"),
    (5, "two\nwords "),
    (6, "1234 !? — \x00 \U0001f600"),
    (7, "Ünïcode ΣΟΦΟΣ İstanbul é 東京は雨です no break   it's we'LL"),
    (8, "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>"),
    (9, generate_text(1, 120_000)),
    (10, "ab" * 20_000),
    (11, generate_text(2, 80)),
    (11, generate_text(2, 80)),
    (12, generate_text(2, 80)),
    (13, generate_text(3, 50)),
    (13, generate_text(4, 50)),
    (None, generate_text(5, 50)),
    (None, generate_text(3, 50)),
    (None, None),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    ids, texts = zip(*EDGE_CASE_ROWS)
    labels = [(None, "a", "b")[i % 3] for i in range(len(ids))]
    return with_conflicting_columns(
        documents(spark, texts, doc_id=list(ids), lang=labels, source=labels)
    ).repartition(3)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first, matching the order returned by ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
