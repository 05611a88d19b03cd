"""Count tokens without materializing token ids.

A subword tokenizer splits a text into pre-tokens and then splits each one into pieces independently. A document's
token count is therefore the sum of frequency times piece count over its pre-tokens, so each distinct pre-token
in the corpus only needs to be tokenized once.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from trackwatch.llm.pre_tokens import Splitter, load_splitter
from trackwatch.llm.texts import (
    collect_by_group,
    group_ids_from_bounds,
    map_text_slices,
)
from trackwatch.session import checkpoint

# Larger slices have a lower share of distinct words, so fewer words have to go through the tokenizer.
_SLICE_BYTES = 14 * 2**20
_SLICE_SCHEMA = (
    "pre_tokens array<struct<pre_token: string, documents: long>>, frequencies binary"
)
_PARTIAL_COUNTS_SCHEMA = "doc_id long, n_bytes long, counted long, rare array<struct<pre_token: string, frequency: int>>"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, broadcast_bytes: int = 4 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each document. Both counts are zero for an empty text.

    ``tokenizer_file`` is a SentencePiece ``.model`` or a ``tokenizers`` JSON file, and is read only on the submitting
    machine. Counts match the library's output without BOS/EOS tokens, truncation or padding. A special token
    inside a text counts as one token for ``tokenizers``, and as ordinary text for SentencePiece.

    The texts are scanned once and their pre-token frequencies are checkpointed. The most common pre-tokens, up to
    ``broadcast_bytes``, are joined map-side. Only the frequencies of rare ones are shuffled, which avoids hot keys.
    """
    splitter = load_splitter(tokenizer_file)
    texts = docs.select(col("doc_id").cast("long"), "text")
    slices = checkpoint(
        map_text_slices(
            texts,
            partial(_pack_slice, splitter),
            _SLICE_SCHEMA,
            "doc_id",
            size=_SLICE_BYTES,
        )
    )
    doc_frequencies = (
        slices.select(inline("pre_tokens"))
        .groupBy("pre_token")
        .agg(F.sum("documents").alias("documents"))
    )

    def count_pieces(pre_tokens: pa.Array) -> pa.Array:
        return splitter.pieces(pre_tokens)

    vocabulary = checkpoint(
        doc_frequencies.withColumn(
            "pieces", arrow_udf(count_pieces, "long")("pre_token")
        )
    )
    common, rare = _split_vocabulary(vocabulary, broadcast_bytes)
    partial_counts = slices.mapInArrow(
        partial(_count_common_tokens, common), _PARTIAL_COUNTS_SCHEMA
    )
    indexed_counts = checkpoint(
        partial_counts.withColumn("row", monotonically_increasing_id())
    )
    rare_pieces = indexed_counts.select("row", inline("rare")).join(rare, "pre_token")
    rare_counts = rare_pieces.groupBy("row").agg(
        F.sum(col("frequency") * col("pieces")).alias("rest")
    )
    return indexed_counts.join(rare_counts, "row", "left").selectExpr(
        "doc_id", "n_bytes", "counted + coalesce(rest, 0) AS n_tokens"
    )


def _split_vocabulary(
    vocabulary: DataFrame, byte_budget: int
) -> tuple[pa.Table, DataFrame]:
    """Split the piece counts into the most common pre-tokens that fit within ``byte_budget``, and the rest."""
    frequency_bucket = floor(8 * log2("documents"))
    bucket_sizes = (
        vocabulary.groupBy(frequency_bucket)
        .agg(F.sum(octet_length("pre_token") + 12))
        .collect()
    )
    is_common = lit(False)
    for bucket, size in sorted(bucket_sizes, reverse=True):
        if (byte_budget := byte_budget - size) < 0:
            break
        is_common = frequency_bucket >= bucket
    common, rare = (
        vocabulary.filter(condition).select("pre_token", "pieces")
        for condition in (is_common, ~is_common)
    )
    return common.toArrow().combine_chunks(), rare


def _pack_slice(splitter: Splitter, texts: pa.Array, ids: pa.Array) -> pa.Table:
    """Serialize a slice to one row: its pre-tokens, and their per-document frequencies as compressed Arrow IPC."""
    pre_tokens, vocab_indices, frequencies = splitter.frequencies(texts)
    byte_lengths = pc.binary_length(texts).cast(pa.int64())
    buffer = io.BytesIO()
    documents = pa.table(
        {
            "doc_id": ids,
            "n_bytes": byte_lengths,
            "entry": vocab_indices,
            "frequency": frequencies,
        }
    )
    with pa.ipc.new_stream(
        buffer, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write(documents)
    doc_frequencies = pa.record_batch(
        {"pre_token": pre_tokens, "documents": np.bincount(vocab_indices.values)}
    ).to_struct_array()
    pre_token_list = pa.ListArray.from_arrays(
        [0, len(doc_frequencies)], doc_frequencies
    )
    return pa.table({"pre_tokens": pre_token_list, "frequencies": [buffer.getvalue()]})


def _count_common_tokens(
    common: pa.Table, slices: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from common pre-tokens, along with the frequencies of its rare ones."""
    for doc_frequencies, payload in (
        row for batch in slices for row in zip(*batch.columns)
    ):
        documents = pa.ipc.open_stream(payload.as_buffer()).read_next_batch()
        pre_tokens = doc_frequencies.values.field("pre_token")
        doc_indices = group_ids_from_bounds(documents["entry"].offsets.to_numpy())
        vocab_indices, frequencies = (
            documents[name].values.to_numpy() for name in ("entry", "frequency")
        )
        piece_counts = (
            common["pieces"]
            .take(pc.index_in(pre_tokens, common["pre_token"]))
            .fill_null(-1)
            .to_numpy()[vocab_indices]
        )
        is_rare = piece_counts < 0
        common_counts = np.bincount(
            doc_indices, frequencies * np.maximum(piece_counts, 0), len(documents)
        ).astype(np.int64)
        rare = pa.record_batch(
            {
                "pre_token": pre_tokens.take(vocab_indices[is_rare]),
                "frequency": frequencies[is_rare],
            }
        )
        rare_by_doc = collect_by_group(
            rare.to_struct_array(), doc_indices[is_rare], len(documents)
        )
        yield pa.record_batch(
            [*documents.columns[:2], common_counts, rare_by_doc],
            ["doc_id", "n_bytes", "counted", "rare"],
        )
