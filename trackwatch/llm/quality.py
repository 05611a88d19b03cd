"""An attention-based multiple-instance quality classifier, trained on document-level labels.

Each document is a bag of passages. Attention weights the informative ones, so long texts are scored in full and
low-quality passages are not averaged out. Training uses a bounded sample, and scoring runs on the executors.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from trackwatch.llm.attention import Weights, fit, forward
from trackwatch.llm.corpus import text_or_empty
from trackwatch.llm.passages import NUM_FEATURES, PASSAGE_BYTES, encode_passages
from trackwatch.llm.texts import map_texts

THRESHOLD = 0.5


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_passages: int = 100_000,
    steps: int = 800,
    seed: int = 0,
) -> Weights | None:
    """Train the model on binary ``quality`` labels. Return ``None`` if no labelled documents are sampled.

    Documents are sampled by id hash, up to ``max_documents`` ids and ``max_passages`` passages, and are never
    truncated. Null labels and null ids are ignored; conflicting labels for the same id are
    averaged.
    """
    label_by_id = _sample_training_labels(
        docs, labels, max_documents, max_passages, seed
    )
    if not label_by_id:
        return None
    texts = docs.select("doc_id", "text")
    sampled_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": list(label_by_id)})
    )
    sampled_docs = texts.join(broadcast(sampled_ids), "doc_id", "left_semi")
    rows = sorted(
        sampled_docs.select(
            "doc_id", map_texts(sampled_docs, _serialize_passage_features, "binary")
        ).collect()
    )
    bags = [
        np.frombuffer(serialized, np.float16).reshape(-1, NUM_FEATURES)
        for _, serialized in rows
    ]
    return fit(bags, np.array([label_by_id[doc_id] for doc_id, _ in rows]), steps, seed)


def quality_score(docs: DataFrame, weights: Weights | None) -> Column:
    """Return the probability of high quality, or 0.5 without a model. An empty text is scored as one empty passage."""
    return (
        lit(THRESHOLD)
        if weights is None
        else map_texts(docs, partial(_score_batch, weights), "double")
    )


def drop_low_quality(
    docs: DataFrame, weights: Weights | None, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to documents that score at least ``threshold``, leaving their columns unchanged."""
    return docs.filter(quality_score(docs, weights) >= threshold)


def _sample_training_labels(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    passage_budget: int,
    seed: int,
) -> dict[int, float]:
    """Sample labelled documents within the document and passage limits, and return the mean label for each id."""
    mean_labels = (
        labels.filter("quality IS NOT NULL").groupBy("doc_id").agg(avg("quality"))
    )
    passage_count = greatest(
        ceil(octet_length(text_or_empty(docs)) / PASSAGE_BYTES), lit(1)
    )
    labelled = mean_labels.join(
        docs.groupBy("doc_id").agg(F.sum(passage_count)), "doc_id"
    )
    candidates = labelled.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_documents
    )
    label_by_id = {}
    for doc_id, label, n_passages in candidates.collect():
        if n_passages <= passage_budget:
            label_by_id[doc_id], passage_budget = label, passage_budget - n_passages
    return label_by_id


def _serialize_passage_features(texts: pa.Array) -> pa.Array:
    features, bounds = encode_passages(texts)
    return pa.array(
        [bag.tobytes() for bag in np.split(features.astype(np.float16), bounds[1:-1])],
        pa.binary(),
    )


def _score_batch(weights: Weights, texts: pa.Array) -> pa.Array:
    # Round for reproducibility: floating-point error in the matrix product varies with batch composition.
    return pa.array(np.round(forward(weights, *encode_passages(texts)).score, 9))
