"""Tests for the quality classifier. The spam text used here is synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, values
from trackwatch.llm import attention, queries
from trackwatch.llm.corpus import is_held_out, read_table
from trackwatch.llm.passages import encode_passages
from trackwatch.llm.quality import drop_low_quality, fit_quality_model, quality_score


def make_quality_labels(spark, labels):
    return spark.createDataFrame(
        pa.table({"doc_id": range(len(labels)), "quality": labels})
    )


def test_predicts_held_out_labels_without_label_leakage(spark, corpus, tmp_path):
    labels = read_table(spark, corpus, "labels")
    scores = queries.quality_scores(spark, corpus)
    pairs = values(
        scores.join(labels, "doc_id").filter("held_out"), "quality", "predicted"
    )
    assert all(
        np.mean([pred == label for label, pred in pairs if label == class_id]) >= 0.9
        for class_id in (0, 1)
    )
    flipped = labels.withColumn(
        "quality", when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    read_table(spark, corpus, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_same_rows(queries.quality_scores(spark, str(tmp_path)), scores)


def test_attention_detects_spam_passage_at_end_of_long_text(spark):
    spam = " BUY $$$ NOW !!!" * 40
    texts = [
        generate_text(n, 100 + 7 * n % 900)
        + spam * (n % 2)
        + generate_text(-n, 11 * n % 500)
        for n in range(200)
    ]
    weights = fit_quality_model(
        documents(spark, texts),
        make_quality_labels(spark, [1 - n % 2 for n in range(200)]),
    )
    test_texts = [generate_text(999, 3000), generate_text(999, 3000) + spam]
    assert values(
        drop_low_quality(documents(spark, test_texts), weights), "doc_id"
    ) == [0]
    assert (
        attention.forward(weights, *encode_passages(pa.array(test_texts[1:])))
        .attention[-2:]
        .sum()
        > 0.5
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.init_weights(5, rng)
    instances = rng.normal(size=(7, 5))
    bounds = np.array([0, 1, 4, 7])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(perturbed_weights):
        score = attention.forward(perturbed_weights, instances, bounds).score
        return -np.mean(np.log(np.where(labels, score, 1 - score)))

    for name, grad in (
        attention.gradient(weights, instances, bounds, labels)._asdict().items()
    ):
        step = rng.normal(size=grad.shape) * 1e-6
        loss_plus, loss_minus = (
            loss(weights._replace(**{name: getattr(weights, name) + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-4
        )


def test_encoding_is_independent_of_batching():
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    unbatched = np.vstack([encode_passages(pa.array([text]))[0] for text in texts])
    assert np.array_equal(encode_passages(pa.array(texts))[0], unbatched)


def test_scores_edge_cases_and_keeps_all_rows_when_labels_are_empty(
    spark, odd, nothing
):
    labels = make_quality_labels(spark, [0, None, 1, 1, 0, 1, 0, 1, 0, 1, 0, 1, 1, 1])
    weights = fit_quality_model(odd, labels.union(labels), max_passages=500, steps=20)
    assert odd.filter(quality_score(odd, weights).between(0, 1)).count() == len(
        EDGE_CASE_ROWS
    )
    assert drop_low_quality(nothing, weights).isEmpty()
    assert fit_quality_model(nothing, labels) is None
    assert_same_rows(
        drop_low_quality(odd, fit_quality_model(odd, labels.limit(0))), odd
    )
