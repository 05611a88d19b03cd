"""Classify ground traffic, which is otherwise treated as airborne when ``on_ground`` is null."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from trackwatch.functions.times import timestamp_literal
from trackwatch.learning.models import (
    SEED,
    report_model_metrics,
    load_or_fit_model,
    tree_features,
)
from trackwatch.session import checkpoint

_FEATURES = ("velocity", "baro_altitude", "geo_altitude", "vertical_rate")
# Fallback when there is no training data: speeds below this threshold (m/s) count as taxiing.
_TAXI_SPEED = 25


def predict_ground_state(
    vectors: DataFrame, holdout_start: datetime, model_dir: str
) -> DataFrame:
    """Add ``predicted_ground`` to each distinct vector, based on its speed, altitudes and vertical rate.

    Ground traffic is rare, so the classes are weighted to have the same total weight.
    """
    is_held_out = (col("poll_time") >= timestamp_literal(holdout_start)).alias(
        "held_out"
    )
    deduplicated = checkpoint(
        vectors.select("vector_id", "on_ground", is_held_out, *_FEATURES).distinct()
    )
    examples = deduplicated.withColumn("features", tree_features(*_FEATURES))

    labelled = examples.filter("on_ground IS NOT NULL AND NOT held_out")
    class_counts = dict(labelled.groupBy("on_ground").count().collect())
    weight = when(
        col("on_ground"), class_counts.get(False, 1) / class_counts.get(True, 1)
    ).otherwise(1.0)
    training_data = labelled.select(
        "features",
        col("on_ground").cast("double").alias("label"),
        weight.alias("weight"),
    )
    classifier = DecisionTreeClassifier(
        maxDepth=4, maxBins=128, weightCol="weight", seed=SEED
    )
    model = load_or_fit_model(classifier, training_data, model_dir)

    fallback_prediction = when(col("velocity") < _TAXI_SPEED, 1.0).otherwise(0.0)
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", fallback_prediction)
    )
    predictions = scored.selectExpr(
        "vector_id", "on_ground", "held_out", "prediction = 1 AS predicted_ground"
    )
    report_model_metrics(
        predictions.filter("held_out AND on_ground IS NOT NULL"),
        model_dir,
        vectors=count("*"),
        ground_recall=expr("avg(int(predicted_ground)) FILTER (WHERE on_ground)"),
        airborne_recall=expr(
            "avg(int(NOT predicted_ground)) FILTER (WHERE NOT on_ground)"
        ),
    )
    return predictions
