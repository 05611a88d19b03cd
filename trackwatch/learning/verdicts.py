"""Train a model on analyst reviews to distinguish data glitches from real motion."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from trackwatch.functions.numbers import clamp
from trackwatch.functions.times import timestamp_literal
from trackwatch.learning.models import (
    SEED,
    report_model_metrics,
    load_or_fit_model,
    tree_features,
)
from trackwatch.learning.surroundings import (
    NEIGHBOUR_WINDOW_SECONDS,
    with_neighbour_features,
)
from trackwatch.operators.keys import last_per_key
from trackwatch.operators.sequences import positions_near
from trackwatch.schemas import OBSERVATION_KEY
from trackwatch.session import checkpoint

# After real motion the new speed persists, and the coordinates agree with the reported speeds on both sides.
# After a glitch the speed reverts, or the coordinates show that the aircraft never moved that fast.
_FEATURES = (
    "implied_accel",
    "delta_v",
    "time_gap_seconds",
    "new_velocity - prev_velocity",
    "abs(speed_after - new_velocity)",
    "try_divide(speed_after - new_velocity, new_velocity - prev_velocity)",
    "abs(moved_before - (new_velocity + prev_velocity) / 2)",
    "abs(moved_after - new_velocity)",
    "try_divide(moved_after - moved_before, new_velocity - prev_velocity)",
)


def event_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest "glitch" or "real" verdict for each ``event_id`` as its ``label``."""
    conclusive_reviews = reviews.filter(col("verdict").isin("glitch", "real"))
    return last_per_key(
        conclusive_reviews, ["event_id"], ["reviewed_at", "review_id"]
    ).selectExpr("event_id", "verdict AS label")


def score_events(
    events: DataFrame,
    reviews: DataFrame,
    positions: DataFrame,
    holdout_start: datetime,
    model_dir: str,
) -> DataFrame:
    """Predict a ``glitch_score`` from 0 to 1 per event with a random forest trained on pre-holdout labelled events."""
    nearby_positions = positions_near(
        positions,
        events,
        col("last_contact"),
        NEIGHBOUR_WINDOW_SECONDS,
        NEIGHBOUR_WINDOW_SECONDS,
    )
    neighbour_features = with_neighbour_features(nearby_positions).select(
        *OBSERVATION_KEY, "speed_after", "moved_before", "moved_after"
    )
    dataset = checkpoint(
        events.withColumnRenamed("id", "event_id")
        .join(
            neighbour_features.join(events, OBSERVATION_KEY, "left_semi"),
            OBSERVATION_KEY,
            "left",
        )
        .join(event_labels(reviews), "event_id", "left")
        .select(
            "event_id",
            "label",
            (col("detected_at") >= timestamp_literal(holdout_start)).alias("held_out"),
            (col("label") == "glitch").cast("double").alias("glitch"),
            tree_features(*map(expr, _FEATURES)).alias("features"),
        )
    )
    # Regression on a 0/1 label yields a probability, even if the training data contains only one class.
    regressor = RandomForestRegressor(
        labelCol="glitch", numTrees=40, maxDepth=4, minInstancesPerNode=5, seed=SEED
    )
    model = load_or_fit_model(
        regressor, dataset.filter("glitch IS NOT NULL AND NOT held_out"), model_dir
    )
    predictions = (
        model.transform(dataset)
        if model
        else dataset.withColumn("prediction", lit(0.5))
    )
    scored = predictions.withColumn("glitch_score", clamp(col("prediction"), 0.0, 1.0))

    holdout = scored.filter("glitch IS NOT NULL AND held_out")
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="glitch_score", labelCol="glitch"
    )
    auc = (
        evaluator.evaluate(holdout)
        if holdout.select("glitch").distinct().count() == 2
        else None
    )
    report_model_metrics(holdout, model_dir, events=count("*"), area_under_roc=lit(auc))
    return scored.select("event_id", "label", "held_out", "glitch_score")
