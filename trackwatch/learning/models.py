"""Shared helpers for fitting, persisting and evaluating supervised models.

Jobs always score with the persisted model. Pass a new directory to train, or an existing one to score new data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, lit, percentile_approx

from trackwatch.functions.numbers import clamp, finite_or_null
from trackwatch.sources.files import Folder

log = logging.getLogger(__name__)

SEED = 7
# Tree splits depend only on ordering, so missing values can be encoded as a sentinel below all valid values.
_FEATURE_LIMIT = 1e9
_MISSING_SENTINEL = -2 * _FEATURE_LIMIT


def tree_features(*cols: Column | str) -> Column:
    """Assemble a feature vector for tree models, treating null, NaN and infinity as missing."""
    imputed = (
        coalesce(
            clamp(finite_or_null(col), -_FEATURE_LIMIT, _FEATURE_LIMIT),
            lit(_MISSING_SENTINEL),
        )
        for col in cols
    )
    return array_to_vector(array(*imputed))


def load_or_fit_model(
    estimator: Estimator, training_data: DataFrame, model_dir: str
) -> Model | None:
    """Load the model from ``model_dir``, fitting and saving it first if missing.

    Returns ``None`` if there is no saved model and no training data.
    """
    folder = Folder(training_data.sparkSession, model_dir)
    if not folder.exists("model"):
        if training_data.isEmpty():
            log.warning(
                "no training rows for %s; the rule of thumb is used instead", model_dir
            )
            return None
        with folder.publishing("model") as staging_name:
            PipelineModel([estimator.fit(training_data)]).save(
                f"{model_dir}/{staging_name}"
            )
    return PipelineModel.load(f"{model_dir}/model").stages[0]


def load_or_fit_weights(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, model_dir: str
) -> dict[str, float]:
    """Load least-squares feature weights from ``model_dir``, fitting them on ``df`` and saving them first if missing.

    The normal equations are computed in a single aggregation, which avoids building a vector per row as MLlib
    would. A feature with no signal in the training data gets a weight of zero.
    """
    folder = Folder(df.sparkSession, model_dir)
    if not folder.exists("model.json"):
        products = (
            F.sum(F.col(left) * F.col(right))
            for left in feature_cols
            for right in (*feature_cols, label_col)
        )
        equations = np.array(
            [total or 0.0 for total in df.agg(*products).first()]
        ).reshape(len(feature_cols), -1)
        weights = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=1e-12)[0]
        with folder.publishing("model.json") as staging_name:
            folder.write_json(staging_name, dict(zip(feature_cols, weights.tolist())))
    return folder.read_json("model.json")


def approx_median(col: Column) -> Column:
    """Return an aggregate expression for the approximate median, with a relative rank error of 0.001."""
    return percentile_approx(col, 0.5, 1000)


def report_model_metrics(
    df: DataFrame, model_dir: str, **metric_exprs: Column
) -> dict[str, Any]:
    """Compute aggregate evaluation metrics, log them, and save them next to the model as ``quality.json``."""
    metrics = (
        df.agg(*(expr.alias(name) for name, expr in metric_exprs.items()))
        .first()
        .asDict()
    )
    Folder(df.sparkSession, model_dir).write_json("quality.json", metrics)
    log.info("held-out quality of %s: %s", model_dir, metrics)
    return metrics
