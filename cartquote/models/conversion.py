"""Cart conversion model: predict which carts are followed by an invoice."""

from __future__ import annotations

import json
import logging
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from cartquote.models import DEFAULT_CUTOFF
from cartquote.models.features import (
    CONVERSION_DAYS,
    FEATURES,
    build_cart_examples,
    with_labels,
)
from cartquote.plans.scratch import materialize, scratch_path
from cartquote.sources import files
from cartquote.sources.inputs import Source, read_inputs

_log = logging.getLogger(__name__)


def predict_cart_conversion(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the conversion probability and actual outcome of each cart from ``cutoff`` on.

    A logistic regression is trained on the carts whose outcome was known before the cutoff. The
    ``model`` used for scoring and the holdout metrics in ``quality.json`` are written to
    ``output``, a new directory that defaults to a scratch path.
    """
    inputs = read_inputs(
        spark, source, "carts", "cart_lines", "cart_codes", "products", "invoices"
    )
    output = output or scratch_path(spark, "conversion")
    examples = materialize(build_cart_examples(inputs))

    train_examples = examples.where(
        f"cart_day < DATE '{cutoff - timedelta(days=CONVERSION_DAYS)}'"
    )
    train_conversion_model(train_examples).save(f"{output}/model")

    holdout_examples = examples.where(f"cart_day >= DATE '{cutoff}'")
    scores = score_carts(PipelineModel.load(f"{output}/model"), holdout_examples)
    metrics_json = json.dumps(evaluate_scores(scores))
    files.publish_text(spark, f"{output}/quality.json", metrics_json)
    _log.info("conversion model on held-out carts: %s", metrics_json)
    return scores


def train_conversion_model(examples: DataFrame) -> PipelineModel:
    """Fit the model to the output of :func:`~cartquote.models.features.build_cart_examples`."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.001, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(with_labels(examples))


def score_carts(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each cart's actual outcome and predicted conversion probability."""
    return model.transform(examples).select(
        "cart_id", "converted", vector_to_array("probability")[1].alias("score")
    )


def evaluate_scores(scores: DataFrame) -> dict[str, float | None]:
    """Compute the cart count, conversion rate, mean score and area under the ROC curve."""
    labelled_scores = scores.selectExpr("DOUBLE(converted) AS label", "score")
    metrics = labelled_scores.selectExpr(
        "count(*) AS carts", "avg(label) AS converted_share", "avg(score) AS mean_score"
    ).first()
    has_both_classes = metrics.converted_share not in (None, 0.0, 1.0)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    auc = evaluator.evaluate(labelled_scores) if has_both_classes else None
    return metrics.asDict() | {"area_under_roc": auc}
