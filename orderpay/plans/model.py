"""A model of the anti-fraud flag for payments the check never assessed.

Training rows are the payments with a flag. Features come from the payment
itself (score when present, method, amount, status, hour of processing) and
from its order's payment history (attempts and declines of the same order id,
aggregated per order first so a hot order is one row before the join). A
seeded hash of each row puts 20% of the training rows aside, so the split does
not depend on partitioning; the area under the ROC curve on that held-out part
is the model's reported quality. The model is logistic regression over these
features, which trains in a few passes of distributed gradient steps; the
features are written once to the checkpoint folder, since fitting, evaluation
and scoring each read them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpay.functions.columns import fraud_flag, fraud_score, method_key, wall_clock
from orderpay.operators.filters import with_id
from orderpay.operators.skew import SALT, salted_join
from orderpay.storage import checkpoint_root

HOLDOUT_PERCENT = 20
SCORE_SPLITS = [-2.0, -0.5, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 2.0]


@dataclass
class FraudModelResult:
    """Scored unassessed payments, the held-out area under the ROC curve and the fitted model."""

    predictions: DataFrame
    holdout_auc: float
    model: PipelineModel


def payment_features(payments: DataFrame) -> DataFrame:
    """Model inputs for every payment row, with ``label`` (NULL when unassessed)."""
    history = (
        with_id(payments)
        .groupBy("id_pedido")
        .agg(
            F.count(F.lit(1)).alias("order_attempts"),
            F.count_if(F.col("status") == F.lit(False)).alias("order_declines"),
        )
    )
    score = fraud_score()
    base = payments.select(
        "id_pedido",
        "forma_pagamento",
        "status",
        "data_processamento",
        "valor_pagamento",
        fraud_flag().cast("double").alias("label"),
        F.coalesce(score, F.lit(-1.0)).alias("score"),
        score.isNull().cast("double").alias("no_score"),
        F.coalesce(method_key(), F.lit("?")).alias("method_key"),
        F.coalesce(F.col("status").cast("double"), F.lit(0.5)).alias("status_value"),
        F.log1p(F.greatest(F.coalesce(F.col("valor_pagamento").cast("double"), F.lit(0.0)), F.lit(0.0))).alias(
            "log_amount"
        ),
        F.coalesce(F.hour(wall_clock("data_processamento", "UTC")), F.lit(-1)).cast("double").alias("hour"),
        F.xxhash64(*[F.col(c) for c in payments.columns]).alias("_row_hash"),
    )
    joined = salted_join(history, base, "id_pedido", how="large_left", salt_from=[F.col("_row_hash")]).drop(SALT)
    return joined.select(
        "*",
        F.log1p(F.coalesce(F.col("order_attempts"), F.lit(1))).alias("log_attempts"),
        (F.coalesce(F.col("order_declines"), F.lit(0)) / F.coalesce(F.col("order_attempts"), F.lit(1))).alias(
            "decline_share"
        ),
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            Bucketizer(splits=SCORE_SPLITS, inputCol="score", outputCol="score_band"),
            StringIndexer(inputCol="method_key", outputCol="method_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["score_band", "method_index"], outputCols=["score_band_vec", "method_vec"],
                          handleInvalid="keep"),
            VectorAssembler(
                inputCols=["score", "no_score", "score_band_vec", "method_vec", "status_value", "log_amount",
                           "hour", "log_attempts", "decline_share"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
        ]
    )


def fit_fraud_model(payments: DataFrame, seed: int = 42, model_path: str | None = None) -> FraudModelResult:
    """Train on assessed payments (80%, by seeded hash), report held-out AUC, score the unassessed.

    ``model_path`` saves the fitted pipeline for scoring later payments.
    """
    # training, evaluation and scoring each read the features; writing them
    # once to the checkpoint folder cuts the lineage of the history join
    checkpoint_root(payments.sparkSession)
    features = payment_features(payments).checkpoint()
    held_out = F.pmod(F.xxhash64(F.lit(seed), F.col("_row_hash")), F.lit(100)) < HOLDOUT_PERCENT
    assessed = features.where(F.col("label").isNotNull())
    train = assessed.where(~held_out)
    test = assessed.where(held_out)
    model = _pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    if model_path:
        model.write().overwrite().save(model_path)
    return FraudModelResult(score_unassessed(model, features), auc, model)


def score_later_payments(model_path: str, payments: DataFrame) -> DataFrame:
    """Score the unassessed payments of a new batch with a model saved by :func:`fit_fraud_model`."""
    return score_unassessed(PipelineModel.load(model_path), payment_features(payments))


def score_unassessed(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Fraud probability for every payment row whose flag (or whole assessment) is NULL."""
    scored = model.transform(features.where(F.col("label").isNull()))
    return scored.select(
        "id_pedido",
        "forma_pagamento",
        "status",
        "data_processamento",
        vector_to_array("probability")[1].alias("fraud_probability"),
    )
