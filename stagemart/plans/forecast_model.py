"""A learned win probability for every opportunity of the forecast mart.

Closed opportunities are the labelled examples (won = 1, lost = 0). The model is a regularised
logistic regression from Spark MLlib over one-hot account industry and customer tier, the amount's
decile and the signed log of the amount; stage and everything derived from it are never used.
Fitting runs as distributed Spark jobs over the labelled rows.

Every labelled row is scored by a model that did not see it: rows are split into folds by a hash of
their id, and each fold is scored by the model fit on the other folds. Open opportunities are scored
by a model fit on all labelled rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagemart.operators.incremental import materialise
from stagemart.plans.context import Staging

CATEGORICAL = ["industry", "customer_tier"]
AMOUNT_BUCKETS = 10
FOLDS = 5
FOLD_SEED = 7
REGULARISATION = 0.05


def _examples(mart: DataFrame, folds: int) -> DataFrame:
    won = F.col("stage_name") == "CLOSED WON"
    lost = F.col("stage_name") == "CLOSED LOST"
    amount = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    return mart.select(
        "opportunity_id",
        # Category values are prefixed so that '' and NULL stay distinct, non-empty levels.
        *[F.coalesce(F.concat(F.lit("v:"), F.col(c)), F.lit("null")).alias(c) for c in CATEGORICAL],
        (F.signum(amount) * F.log1p(F.abs(amount))).alias("log_amount"),
        F.col("amount").isNull().cast("double").alias("amount_missing"),
        F.when(won, 1.0).when(lost, 0.0).alias("label"),
        F.coalesce(won | lost, F.lit(False)).alias("is_closed"),
        F.pmod(F.xxhash64(F.lit(FOLD_SEED), F.col("opportunity_id")), F.lit(folds)).alias("fold"),
    )


def _featuriser() -> Pipeline:
    indexed = [f"{c}_ix" for c in CATEGORICAL] + ["amount_ix"]
    encoded = [f"{c}_oh" for c in CATEGORICAL] + ["amount_oh"]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=CATEGORICAL, outputCols=indexed[:-1], handleInvalid="keep"),
            QuantileDiscretizer(inputCol="log_amount", outputCol="amount_ix", numBuckets=AMOUNT_BUCKETS, handleInvalid="keep"),
            OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
            VectorAssembler(inputCols=encoded + ["log_amount", "amount_missing"], outputCol="features"),
        ]
    )


def _model() -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=REGULARISATION, maxIter=100)


def win_probabilities(mart: DataFrame, folds: int = FOLDS) -> DataFrame:
    """(opportunity_id, win_probability, is_closed) for every mart row, scored out of fold."""
    examples = _examples(mart, folds)
    features = _featuriser().fit(examples).transform(examples).select(
        "opportunity_id", "features", "label", "is_closed", "fold"
    )
    features, _, _ = materialise(features)
    labelled = features.where(F.col("is_closed"))
    parts = []
    for k in range(folds):
        model = _model().fit(labelled.where(F.col("fold") != k))
        parts.append(model.transform(labelled.where(F.col("fold") == k)))
    parts.append(_model().fit(labelled).transform(features.where(~F.col("is_closed"))))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return scored.select(
        "opportunity_id",
        vector_to_array("probability")[1].cast("double").alias("win_probability"),
        "is_closed",
    )


def learned_win_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Each forecast-mart opportunity's learned win probability."""
    return win_probabilities(Staging(spark, folder).mart)
