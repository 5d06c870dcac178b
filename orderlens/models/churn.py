"""Score each customer's chance of making no purchase in the next 90 days.

Training looks back: at a cutoff ``horizon`` days before the latest invoice,
features come from the lines up to the cutoff and the label says whether the
customer bought nothing in the ``horizon`` days after it. A logistic
regression on standardised features learns from those customers and then
scores everyone on features as of the latest invoice. All steps are Spark ML
stages over customer-sized frames.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.calendar import local_time
from orderlens.models.features import (
    FEATURES,
    customer_features,
    latest_invoice_time,
    model_inputs,
)
from orderlens.schema import CUSTOMER_ID, INVOICE_DATE
from orderlens.session import ensure_checkpoint_dir


def churn_training_set(lines: DataFrame, cutoff: dt.datetime, horizon_days: int = 90) -> DataFrame:
    """Features at ``cutoff`` with ``label`` 1 when nothing was bought in the horizon."""
    end = cutoff + dt.timedelta(days=horizon_days)
    bought = (
        lines.filter(
            F.col(CUSTOMER_ID).isNotNull()
            & (F.col(INVOICE_DATE) > local_time(cutoff))
            & (F.col(INVOICE_DATE) <= local_time(end))
        )
        .select(CUSTOMER_ID)
        .distinct()
        .withColumn("_bought", F.lit(1))
    )
    feats = model_inputs(customer_features(lines, cutoff))
    return feats.join(bought, CUSTOMER_ID, "left").withColumn(
        "label", F.when(F.col("_bought").isNull(), 1.0).otherwise(0.0)
    ).drop("_bought")


def churn_pipeline(reg: float = 0.01) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100),
        ]
    )


def fit_churn_model(
    lines: DataFrame, horizon_days: int = 90, latest: dt.datetime | None = None
) -> PipelineModel:
    """Fit the churn model on the look-back window ending ``horizon_days`` ago.

    The training set (one row per customer) is checkpointed to the session's
    shared folder first: the scaler and every optimiser iteration pass over
    it, and without the checkpoint each pass would aggregate the lines again.
    """
    latest = latest or latest_invoice_time(lines)
    if latest is None:
        raise ValueError("no dated lines to learn from")
    train = churn_training_set(lines, latest - dt.timedelta(days=horizon_days), horizon_days)
    ensure_checkpoint_dir(lines.sparkSession)
    return churn_pipeline().fit(train.checkpoint(eager=True))


def churn_holdout_auc(lines: DataFrame, horizon_days: int = 90, seed: int = 7) -> float:
    """Area under the ROC curve on a held-out fifth of the look-back customers."""
    latest = latest_invoice_time(lines)
    data = churn_training_set(lines, latest - dt.timedelta(days=horizon_days), horizon_days)
    train, test = data.randomSplit([0.8, 0.2], seed=seed)
    model = churn_pipeline().fit(train)
    return BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))


def churn_propensity_model(lines: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Each identified customer's probability of no purchase in the next horizon.

    Also returns the features' raw recency, frequency and monetary value and
    ``predicted_churn`` (probability at least one half). The raw figures ride
    along through the model, so scoring is one pass with no join back.
    """
    latest = latest_invoice_time(lines)
    model = fit_churn_model(lines, horizon_days, latest)
    raw = customer_features(lines, latest).select(
        "*",
        F.col("recency_days").cast("int").alias("_recency"),
        F.col("frequency").cast("bigint").alias("_frequency"),
        F.round("monetary", 2).cast("decimal(38,2)").alias("_monetary"),
    )
    scored = model.transform(model_inputs(raw))
    probability = vector_to_array("probability")[1]
    return scored.select(
        CUSTOMER_ID,
        F.col("_recency").alias("recency"),
        F.col("_frequency").alias("frequency"),
        F.col("_monetary").alias("monetary"),
        probability.alias("churn_probability"),
        (probability >= 0.5).alias("predicted_churn"),
    )
