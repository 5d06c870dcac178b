"""Cluster customers on scaled recency, frequency and monetary value (k-means).

Spark ML's k-means runs each refinement step as one distributed pass over the
customer vectors (k-means|| picks the starting centres), so the customer
count can grow without any step gathering customers in one place.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.scalars import with_one_row
from orderlens.models.features import signed_log
from orderlens.operators.rfm import rfm_metrics
from orderlens.schema import CUSTOMER_ID

RFM_INPUTS = ("recency_x", "frequency_x", "monetary_x")


def rfm_kmeans_clusters(
    lines: DataFrame, k: int = 4, max_iter: int = 30, seed: int = 1
) -> DataFrame:
    """Assign each identified customer to one of ``k`` RFM clusters.

    Inputs are recency in days (no dates: the largest recency seen), and
    order count and revenue on a signed log scale (NULL revenue: 0), each
    standardised. Clusters are numbered 0 to k-1 by ascending centre
    recency, so the numbering does not depend on the random start. Returns
    the customer's metrics, cluster, distance to its centre and the scaled
    inputs the distance is measured in.
    """
    metrics = rfm_metrics(lines).filter(F.col(CUSTOMER_ID).isNotNull())
    worst = metrics.agg(F.max("recency").alias("_worst"))
    prepared = with_one_row(metrics, worst).select(
        CUSTOMER_ID,
        "recency",
        "frequency",
        "monetary",
        F.coalesce(F.col("recency"), F.col("_worst"), F.lit(0)).cast("double").alias("recency_x"),
        signed_log(F.col("frequency").cast("double")).alias("frequency_x"),
        signed_log(F.coalesce(F.col("monetary"), F.lit(0)).cast("double")).alias("monetary_x"),
    ).persist(StorageLevel.MEMORY_AND_DISK)

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(RFM_INPUTS), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="_x", predictionCol="_c"),
        ]
    )
    model = pipeline.fit(prepared)
    prepared.unpersist()
    centers = model.stages[-1].clusterCenters()
    # Renumber clusters by centre recency (standardised, column 0).
    order = sorted(range(len(centers)), key=lambda i: (centers[i][0], i))
    renumber = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    center_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    scored = model.transform(prepared).withColumn("_xa", vector_to_array("_x"))
    distance = F.sqrt(
        F.aggregate(
            F.zip_with(F.col("_xa"), F.element_at(center_arr, F.col("_c") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, v: acc + v,
        )
    )
    out = scored.select(
        CUSTOMER_ID,
        "recency",
        "frequency",
        "monetary",
        renumber[F.col("_c")].cast("int").alias("cluster"),
        distance.alias("distance"),
        F.col("_xa").alias("scaled"),
    )
    return out
