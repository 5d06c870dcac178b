"""Products that a customer hasn't bought yet and is likely to buy.

Customers and products get factors from what everybody bought (alternating least squares on
implicit ratings). A product's score for a customer is the product of their factors plus its
share of buyers times a weight. The weight is chosen on later purchases that were held back:
where tastes differ little, best sellers deserve much of it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.calendar import local_time
from orderlens.operators.ranking import with_position
from orderlens.schema import CUSTOMER_ID, INVOICE_DATE, QUANTITY, STOCK_CODE
from orderlens.session import ensure_checkpoint_dir

TOP = 10
RANK = 4
WEIGHTS = (0.0, 0.3, 1.0, 3.0, 10.0)
HELD_BACK_DAYS = 90
PRODUCTS_PER_PASS = 20_000
_BATCH_SCORES = 8_000_000


def highest(scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores of each row, best first and ties by place."""
    n = min(n, scores.shape[1])
    least = np.partition(scores, -n, axis=1)[:, -n]
    row, place = np.nonzero(scores >= least[:, None])
    order = np.lexsort((place, -scores[row, place], row))
    row, place = row[order], place[order]
    return place[np.arange(len(row)) - np.searchsorted(row, row) < n].reshape(len(scores), n)


def purchases(lines: DataFrame) -> DataFrame:
    """Which customer bought which product, each pair once."""
    bought = lines.where(F.col(CUSTOMER_ID).isNotNull() & (F.col(QUANTITY) > 0))
    return bought.select(CUSTOMER_ID, STOCK_CODE).distinct()


def fit_recommender(bought: DataFrame, seed: int = 5) -> tuple[ALSModel, DataFrame, DataFrame]:
    """The factor model of ``bought`` with its numbers for customers and for products.

    Customers come with the numbers of the products they have, products with the share of
    customers who have them. At most one row per product and customer goes into a list.
    """
    ensure_checkpoint_dir(bought.sparkSession)
    bought = bought.checkpoint()
    products = bought.groupBy(STOCK_CODE).agg(F.count(F.lit(1)).alias("buyers"))
    products = with_position(products, [F.col(STOCK_CODE)], "product")
    customers = with_position(bought.select(CUSTOMER_ID).distinct(), [F.col(CUSTOMER_ID)], "customer")
    numbered = bought.join(customers, CUSTOMER_ID).join(products, STOCK_CODE)
    numbered = numbered.select(CUSTOMER_ID, "customer", "product", F.lit(1.0).alias("rating")).checkpoint()
    als = ALS(rank=RANK, implicitPrefs=True, userCol="customer", itemCol="product", ratingCol="rating", seed=seed)
    owned = numbered.groupBy(CUSTOMER_ID, "customer").agg(F.collect_list("product").alias("owned"))
    share = F.col("buyers") / F.lit(max(1, customers.count()))
    return als.fit(numbered), owned, products.select(STOCK_CODE, "product", share.alias("share"))


def best_products(
    model: ALSModel, owned: DataFrame, products: DataFrame, mixes: Sequence[tuple[float, float]], n: int = TOP
) -> DataFrame:
    """For each mix of (factors, share of buyers) the ``n`` best products a customer lacks.

    Returns ``mix`` (its place in ``mixes``), the customer, ``rank``, the product and ``score``.
    Every worker needs the factors of all products, whose number doesn't grow with the
    customers; beyond :data:`PRODUCTS_PER_PASS` they are sent in several passes.
    """
    factors = model.itemFactors.toDF("product", "factors").join(products, "product")
    asked = model.userFactors.toDF("customer", "factors").join(owned, "customer")
    asked = asked.select(CUSTOMER_ID, "factors", "owned")
    n_products = products.agg(F.max("product")).first()[0]
    schema = f"mix int, {CUSTOMER_ID} long, {STOCK_CODE} string, score double"

    def one_pass(first: int) -> DataFrame:
        part = factors.where(F.col("product").between(first, first + PRODUCTS_PER_PASS - 1)).orderBy("product").collect()
        numbers = np.array([r["product"] for r in part])
        codes = np.array([r[STOCK_CODE] for r in part], object)
        matrix = np.array([r["factors"] for r in part], float)
        share = np.array([r["share"] for r in part])

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = max(1, _BATCH_SCORES // len(part))
            for whole in batches:
                for batch in (whole[i : i + rows] for i in range(0, len(whole), rows)):
                    own = np.array(batch["factors"].to_pylist(), float) @ matrix.T
                    lists = batch["owned"]
                    held = lists.flatten().to_numpy()
                    row = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
                    at = np.minimum(np.searchsorted(numbers, held), len(numbers) - 1)
                    here = numbers[at] == held
                    for mix, (a, b) in enumerate(mixes):
                        scores = a * own + b * share
                        scores[row[here], at[here]] = -np.inf
                        best = highest(scores, n)
                        found = np.take_along_axis(scores, best, 1)
                        customer, place = np.nonzero(found > -np.inf)
                        yield pa.record_batch(
                            {
                                "mix": pa.array(np.full(len(customer), mix), pa.int32()),
                                CUSTOMER_ID: batch[CUSTOMER_ID].take(pa.array(customer)),
                                STOCK_CODE: pa.array(codes[best[customer, place]], pa.string()),
                                "score": pa.array(found[customer, place]),
                            }
                        )

        return asked.mapInArrow(score, schema)

    every = reduce(DataFrame.union, [one_pass(i) for i in range(1, n_products + 1, PRODUCTS_PER_PASS)])
    order = Window.partitionBy("mix", CUSTOMER_ID).orderBy(F.desc("score"), STOCK_CODE)
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def recommendation_hits(lines: DataFrame, days: int = HELD_BACK_DAYS) -> DataFrame:
    """How often recommendations hit what customers bought in the last ``days``, held back here.

    One row per weight of the share of buyers; weight NULL is a plain list of best sellers.
    ``precision`` is the share of recommended products that the customer then bought for the
    first time, over the ``customers`` who bought any; ``customers_hit`` had at least one.
    """
    latest = lines.agg(F.max(INVOICE_DATE)).first()[0] or dt.datetime(1970, 1, 1)
    cutoff = local_time(latest - dt.timedelta(days=days))
    before = purchases(lines.where(F.col(INVOICE_DATE) <= cutoff))
    if before.isEmpty():
        return lines.sparkSession.createDataFrame([], "weight double, customers long, precision double, customers_hit double")
    later = purchases(lines.where(F.col(INVOICE_DATE) > cutoff)).join(before, [CUSTOMER_ID, STOCK_CODE], "left_anti")
    later = later.join(before.select(CUSTOMER_ID).distinct(), CUSTOMER_ID, "left_semi")
    mixes = [*[(1.0, w) for w in WEIGHTS], (0.0, 1.0)]
    found = best_products(*fit_recommender(before), mixes)
    hits = found.join(later.withColumn("hit", F.lit(1)), [CUSTOMER_ID, STOCK_CODE], "left")
    hits = hits.join(later.select(CUSTOMER_ID).distinct(), CUSTOMER_ID, "left_semi")
    per_customer = hits.groupBy("mix", CUSTOMER_ID).agg(F.count("hit").alias("hits"), F.count(F.lit(1)).alias("shown"))
    weight = F.element_at(F.array(*[F.lit(w) for w in WEIGHTS], F.lit(None)), F.col("mix") + 1)
    return (
        per_customer.groupBy(weight.alias("weight"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            (F.sum("hits") / F.sum("shown")).alias("precision"),
            F.avg((F.col("hits") > 0).cast("int")).alias("customers_hit"),
        )
        .orderBy("weight")
    )


def best_weight(hits: DataFrame) -> float:
    """The weight with the highest precision on held-back purchases; 1 if nothing was held back."""
    row = hits.where(F.col("weight").isNotNull()).orderBy(F.desc("precision"), "weight").first()
    return row["weight"] if row else 1.0


def recommend_products(
    lines: DataFrame, weight: float, model_path: str | None = None, n: int = TOP
) -> DataFrame:
    """The ``n`` best products for every customer that they never bought, or all if fewer remain.

    All purchases are learned from; without any, there are no rows. With ``model_path``, a folder that doesn't exist yet, the
    factor model is saved there and read back for scoring.
    """
    bought = purchases(lines)
    if bought.isEmpty():
        return lines.sparkSession.createDataFrame([], f"{CUSTOMER_ID} long, rank int, {STOCK_CODE} string, score double")
    model, owned, products = fit_recommender(bought)
    if model_path:
        model.write().save(model_path)
        model = ALSModel.load(model_path)
    best = best_products(model, owned, products, [(1.0, weight)], n)
    return best.select(CUSTOMER_ID, "rank", STOCK_CODE, "score")
