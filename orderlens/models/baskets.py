"""Products that are bought together, as association rules."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import ratio_double
from orderlens.schema import INVOICE_NO, QUANTITY, STOCK_CODE
from orderlens.session import ensure_checkpoint_dir

SUPPORT_PCT = 2
CONFIDENCE_PCT = 30
_SETS_AT_ONCE = 500

Items = tuple[int, ...]


def _larger_sets(sets: list[Items]) -> list[Items]:
    """The sets with one item more whose parts are all among ``sets``."""
    known, larger = set(sets), []
    for _, alike in groupby(sorted(sets), key=lambda items: items[:-1]):
        for one, other in combinations(alike, 2):
            both = one + other[-1:]
            if all(part in known for part in combinations(both, len(one))):
                larger.append(both)
    return larger


def _frequent_sets(baskets: DataFrame, n_items: int, sets: list[Items], least: int) -> dict[Items, int]:
    """Those of ``sets``, all of one size, that at least ``least`` baskets hold, with how many do."""
    wanted = np.array(sets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted), np.int64)
        for batch in batches:
            basket = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["items"]).to_numpy())
            held = np.zeros((n_items, batch.num_rows), bool)
            held[batch["items"].flatten().to_numpy(), basket] = True
            held = np.packbits(held, axis=1)
            for at in range(0, len(wanted), _SETS_AT_ONCE):
                whole = np.bitwise_and.reduce(held[wanted[at : at + _SETS_AT_ONCE]], axis=1)
                total[at : at + _SETS_AT_ONCE] += np.bitwise_count(whole).sum(axis=1, dtype=np.int64)
        yield pa.RecordBatch.from_pydict({"held": pa.array([total])})

    counted = baskets.mapInArrow(count, "held array<long>").select(F.posexplode("held").alias("at", "held"))
    frequent = counted.groupBy("at").agg(F.sum("held").alias("held")).where(F.col("held") >= least)
    return {sets[row["at"]]: row["held"] for row in frequent.collect()}


def market_basket_rules(
    lines: DataFrame, support_pct: int = SUPPORT_PCT, confidence_pct: int = CONFIDENCE_PCT
) -> DataFrame:
    """Rules "who buys these products also buys that one" with their strength.

    A basket is the set of products bought on one invoice. Every set of two or more products
    in at least ``support_pct`` percent of all baskets gives a rule per product it implies, if
    at least ``confidence_pct`` percent of the baskets with the others hold that one too. Both
    limits are judged in whole numbers of baskets. Without baskets there are no rules.

    Baskets keep only products that are frequent enough by themselves; of these there are at
    most as many as an average basket holds products, times 100 / ``support_pct``. Sets are
    counted by size, each size in one pass over the baskets: a larger set can only be frequent
    if all its parts are. The frequent sets, whose number doesn't grow with the baskets, are
    kept in the driver's memory.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    bought = lines.where(F.col(INVOICE_NO).isNotNull() & (F.col(QUANTITY) > 0)).select(INVOICE_NO, STOCK_CODE)
    bought = bought.distinct().checkpoint()
    n_baskets = bought.select(INVOICE_NO).distinct().count()
    least = max(1, -(-n_baskets * support_pct // 100))
    frequent = bought.where(F.col(STOCK_CODE).isNotNull()).groupBy(STOCK_CODE).count().where(F.col("count") >= least)
    products = sorted(tuple(row) for row in frequent.collect())
    numbers = spark.createDataFrame([(code, i) for i, (code, _) in enumerate(products)], f"{STOCK_CODE} string, item int")
    baskets = (
        bought.join(F.broadcast(numbers), STOCK_CODE)
        .groupBy(INVOICE_NO)
        .agg(F.collect_list("item").alias("items"))
        .where(F.size("items") > 1)
        .select("items")
        .checkpoint()
    )
    found = {(i,): count for i, (_, count) in enumerate(products)}
    larger = _larger_sets(list(found))
    while larger:
        held = _frequent_sets(baskets, len(products), larger, least)
        found |= held
        larger = _larger_sets(list(held))
    rows = [([products[i][0] for i in items], count) for items, count in found.items()]
    sets = spark.createDataFrame(rows, "items array<string>, baskets long")

    rules = sets.where(F.size("items") > 1).select("items", "baskets", F.explode("items").alias("consequent"))
    rules = rules.withColumn("others", F.array_remove("items", F.col("consequent")))
    others = sets.toDF("others", "with_others")
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("baskets").alias("with_it"))
    confidence = ratio_double("baskets", "with_others")
    return (
        rules.join(others, "others")
        .where(F.col("baskets") * 100 >= F.col("with_others") * confidence_pct)
        .join(single, "consequent")
        .select(
            F.array_join("others", ",").alias("antecedent"),
            "consequent",
            "baskets",
            ratio_double("baskets", F.lit(n_baskets)).alias("support"),
            confidence.alias("confidence"),
            (confidence / ratio_double("with_it", F.lit(n_baskets))).alias("lift"),
        )
    )
