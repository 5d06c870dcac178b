"""Basket rules, recommendations, activity forecasts and spellings against plain versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.models import baskets, recommendations
from orderlens.operators.catalogue import similar_descriptions
from orderlens.plans import jobs
from orderlens.schema import ORDER_LINE_SCHEMA
from orderlens.sources.tables import read_order_lines

START = dt.datetime(2024, 1, 1, 12)


def order_lines(spark, rows):
    """Order lines from (invoice, product, quantity, days after the start, customer)."""
    full = [(i, p, f"NAME {p}", q, START + dt.timedelta(days=d), None, c, None, None, None) for i, p, q, d, c in rows]
    return spark.createDataFrame(full, ORDER_LINE_SCHEMA)


def plain_rules(rows, support, confidence):
    held = defaultdict(set)
    for invoice, product, quantity, *_ in rows:
        if invoice is not None and quantity is not None and quantity > 0:
            held[invoice].add(product)
    counts, level = {}, [frozenset([p]) for p in {p for basket in held.values() for p in basket}]
    while level:
        found = Counter(s for basket in held.values() for s in level if s <= basket)
        frequent = {s: n for s, n in found.items() if 100 * n >= support * len(held)}
        counts |= frequent
        level = list({a | b for a, b in combinations(frequent, 2) if len(a | b) == len(a) + 1})
    rules = {}
    for items, n in counts.items():
        for product in items if len(items) > 1 else ():
            others = items - {product}
            if 100 * n >= confidence * counts[others]:
                lift = n * len(held) / counts[others] / counts[frozenset([product])]
                rules[",".join(sorted(others)), product] = (n, n / len(held), n / counts[others], lift)
    return rules


def same_rules(found, want):
    got = {(r.antecedent, r.consequent): r[2:] for r in found.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_basket_rules_equal_a_plain_search(spark, data_root):
    lines = read_order_lines(spark, f"{data_root}/odd")
    rows = [tuple(r) for r in lines.select("invoice_no", "stock_code", "quantity").collect()]
    same_rules(baskets.market_basket_rules(lines, 4), plain_rules(rows, 4, baskets.CONFIDENCE_PCT))


def test_sets_are_counted_over_all_batches_of_baskets(spark):
    held = spark.range(0, 25_000, 1, 2).selectExpr("CASE WHEN id % 5 = 0 THEN array(0, 2, 1) ELSE array(2, 0) END items")
    pairs = baskets._larger_sets([(0,), (1,), (2,)])
    found = baskets._frequent_sets(held, 3, pairs, 5_000)
    assert found == {(0, 1): 5_000, (0, 2): 25_000, (1, 2): 5_000}
    assert baskets._larger_sets(list(found)) == [(0, 1, 2)]
    assert baskets._frequent_sets(held, 3, pairs, 5_001) == {(0, 2): 25_000}


def test_basket_limits_include_equality(spark):
    # 100 baskets: two hold a and b, so support is 2 % and confidence for b 2 of 5 or 2 of 7.
    rows = [(str(i), "a", 1, 0, 1) for i in range(5)] + [(str(i), "b", 1, 0, 1) for i in range(3, 10)]
    rows += [(str(i), "c", 1, 0, None) for i in range(10, 100)] + [("0", "b", -1, 0, 1), (None, "b", 1, 0, 1)]
    same_rules(baskets.market_basket_rules(order_lines(spark, rows)), plain_rules(rows, 2, 30))
    same_rules(baskets.market_basket_rules(order_lines(spark, rows), 2, 40), plain_rules(rows, 2, 40))
    assert baskets.market_basket_rules(order_lines(spark, rows).limit(0)).count() == 0


@pytest.fixture(scope="module")
def two_tastes():
    """Made-up purchases: each customer buys from one half of the products, mostly."""
    rng = random.Random(4)
    rows = []
    for customer in range(160):
        own = [f"{customer % 2}{n:02d}" for n in range(30)]
        for visit in range(8):
            rows += [(f"{customer}-{visit}", p, 1, 40 * visit, customer) for p in rng.sample(own, 3)]
        rows.append((f"{customer}-x", f"{1 - customer % 2}{rng.randrange(30):02d}", 1, 10, customer))
    return rows + [("all", f"{h}{n:02d}", 1, 5, 999) for h in "01" for n in range(26)]


def test_recommendations_beat_best_sellers_where_tastes_differ(spark, two_tastes):
    hits = recommendations.recommendation_hits(order_lines(spark, two_tastes)).collect()
    plain = next(r for r in hits if r.weight is None)
    assert max(r.precision for r in hits) > 1.5 * plain.precision


@pytest.mark.parametrize("per_pass", [20_000, 25])
def test_every_customer_gets_new_products(spark, two_tastes, monkeypatch, per_pass, workdir):
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_PASS", per_pass)
    owned = defaultdict(set)
    for _, product, _, _, customer in two_tastes:
        owned[customer].add(product)
    found = defaultdict(list)
    rows = recommendations.recommend_products(order_lines(spark, two_tastes), 0.3, f"{workdir}/model").collect()
    for r in sorted(rows):
        found[r.customer_id].append(r)
    assert found.keys() == owned.keys()
    for customer, recommended in found.items():
        codes = {r.stock_code for r in recommended}
        assert len(codes) == len(recommended) == (8 if customer == 999 else 10)
        assert not codes & owned[customer]
        assert [r.rank for r in recommended] == list(range(1, len(recommended) + 1))
        assert [r.score for r in recommended] == sorted((r.score for r in recommended), reverse=True)


def test_no_purchases_give_no_recommendations(spark):
    lines = order_lines(spark, [("1", "a", -1, 0, 1), ("2", "a", 1, 0, None)])
    assert recommendations.recommend_products(lines, 1.0).count() == 0


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_similar_descriptions_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    names = {"", "A", "BC", "XYZ", "CAFÉ  CUP", "café cup", "CAFE CUP", "STRAẞE", "😀 MUG", "MUG"}
    for base in ("RED TIN", "SET OF 5 VINTAGE PLATES", "ABAB", "LONG " * 40):
        for _ in range(25):
            text = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(text))
                text[at : at + rng.randrange(2)] = rng.choice(["", "A", "É", " "])
            names.add("".join(text))
    rows = [(None, str(n % 3), name, 1, None, None, None, None, None, None) for n, name in enumerate(sorted(names) * 2)]
    codes, counts = defaultdict(set), Counter()
    for _, code, name, *_ in rows:
        form = " ".join(name.upper().replace("ẞ", "SS").split())
        codes[form].add(code)
        counts[form] += 1
    want = set()
    for a, b in combinations(sorted(codes), 2):
        if (distance := plain_distance(a, b)) <= 2:
            want.add((a, b, distance, counts[a], counts[b], len(codes[a] & codes[b])))
    found = similar_descriptions(spark.createDataFrame(rows, ORDER_LINE_SCHEMA)).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_saved_tables_are_replaced_and_missing_columns_named(spark, data_root, tmp_path):
    tables = f"{data_root}/odd"
    first = jobs.build_order_history(spark, tables).count()
    assert jobs.build_order_history(spark, tables).count() == first == spark.table("order_history").count()
    left_out = {r.source_table: r["count"] for r in spark.table("order_history_quarantine").groupBy("source_table").count().collect()}
    used = spark.table("order_history").agg(F.sum("load_lines"), F.sum("export_lines"), F.sum("feed_lines")).first()
    for table, lines in zip(("order_lines", "export_rows", "line_events"), used, strict=True):
        assert lines + left_out.get(table, 0) == spark.read.parquet(f"{tables}/{table}.parquet").count()
    for table in ("order_lines", "export_rows", "line_events"):
        dropped = "country" if table == "line_events" else "nothing"
        spark.read.parquet(f"{tables}/{table}.parquet").limit(3).drop(dropped).write.parquet(f"{tmp_path}/{table}.parquet")
    with pytest.raises(ValueError, match="line_events has no column country"):
        jobs.build_order_history(spark, str(tmp_path))
