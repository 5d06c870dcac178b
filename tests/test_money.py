"""Ratios round half away from zero exactly, like integer arithmetic says."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

from pyspark.sql import functions as F

from orderlens.functions.money import ratio_double, rounded_ratio


def _expected(a: Decimal, b: Decimal, scale: int):
    if b == 0:
        return None
    num, den = int(a * 100), int(b * 100)
    sign = -1 if (num < 0) != (den < 0) else 1
    whole = (2 * abs(num) * 10**scale + abs(den)) // (2 * abs(den))
    return (Decimal(sign * whole) / Decimal(10**scale)).quantize(Decimal(1).scaleb(-scale))


def test_rounded_ratio_matches_integer_rule(spark):
    rng = random.Random(3)
    rows = [(Decimal(rng.randint(-10**9, 10**9)) / 100, Decimal(rng.randint(-50, 10**4)) / rng.choice([1, 100])) for _ in range(400)]
    rows += [(Decimal("1.00"), Decimal("0")), (Decimal("0.05"), Decimal("2")), (Decimal("-0.05"), Decimal("2"))]
    df = spark.createDataFrame(rows, "a decimal(38,2), b decimal(38,2)")
    got = df.select("a", "b", rounded_ratio("a", "b", 2).alias("r2"), rounded_ratio("a", "b", 6).alias("r6")).collect()
    for r in got:
        assert r.r2 == _expected(r.a, r.b, 2), (r.a, r.b)
        assert r.r6 == _expected(r.a, r.b, 6), (r.a, r.b)


def test_half_cases_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("1.00"), 3)], "a decimal(38,2), n long")
    got = [r[0] for r in df.select(rounded_ratio("a", "n", 2)).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("0.33")]


def test_ratio_double_guards_zero(spark):
    df = spark.createDataFrame([(5, 0), (5, 2)], "a long, b long")
    assert [r[0] for r in df.select(ratio_double("a", "b")).collect()] == [None, 2.5]


def test_amounts_are_null_when_a_factor_is_null(spark):
    from orderlens.functions.money import line_amount

    df = spark.createDataFrame([(2, Decimal("1.50")), (None, Decimal("1.00")), (3, None)], "quantity int, unit_price decimal(12,2)")
    assert [r[0] for r in df.select(line_amount()).collect()] == [Decimal("3.00"), None, None]
    assert df.select(F.sum(line_amount())).first()[0] == Decimal("3.00")


def test_integer_rule_is_half_up_division():
    with localcontext() as ctx:
        ctx.prec = 60
        for a, b in [(Decimal("10.05"), Decimal("3")), (Decimal("-7.25"), Decimal("0.50"))]:
            want = (a / b).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert _expected(a, b, 2) == want
