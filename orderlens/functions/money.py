"""Exact money arithmetic.

Money stays in decimals from the scan to the result, so sums do not depend on
how Spark partitions the rows. Ratios that are reported rounded are computed in
whole units of the last reported place and rounded half away from zero exactly,
instead of rounding an already rounded decimal quotient twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.schema import MONEY_TYPE, QUANTITY, UNIT_PRICE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_amount(quantity: str | Column = QUANTITY, price: str | Column = UNIT_PRICE) -> Column:
    """Quantity times unit price as an exact decimal; NULL when either is NULL."""
    return _col(quantity).cast("decimal(10,0)") * _col(price)


def as_money(c: str | Column) -> Column:
    """Cast a money value to the reported ``decimal(38,2)``."""
    return _col(c).cast(MONEY_TYPE)


def rounded_ratio(num: str | Column, den: str | Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    Both operands may be integers or decimals with at most two places. They are
    turned into whole hundredths, so the quotient is a ratio of integers; the
    result is ``sign * floor((2|a| * 10^scale + |b|) / 2|b|) / 10^scale`` with
    integer arithmetic only. NULL when the divisor is 0 or NULL.
    """
    a = (_col(num) * F.lit(100)).cast("decimal(38,0)")
    b = F.nullif((_col(den) * F.lit(100)).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    twice = F.abs(a) * F.lit(2 * 10**scale).cast("decimal(38,0)") + F.abs(b)
    step = F.abs(b) * F.lit(2).cast("decimal(38,0)")
    whole = ((twice - twice % step) / step).cast("decimal(38,0)")
    signed = F.when((a < 0) != (b < 0), -whole).otherwise(whole)
    return (signed / F.lit(10**scale).cast("decimal(38,0)")).cast(f"decimal(38,{scale})")


def ratio_double(num: str | Column, den: str | Column) -> Column:
    """Unrounded ``num / den`` as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), F.nullif(_col(den).cast("double"), F.lit(0.0)))
