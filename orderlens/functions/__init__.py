"""Column expressions shared by the analyses: money, calendar and text rules."""

from orderlens.functions.calendar import day_gap, month_index, month_label, year_month
from orderlens.functions.money import (
    as_money,
    line_amount,
    ratio_double,
    rounded_ratio,
)
from orderlens.functions.scalars import with_one_row
from orderlens.functions.text import description_normal_form

__all__ = [
    "as_money",
    "day_gap",
    "description_normal_form",
    "line_amount",
    "month_index",
    "month_label",
    "ratio_double",
    "rounded_ratio",
    "with_one_row",
    "year_month",
]
