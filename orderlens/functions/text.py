"""Text rules for product descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def stripped(c: Column) -> Column:
    """Text without outer white space of any kind: tabs, line ends and fixed spaces too."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def description_normal_form(c: str | Column) -> Column:
    """Upper-case by Unicode rules, trim white space and make inner runs one space.

    Accents are kept, so ``CAFÉ`` and ``CAFE`` stay different.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(stripped(F.upper(col)), r"(?U)\s+", " ")
