"""Calendar rules: day gaps and month gaps count calendar boundaries.

From 23:59 to 00:01 the next day is one day, and from 31 January to 1 February
is one month, whatever the time of day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_gap(start: str | Column, end: str | Column) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))


def month_index(ts: str | Column) -> Column:
    """``12 * year + month``: consecutive calendar months differ by one."""
    c = _col(ts)
    return F.year(c) * 12 + F.month(c)


def year_month(ts: str | Column) -> Column:
    """The ``yyyy-MM`` label of a timestamp's calendar month."""
    return F.date_format(_col(ts), "yyyy-MM")


def month_label(index: str | Column) -> Column:
    """The ``yyyy-MM`` label of a month index made by :func:`month_index`."""
    i = _col(index)
    year = F.floor((i - 1) / 12).cast("int")
    month = (i - year * 12).cast("int")
    return F.when(i.isNotNull(), F.format_string("%04d-%02d", year, month))


def local_time(t: dt.datetime) -> Column:
    """A time of day without a zone, whatever the session's and the client's zones are."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
