"""Calendar filters and names.

Filters are written as half-open date ranges rather than ``year(d) = y`` so
that Parquet min/max statistics and partition pruning can skip data: a range
on the raw column reaches the scan as a pushed filter, a function of it does
not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: "Column | str") -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_years(c: "Column | str", years: Iterable[int]) -> Column:
    """True when the date falls in one of ``years``; NULL dates never match.

    Consecutive years are merged into one range.
    """
    col = _col(c)
    ranges: list[list[int]] = []
    for y in sorted(set(int(y) for y in years)):
        if ranges and ranges[-1][1] == y:
            ranges[-1][1] = y + 1
        else:
            ranges.append([y, y + 1])
    if not ranges:
        return F.lit(False)
    cond = None
    for lo, hi in ranges:
        part = (col >= F.lit(dt.date(lo, 1, 1))) & (col < F.lit(dt.date(hi, 1, 1)))
        cond = part if cond is None else (cond | part)
    return cond


def in_month(c: "Column | str", year: int, month: int) -> Column:
    """True when the date falls in the given calendar month."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    col = _col(c)
    return (col >= F.lit(start)) & (col < F.lit(end))


def weekday_name(c: "Column | str") -> Column:
    """English weekday name, ``Monday`` to ``Sunday``; NULL for NULL."""
    return F.date_format(_col(c), "EEEE")


def month_name(c: "Column | str") -> Column:
    """English month name, ``January`` to ``December``; NULL for NULL."""
    return F.date_format(_col(c), "MMMM")


def days_between(end: "Column | str", start: "Column | str") -> Column:
    """``end - start`` in days, negative when ``end`` is earlier."""
    return F.datediff(_col(end), _col(start))
