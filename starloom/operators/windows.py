"""Load windows: half-open date ranges and their alignment to partitions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO text; a time part must be midnight."""
    if isinstance(value, dt.datetime):
        if value.time() != dt.time(0):
            raise ValueError(f"window bound {value} does not fall on a day boundary")
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) > 10:
        t = dt.datetime.fromisoformat(text)
        return as_date(t)
    return dt.date.fromisoformat(text)


def window_predicate(col: str | Column, start=None, end=None) -> Column:
    """``start <= col < end``; either bound may be omitted; null values fail."""
    c = F.col(col) if isinstance(col, str) else col
    pred = c.isNotNull()
    if start is not None:
        pred = pred & (c >= F.lit(as_date(start)))
    if end is not None:
        pred = pred & (c < F.lit(as_date(end)))
    return pred


def window_filter(df: DataFrame, col: str, start=None, end=None) -> DataFrame:
    """Rows of ``df`` inside the half-open window; a plain range, so it reaches the scan."""
    return df.where(window_predicate(col, start, end))


def require_month_aligned(start, end) -> None:
    s, e = as_date(start), as_date(end)
    if s.day != 1 or e.day != 1:
        raise ValueError(f"window {s}..{e} must start and end on the first day of a month")
    if e <= s:
        raise ValueError("window end must be after its start")


def month_windows(start, end) -> Iterator[tuple[dt.date, dt.date]]:
    """Consecutive one-month windows covering ``[start, end)``."""
    require_month_aligned(start, end)
    s, e = as_date(start), as_date(end)
    while s < e:
        nxt = dt.date(s.year + (s.month == 12), s.month % 12 + 1, 1)
        yield s, min(nxt, e)
        s = nxt
