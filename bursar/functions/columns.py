"""Column expressions shared by the jobs; all stay inside Spark's code generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_code(c: Column | str) -> Column:
    """A one-letter or currency code, trimmed and upper-cased."""
    return F.upper(F.trim(col_or(c)))


def text_concat(*parts: Column | str, sep: str = " ") -> Column:
    """Join texts with ``sep``, a NULL part taken as empty text (``a || ' ' || b``)."""
    cols = [F.coalesce(col_or(p), F.lit("")) for p in parts]
    out = cols[0]
    for c in cols[1:]:
        out = F.concat(out, F.lit(sep), c)
    return out


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def on_dates(ts: Column | str, start: str | dt.date, stop: str | dt.date) -> Column:
    """``ts`` falls on a calendar date in ``[start, stop]``.

    Written as a half-open timestamp range so the bounds reach the Parquet
    reader as pushed filters (a cast around the column would not).
    """
    lo = dt.datetime.combine(as_date(start), dt.time())
    hi = dt.datetime.combine(as_date(stop) + dt.timedelta(days=1), dt.time())
    c = col_or(ts)
    return (c >= F.lit(lo).cast("timestamp_ntz")) & (c < F.lit(hi).cast("timestamp_ntz"))


def in_year(ts: Column | str, year: int) -> Column:
    return on_dates(ts, dt.date(year, 1, 1), dt.date(year, 12, 31))


def month_ends(start: str | dt.date, stop: str | dt.date) -> list[dt.date]:
    """Last calendar days of the months from ``start`` to ``stop``, both inclusive."""
    lo, hi = as_date(start), as_date(stop)
    out = []
    year, month = lo.year, lo.month
    while True:
        nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > hi:
            break
        if end >= lo:
            out.append(end)
        year, month = nxt.year, nxt.month
    return out


def null_safe_min(a: Column, b: Column) -> Column:
    """The smaller of two values, NULL if either is NULL (unlike ``least``)."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).when(a <= b, a).otherwise(b)
