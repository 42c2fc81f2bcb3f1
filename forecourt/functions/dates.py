"""Date and timestamp parsing expressions.

Spark runs with ANSI mode on, so every parse uses a ``try_`` form and a shape check: a
bad value becomes null instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import ColumnOrName, _col, strip_text

# Fixed shapes the SQL rules accept, each with the format that reads it.
STRICT_DATE_FORMATS = (
    (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "yyyy-MM-dd"),
    (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z", "yyyy/MM/dd"),
    (r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z", "dd/MM/yyyy"),
)

_YEAR_FIRST = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_NUMERIC_YEAR_LAST = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z"
_COMPACT = r"^[0-9]{8}\z"
_DAY_MONTH_NAME = r"^[0-9]{1,2} \p{L}+ [0-9]{4}\z"
_MONTH_NAME_DAY = r"^\p{L}+ [0-9]{1,2}, [0-9]{4}\z"

# Forms the lenient rules try, in order, after '/' and '.' were read as '-'.
LENIENT_DATE_FORMATS = (
    (_YEAR_FIRST, "yyyy-M-d"),
    (_NUMERIC_YEAR_LAST, "d-M-yyyy"),
    (_NUMERIC_YEAR_LAST, "M-d-yyyy"),
    (_COMPACT, "yyyyMMdd"),
    (_DAY_MONTH_NAME, "d MMM yyyy"),
    (_DAY_MONTH_NAME, "d MMMM yyyy"),
    (_MONTH_NAME_DAY, "MMM d, yyyy"),
    (_MONTH_NAME_DAY, "MMMM d, yyyy"),
)


def null_sentinels(c: ColumnOrName, values: Iterable[str]) -> Column:
    """Null out exact placeholder values (such as ``1900-01-01``); everything else passes."""
    c = _col(c)
    return F.when(~c.isin(list(values)), c)


def parse_date(c: ColumnOrName, formats=STRICT_DATE_FORMATS) -> Column:
    """Read text in one of a few fixed shapes as a date; any other text or an impossible date is null.

    The text is not trimmed: surrounding spaces make it null.
    """
    c = _col(c)
    out = None
    for shape, fmt in formats:
        branch = F.when(c.rlike(shape), F.try_to_date(c, fmt))
        out = branch if out is None else out.when(c.rlike(shape), F.try_to_date(c, fmt))
    return out


def parse_date_lenient(c: ColumnOrName, sentinels: Iterable[str] = (), swap_year_first: bool = False) -> Column:
    """Lenient, day-first reading of free-form dates.

    The text is stripped; empty text and sentinels are null. ``/`` and ``.`` are read as
    ``-``; then the first valid calendar date among year-month-day, day-month-year,
    month-day-year, ``yyyyMMdd`` and the English month-name forms wins.

    ``swap_year_first`` reproduces a known quirk of day-first parsers: a year-first date
    whose last field is 12 or less is read year-day-month (``1997-03-09`` is 1997-09-03).
    """
    s = strip_text(c)
    s = F.when((s != "") & ~s.isin(list(sentinels)), s)
    norm = F.translate(s, "/.", "--")
    parsed = F.coalesce(*[F.when(norm.rlike(shape), F.try_to_date(norm, fmt))
                          for shape, fmt in LENIENT_DATE_FORMATS])
    if not swap_year_first:
        return parsed
    last_field = F.regexp_extract(norm, r"-([0-9]{1,2})\z", 1).try_cast("int")
    swapped = F.try_to_date(norm, "yyyy-d-M")
    return F.when(norm.rlike(_YEAR_FIRST) & (last_field <= 12), swapped).otherwise(parsed)


def period(c: ColumnOrName, grain: str = "month") -> Column:
    """Text label of a date: ``yyyy-MM`` for ``grain='month'``, ``yyyy`` for ``grain='year'``."""
    fmt = {"month": "yyyy-MM", "year": "yyyy"}[grain]
    return F.date_format(_col(c), fmt)


_TS_SHAPE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}(?:\.[0-9]{1,3})?)\z"


def parse_timestamp(c: ColumnOrName) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.SSS]`` as a zone-less timestamp; anything else is null.

    Built from the parsed fields, so the result never depends on the session time zone.
    """
    c = _col(c)
    part = [F.regexp_extract(c, _TS_SHAPE, i) for i in range(1, 7)]
    ts = F.try_make_timestamp_ntz(
        part[0].cast("int"), part[1].cast("int"), part[2].cast("int"),
        part[3].cast("int"), part[4].cast("int"), part[5].cast("decimal(16,6)"))
    return F.when(c.rlike(_TS_SHAPE), ts)
