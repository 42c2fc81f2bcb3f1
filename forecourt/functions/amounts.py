"""Amount parsing and banding expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions.text import ColumnOrName, _col, strip_text


def parse_amount(c: ColumnOrName, group_chars: str = rules.GROUP_CHARS_SQL, strip: str = "spaces") -> Column:
    """Remove thousands separators and read the rest as a whole number.

    After removing every character of ``group_chars``, text that is an optional ``-`` and
    digits is that number; anything else (letters, ``Rp``, leftover separators, empty) is
    null. ``strip='spaces'`` ignores surrounding ASCII spaces, ``strip='whitespace'`` any
    surrounding whitespace. ``412.000.000`` is 412000000.
    """
    text = F.translate(_col(c), group_chars, "")
    if strip == "whitespace":
        text = strip_text(text)
        shape = r"^-?[0-9]+\z"
    else:
        shape = r"^ *-?[0-9]+ *\z"
    return F.when(text.rlike(shape), F.trim(text).try_cast("bigint"))


def band(c: ColumnOrName, bands: Sequence[tuple[int, str]], default: str) -> Column:
    """Label a number by the first band whose lower bound it reaches; null or below all is ``default``.

    ``bands`` is a sequence of ``(lower bound inclusive, label)``, highest first.
    """
    c = _col(c)
    out = None
    for lower, label in bands:
        out = F.when(c >= lower, F.lit(label)) if out is None else out.when(c >= lower, F.lit(label))
    return out.otherwise(F.lit(default))


def price_class(c: ColumnOrName) -> Column:
    """LOW from 100M, MEDIUM from 250M, HIGH from 400M; below 100M, negative or null is UNKNOWN."""
    return band(c, rules.PRICE_BANDS, rules.PRICE_BAND_DEFAULT)


def priority(c: ColumnOrName) -> Column:
    """HIGH above 10 visits, MED from 5 to 10, otherwise LOW."""
    return band(c, rules.PRIORITY_BANDS, rules.PRIORITY_BAND_DEFAULT)
