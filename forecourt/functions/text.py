"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Whitespace as Python's str.strip() sees it: Unicode white space plus the four
# information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+\z"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs, newlines, no-break spaces).

    ``trim`` only removes ASCII spaces, so this uses a Unicode-aware regex instead.
    """
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def title_case(c: ColumnOrName) -> Column:
    """Capitalise each run of letters and lower-case the rest of the run.

    ``toli-toli`` becomes ``Toli-Toli`` and ``blok 3a`` becomes ``Blok 3A``; ``initcap`` would
    split on spaces only. Null stays null and empty stays empty.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r),
    )
    return F.array_join(cased, "")


def sentence_case(c: ColumnOrName) -> Column:
    """Upper-case the first character and lower-case all others (``Kota bandung``)."""
    c = _col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))


def canonicalize(c: ColumnOrName, lookup: Mapping[str, str],
                 fallback: Callable[[Column], Column] = sentence_case) -> Column:
    """Replace a value by its canonical spelling when its upper case is a lookup key.

    Values not in the lookup go through ``fallback`` (sentence case by default, as the SQL
    rules do; pass :func:`title_case` to keep word capitals). No trimming is done, so padded
    text falls through to the fallback. Null stays null.
    """
    c = _col(c)
    pairs = []
    for key, value in lookup.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), F.upper(c)), fallback(c))


def classify_prefix(c: ColumnOrName, prefixes: Iterable[str], match: str = "COMPANY",
                    otherwise: str = "INDIVIDUAL") -> Column:
    """``match`` when the upper-cased text starts with one of ``prefixes`` plus a space.

    ``PT. Maju`` and a null name are ``otherwise``.
    """
    upper = F.upper(_col(c))
    hit = None
    for p in prefixes:
        cond = upper.startswith(p.upper() + " ")
        hit = cond if hit is None else (hit | cond)
    return F.when(hit, F.lit(match)).otherwise(F.lit(otherwise))


def join_text(cols: Iterable[ColumnOrName], sep: str = ", ", fallback: str | None = None) -> Column:
    """Join parts with ``sep``, skipping null parts but keeping empty ones.

    All-null parts give ``''``; with ``fallback`` an empty result becomes that label instead.
    """
    joined = F.concat_ws(sep, *[_col(c) for c in cols])
    if fallback is None:
        return joined
    return F.when(joined == "", F.lit(fallback)).otherwise(joined)
