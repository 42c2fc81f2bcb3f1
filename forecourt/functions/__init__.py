"""Column -> Column cleaning functions. All are built-in Spark expressions (no UDFs)."""

from forecourt.functions.amounts import band, parse_amount, price_class, priority
from forecourt.functions.dates import (null_sentinels, parse_date, parse_date_lenient, parse_timestamp,
                                       period)
from forecourt.functions.text import (canonicalize, classify_prefix, join_text, sentence_case, strip_text,
                                      title_case)

__all__ = [
    "band", "canonicalize", "classify_prefix", "join_text", "null_sentinels", "parse_amount",
    "parse_date", "parse_date_lenient", "parse_timestamp", "period", "price_class", "priority",
    "sentence_case", "strip_text", "title_case",
]
