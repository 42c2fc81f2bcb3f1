"""Customer records entered several times, brought together as accounts."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions import parse_date_lenient


def _accented() -> tuple[str, str]:
    """Every accented letter of Unicode's basic plane, and the letters without their accents."""
    split = ((chr(c), unicodedata.normalize("NFD", chr(c))) for c in range(0xC0, 0xD800))
    pairs = [(letter, parts[0]) for letter, parts in split if len(parts) > 1 and all(unicodedata.category(p) == "Mn" for p in parts[1:])]
    return "".join(p[0] for p in pairs), "".join(p[1] for p in pairs)


def name_key(name: Column | str) -> Column:
    """A name in upper case without accents, its letters and digits in words one space apart; null for a null name, perhaps empty."""
    plain = F.regexp_replace(F.translate(F.upper(name), *_accented()), r"\p{Mn}+", "")
    return F.trim(F.regexp_replace(plain, r"[^\p{L}\p{Nd}]+", " "))


def customer_accounts(customers_raw: DataFrame) -> DataFrame:
    """The account of each customer record: ``id, account_id, records``.

    Companies with one :func:`name_key` share an account; other records do if their known dates of birth are equal too. An account has the smallest id of its records.
    Records without a name, and persons without a date of birth, stand alone. However many records share a name, they are counted before they meet in one
    place, and the join back to the records can be split.
    """
    company = F.col("name_key").rlike("^(" + "|".join(rules.COMPANY_PREFIXES_PYTHON) + ") ")
    known = F.col("born").isNotNull() & ~F.col("born").cast("string").isin(*rules.DOB_SENTINELS)
    records = (customers_raw.select("id", "dob", name_key("name").alias("name_key"))
               .select("id", "name_key", F.when(~company, parse_date_lenient("dob", rules.DOB_SENTINELS)).alias("born")))
    alike = records.groupBy("name_key", "born").agg(F.min("id").alias("first_id"), F.count("*").alias("size"))
    shared = (F.col("name_key") != "") & (company | known)
    accounts = alike.select(F.col("name_key").alias("account_key"), F.col("born").alias("account_born"),
                            F.when(shared, F.col("first_id")).alias("account_id"), F.when(shared, F.col("size")).alias("records"))
    found = records.join(accounts, F.col("name_key").eqNullSafe(F.col("account_key")) & F.col("born").eqNullSafe(F.col("account_born")), "left")
    return found.select("id", F.coalesce("account_id", "id").alias("account_id"), F.coalesce("records", F.lit(1)).alias("records"))
