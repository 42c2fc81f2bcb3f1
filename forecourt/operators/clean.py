"""The four cleaning jobs: raw table in, clean table out. None of them drops a row.

Each takes a ``profile``: ``"sql"`` (the rules whose tables feed the marts) or
``"python"`` (the alternative script's rules).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions import (canonicalize, classify_prefix, null_sentinels, parse_amount, parse_date,
                                 parse_date_lenient, sentence_case)
from forecourt.operators.quality import flag_duplicates, flag_orphans


def date_of_birth(text: Column | str, p: rules.Profile, swap_year_first: bool = False) -> Column:
    """A date of birth as typed, read under the rules of ``p``."""
    if p.lenient_dates:
        return parse_date_lenient(text, rules.DOB_SENTINELS, swap_year_first=swap_year_first)
    return parse_date(null_sentinels(text, rules.DOB_SENTINELS))


def sale_price(text: Column | str, p: rules.Profile) -> Column:
    """A price as typed, read under the rules of ``p``."""
    return parse_amount(text, p.group_chars, strip="whitespace" if p.lenient_dates else "spaces")


def clean_customers(raw: DataFrame, profile: str | rules.Profile = "sql", swap_year_first: bool = False) -> DataFrame:
    """customers_clean: ``id, name, dob date, customer_type, created_at``.

    SQL rules: the sentinel ``1900-01-01`` is null, then only ``yyyy-MM-dd``, ``yyyy/MM/dd``
    and ``dd/MM/yyyy`` are read, without trimming. Python rules: lenient day-first parsing
    (see :func:`parse_date_lenient`). ``customer_type`` is COMPANY for a legal-form prefix.
    """
    p = rules.profile(profile)
    return raw.select(
        "id", "name", date_of_birth("dob", p, swap_year_first).alias("dob"),
        classify_prefix("name", p.company_prefixes).alias("customer_type"),
        "created_at",
    )


def clean_sales(raw: DataFrame, profile: str | rules.Profile = "sql", collation: str | None = None) -> DataFrame:
    """sales_clean: parsed ``price bigint`` and ``is_duplicate_flag``.

    Every row of a (customer_id, model, invoice_date) group of two or more rows is flagged,
    exact repeats included and whatever the vin or price. SQL rules remove dots from the
    price, Python rules dots and commas.
    """
    p = rules.profile(profile)
    parsed = raw.select("vin", "customer_id", "model", "invoice_date",
                        sale_price("price", p).alias("price"), "created_at")
    flagged = flag_duplicates(parsed, rules.DUPLICATE_KEYS, collation=collation)
    return flagged.select("vin", "customer_id", "model", "invoice_date", "price", "is_duplicate_flag",
                          "created_at")


def clean_after_sales(raw: DataFrame, sales_raw: DataFrame, profile: str | rules.Profile = "sql") -> DataFrame:
    """after_sales_clean: visits flagged ``is_orphan_vin`` against the **raw** sales vins.

    SQL rules repeat a visit once per matching sale row (a resold vehicle doubles its
    visits) and put the flag before ``created_at``; Python rules keep one row per visit,
    match null to null and put the flag last.
    """
    p = rules.profile(profile)
    if p.orphan_fan_out:
        return flag_orphans(raw, sales_raw, fan_out=True, before="created_at")
    return flag_orphans(raw, sales_raw, fan_out=False)


def clean_addresses(raw: DataFrame, profile: str | rules.Profile = "sql", fallback=sentence_case) -> DataFrame:
    """customer_addresses_clean.

    SQL rules canonicalise listed city and province names and sentence-case the rest
    (``fallback`` may be :func:`title_case` instead), dropping the lineage columns. Python
    rules copy all eight columns unchanged.
    """
    p = rules.profile(profile)
    if p.name == "python":
        return raw.select("id", "customer_id", "address", "city", "province", "created_at", "ingested_at",
                          "source_file")
    return raw.select(
        "id", "customer_id", "address",
        canonicalize("city", rules.CITY_CANON, fallback).alias("city"),
        canonicalize("province", rules.PROVINCE_CANON, fallback).alias("province"),
        "created_at",
    )


def rejected_values(customers_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Each raw value the SQL rules turn into null, with its reason.

    ``table_name, record_id, column_name, raw_value, reason``: dates of birth that are the
    sentinel (``sentinel``) or unreadable (``bad_date``), prices that are unreadable
    (``bad_price``). Blank values are not reported.
    """
    dob = customers_raw.where(
        F.col("dob").isNotNull() & (F.regexp_replace("dob", r"(?U)\s", "") != "")
        & parse_date(null_sentinels("dob", rules.DOB_SENTINELS)).isNull()
    ).select(
        F.lit("customers_raw").alias("table_name"), F.col("id").cast("string").alias("record_id"),
        F.lit("dob").alias("column_name"), F.col("dob").alias("raw_value"),
        F.when(F.col("dob").isin(list(rules.DOB_SENTINELS)), F.lit("sentinel")).otherwise(F.lit("bad_date"))
        .alias("reason"),
    )
    price = sales_raw.where(
        F.col("price").isNotNull() & (F.regexp_replace("price", r"(?U)\s", "") != "")
        & parse_amount("price", rules.GROUP_CHARS_SQL).isNull()
    ).select(
        F.lit("sales_raw").alias("table_name"), F.col("vin").alias("record_id"),
        F.lit("price").alias("column_name"), F.col("price").alias("raw_value"), F.lit("bad_price").alias("reason"),
    )
    return dob.unionByName(price)
