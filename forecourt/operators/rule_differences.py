"""Raw values that the two profiles of cleaning rules clean differently."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions import canonicalize, classify_prefix
from forecourt.operators.clean import date_of_birth, sale_price
from forecourt.operators.quality import flag_orphans


def _differing(table: str, column: str, values: DataFrame) -> DataFrame:
    """The rows of ``values`` (``raw_value, rows, sql_value, script_value``) with two results."""
    text = [F.col(c).cast("string").alias(c) for c in ("sql_value", "script_value")]
    return (values.where(~F.col("sql_value").eqNullSafe(F.col("script_value")))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "raw_value", *text, "rows"))


def cleaning_rule_differences(customers_raw: DataFrame, sales_raw: DataFrame, after_sales_raw: DataFrame, addresses_raw: DataFrame) -> DataFrame:
    """Each raw value that the SQL rules and the script rules clean differently, with both results and the number of rows that hold it.

    ``table_name, column_name, raw_value, sql_value, script_value, rows``; ``column_name`` is the cleaned column. Null is one value. Every different value is cleaned
    once, after its rows were counted.
    """
    def counted(table: DataFrame, column: str) -> DataFrame:
        return table.groupBy(F.col(column).alias("raw_value")).agg(F.count("*").alias("rows"))

    def both(table: DataFrame, column: str, sql: Column, script: Column) -> DataFrame:
        return counted(table, column).withColumns({"sql_value": sql, "script_value": script})

    raw = F.col("raw_value")
    sold = sales_raw.select(F.col("vin").alias("raw_value")).distinct()
    vins = flag_orphans(counted(after_sales_raw, "vin"), sold, "raw_value", "sql_value")
    return reduce(DataFrame.union, [
        _differing("customers_raw", "dob", both(customers_raw, "dob", date_of_birth(raw, rules.SQL), date_of_birth(raw, rules.PYTHON))),
        _differing("customers_raw", "customer_type", both(customers_raw, "name", *(classify_prefix(raw, p.company_prefixes) for p in (rules.SQL, rules.PYTHON)))),
        _differing("sales_raw", "price", both(sales_raw, "price", sale_price(raw, rules.SQL), sale_price(raw, rules.PYTHON))),
        _differing("after_sales_raw", "is_orphan_vin", flag_orphans(vins, sold, "raw_value", "script_value", fan_out=False)),
        _differing("customer_addresses_raw", "city", both(addresses_raw, "city", canonicalize(raw, rules.CITY_CANON), raw)),
        _differing("customer_addresses_raw", "province", both(addresses_raw, "province", canonicalize(raw, rules.PROVINCE_CANON), raw)),
    ])
