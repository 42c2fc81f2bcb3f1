"""The warehouse refresh: land new address files, rebuild the clean tables, then the marts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import clean, constraints, marts
from forecourt.operators.constraints import Rule
from forecourt.plans.ingest import ingest_addresses, read_history
from forecourt.sources.tables import Warehouse

CLEAN_TABLES = ("customers_clean", "sales_clean", "after_sales_clean", "customer_addresses_clean")
MART_TABLES = ("dm_sales_summary", "dm_aftersales_activity")


def count_tables(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """``table_name, rows`` for each named DataFrame, in the given order."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(i).alias("__o"), F.lit(name).alias("table_name"),
                                                           "rows")
             for i, (name, df) in enumerate(tables)]
    return reduce(DataFrame.unionByName, parts).orderBy("__o").drop("__o")


def stored_rows(wh: Warehouse, names: Sequence[str]) -> DataFrame:
    """``table_name, rows`` of tables just stored, as counted while they were written."""
    return wh.spark.createDataFrame([(name, wh.rows[name]) for name in names], "table_name string, rows bigint")


def stage_mart(wh: Warehouse, name: str, mart: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute a mart and check it against its declared rules, without touching the stored one.

    Rows breaking a rule go, with their rule, to ``<name>_rejects``; the others are to replace ``<name>``. Returns the
    complete mart, rejected rows included.
    """
    staged = wh.stage(name, mart)
    accepted, rejected = constraints.split_violations(staged, rules)
    if wh.stage(f"{name}_rejects", rejected).take(1):
        wh.stage(name, accepted)
    return staged


def store_mart(wh: Warehouse, name: str, mart: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Compute and check a mart (see :func:`stage_mart`), then replace the stored mart and its rejects together."""
    staged = stage_mart(wh, name, mart, rules)
    wh.publish(name, f"{name}_rejects")
    return staged


def stage_clean_tables(wh: Warehouse, customers_raw: DataFrame, sales_raw: DataFrame, after_sales_raw: DataFrame,
                       addresses_raw: DataFrame, profile: str = "sql") -> dict[str, DataFrame]:
    """Rebuild the four clean tables without touching the stored ones; returns them by name."""
    built = {
        "customers_clean": clean.clean_customers(customers_raw, profile),
        "sales_clean": clean.clean_sales(sales_raw, profile),
        "after_sales_clean": clean.clean_after_sales(after_sales_raw, sales_raw, profile),
        "customer_addresses_clean": clean.clean_addresses(addresses_raw, profile),
    }
    return {name: wh.stage(name, df) for name, df in built.items()}


def stage_marts(wh: Warehouse, tables: dict[str, DataFrame], now: dt.datetime | None = None) -> None:
    """Build and check both marts from clean tables, without touching the stored ones."""
    summary = marts.sales_summary(tables["sales_clean"], now, ordered=False)
    activity = marts.aftersales_activity(tables["after_sales_clean"], tables["customers_clean"],
                                         tables["customer_addresses_clean"], now, ordered=False)
    stage_mart(wh, "dm_sales_summary", summary, constraints.sales_summary_rules())
    stage_mart(wh, "dm_aftersales_activity", activity, constraints.aftersales_activity_rules())


def refresh_warehouse(wh: Warehouse, address_files: DataFrame, customers_raw: DataFrame, sales_raw: DataFrame,
                      after_sales_raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Run the whole refresh against warehouse ``wh`` and report stored row counts.

    ``customer_addresses_raw`` lives in the warehouse: new landed rows are appended to it
    first (see :func:`forecourt.plans.ingest.ingest_addresses`). Then the four clean tables and both
    marts are built, and only when all six are complete do they replace the stored ones, together. Rerunning with the same input appends nothing and
    stores the same rows.
    """
    ingest_addresses(wh, address_files, now=now)
    tables = stage_clean_tables(wh, customers_raw, sales_raw, after_sales_raw, read_history(wh))
    stage_marts(wh, tables, now)
    wh.publish(*CLEAN_TABLES, *MART_TABLES, *(f"{name}_rejects" for name in MART_TABLES))
    return stored_rows(wh, CLEAN_TABLES + MART_TABLES)


def refresh_python_clean(wh: Warehouse, customers_raw: DataFrame, sales_raw: DataFrame, after_sales_raw: DataFrame,
                         addresses_raw: DataFrame) -> DataFrame:
    """Rebuild and store the four clean tables with the alternative script rules."""
    stage_clean_tables(wh, customers_raw, sales_raw, after_sales_raw, addresses_raw, profile="python")
    wh.publish(*CLEAN_TABLES)
    return stored_rows(wh, CLEAN_TABLES)
