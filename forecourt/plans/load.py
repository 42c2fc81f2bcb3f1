"""Loads that check what they store: the raw tables row by row, customers and sales all or nothing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators import clean
from forecourt.operators.constraints import Rule, broken_rules, raw_rules, with_key_counts
from forecourt.sources.jdbc import RAW_TABLE_TYPES
from forecourt.sources.tables import Warehouse


def check_rows(name: str, raw: DataFrame) -> DataFrame:
    """Each row of raw table ``name`` as it came (``raw``), with its declared types (``typed``), and the names of all rules it ``breaks``.

    Besides the declared keys and lengths, a value that can't be read as its column's type breaks a rule, ``<column>_unreadable``.
    """
    schema, _ = RAW_TABLE_TYPES[name]
    typed = {f.name: F.col(f"raw.{f.name}").try_cast(f.dataType) for f in schema}
    rows = raw.select(F.struct(*(F.col(c) for c in raw.columns)).alias("raw")).withColumns(typed)
    if name == "customers_raw":
        rows = with_key_counts(rows, "id").withColumn("__id_rows", F.when(F.col("id").isNotNull(), F.col("__id_rows")))
    unreadable = [Rule(f"{f.name}_unreadable", F.col(f"raw.{f.name}").isNotNull() & F.col(f.name).isNull()) for f in schema]
    # A value that can't be read is not missing.
    declared = [Rule(r.name, r.broken & F.col("raw." + r.name.removesuffix("_null")).isNull()) if r.name.endswith("_null") else r for r in raw_rules()[name]]
    return rows.select("raw", F.struct(*schema.names).alias("typed"), broken_rules(declared + unreadable).alias("breaks"))


def load_raw_tables(wh: Warehouse, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Store the raw tables under their declared keys, types and lengths.

    Rows that break no rule replace the stored table ``<name>``. The others go unchanged to ``<name>_rejects``, each with every rule it
    breaks in the column ``breaks``. All tables change only when all are written. Returns
    ``table_name, rows_read, rows_stored, rows_rejected``.
    """
    for name, raw in tables.items():
        rows = check_rows(name, raw)
        wh.stage(name, rows.where(F.size("breaks") == 0).select("typed.*"))
        wh.stage(f"{name}_rejects", rows.where(F.size("breaks") > 0).select("raw.*", "breaks"))
    wh.publish(*tables, *(f"{name}_rejects" for name in tables))
    counts = [(name, wh.rows[name] + wh.rows[f"{name}_rejects"], wh.rows[name], wh.rows[f"{name}_rejects"]) for name in tables]
    return wh.spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_stored bigint, rows_rejected bigint")


def clean_strictly(wh: Warehouse, customers_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Replace customers_clean and sales_clean, but only if cleaning turns no date or price into null.

    Returns every value that stops it as ``table_name, record_id, column_name, raw_value``. If there is one, both tables stay as they were.
    """
    stopping = wh.stage("rejected_values", clean.rejected_values(customers_raw, sales_raw).drop("reason"))
    if not wh.rows["rejected_values"]:
        wh.stage("customers_clean", clean.clean_customers(customers_raw))
        wh.stage("sales_clean", clean.clean_sales(sales_raw))
        wh.publish("customers_clean", "sales_clean")
    return stopping
