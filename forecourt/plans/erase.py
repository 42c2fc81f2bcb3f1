"""Erasing customers from all tables of the warehouse, at their request."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections.abc import Collection

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.plans.ingest import MONTH, TARGET, export_month, read_history, replace_months
from forecourt.plans.refresh import CLEAN_TABLES, MART_TABLES, stage_clean_tables, stage_marts
from forecourt.sources.tables import Warehouse

_BIGINT = 2**63


def _without_customers(ids: Collection[int]):
    """A function of a file's text that gives the text without the CSV records of customers ``ids``, and the greatest customer id in it."""
    ids, no_value = frozenset(ids), rules.ADDRESS_NULL_TOKENS

    def erase(body: str) -> tuple[str, int | None]:
        csv.field_size_limit(2**31 - 1)
        lines, kept, column, greatest = [], [], None, None

        def read():
            for line in io.StringIO(body, newline=""):
                lines.append(line)
                yield line

        for record in csv.reader(read()):
            # The lines read since the last record are this one's text as it stands in the file.
            text = "".join(lines)
            lines.clear()
            if column is None and record:
                if "customer_id" not in record:
                    return body, None
                column = record.index("customer_id")
            elif record and len(record) > column and record[column] not in no_value and re.fullmatch("[+-]?[0-9]+", record[column]):
                customer = int(record[column])
                if customer in ids:
                    continue
                if customer < _BIGINT:
                    greatest = customer if greatest is None else max(greatest, customer)
            kept.append(text)
        return "".join(kept), greatest

    def erase_all(bodies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, None) if body is None else erase(body) for body in bodies], columns=["body", "greatest"]).astype({"greatest": "Int64"})

    return F.pandas_udf(erase_all, "body string, greatest bigint")


def _stage_counting(wh: Warehouse, name: str, rows: DataFrame, hit: Column, result) -> tuple[DataFrame, int]:
    """Stage ``result(rows)`` as ``name`` and count on the way for how many of ``rows`` ``hit`` holds."""
    seen = Observation()
    staged = wh.stage(name, result(rows.observe(seen, F.count_if(hit).alias("hits"))))
    return staged, seen.get["hits"]


def erase_customers(wh: Warehouse, customer_ids: Collection[int], customers_raw: DataFrame, sales_raw: DataFrame, after_sales_raw: DataFrame,
                    address_files: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """Erase the customers ``customer_ids`` from the raw tables, the clean tables and the marts of ``wh``.

    Their records and addresses go, in landed files too, whatever the file's name; the rest of a file's text stays as it is. Their sales and visits stay under new ids that
    no table has held, one per customer, so all totals stay too. The landed addresses are those that ``wh`` holds. Returns ``table_name, removed, changed`` for the five raw tables.

    Everything is computed and written before the first stored table changes, and each table changes as a whole. Earlier versions of the tables stay in the warehouse's folder, see
    :class:`Warehouse`: remove them to complete the erasure.
    """
    ids = sorted(set(customer_ids))
    theirs = F.coalesce(F.col("customer_id").isin(ids), F.lit(False))
    addresses = read_history(wh)

    erased = address_files.withColumn("left", _without_customers(ids)(F.col("body")))
    texts = wh.stage("files_without_customers", erased)
    altered = ~F.col("body").eqNullSafe(F.col("left.body"))
    _, files_changed = _stage_counting(wh, "address_files", texts, altered, lambda rows: rows.withColumn("body", F.col("left.body")).select(*address_files.columns))

    held = [customers_raw.agg(F.max("id")), texts.agg(F.max("left.greatest"))] + [t.agg(F.max("customer_id")) for t in (sales_raw, after_sales_raw, addresses)]
    greatest = max([0, *ids, *(top for table in held for top in table.first() if top is not None)])
    new_id = F.col("customer_id")
    for place, old in enumerate(ids, 1):
        new_id = F.when(F.col("customer_id") == old, F.lit(greatest + place).cast("bigint")).otherwise(new_id)

    def renumber(rows: DataFrame) -> DataFrame:
        return rows.withColumn("customer_id", new_id)

    customers, people_removed = _stage_counting(wh, "customers_raw", customers_raw, F.col("id").isin(ids), lambda rows: rows.where(F.col("id").isNull() | ~F.col("id").isin(ids)))
    sales, sales_changed = _stage_counting(wh, "sales_raw", sales_raw, theirs, renumber)
    visits, visits_changed = _stage_counting(wh, "after_sales_raw", after_sales_raw, theirs, renumber)
    touched = {r[MONTH]: r["rows"] for r in addresses.where(theirs).groupBy(export_month(F.col("source_file")).alias(MONTH)).agg(F.count("*").alias("rows")).collect()}
    stage_marts(wh, stage_clean_tables(wh, customers, sales, visits, addresses.where(~theirs)), now)

    if touched:
        replace_months(wh, list(touched), read_history(wh, months=list(touched)).where(~theirs))
    wh.publish("customers_raw", "sales_raw", "after_sales_raw", "address_files", *CLEAN_TABLES, *MART_TABLES, *(f"{name}_rejects" for name in MART_TABLES))
    counts = [("customers_raw", people_removed, 0), ("sales_raw", 0, sales_changed), ("after_sales_raw", 0, visits_changed), (TARGET, sum(touched.values()), 0),
              ("address_files", 0, files_changed)]
    return wh.spark.createDataFrame(counts, "table_name string, removed bigint, changed bigint")
