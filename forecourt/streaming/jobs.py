"""Streaming jobs over a folder of raw tables, run until they have caught up.

Each job takes ``(spark, source_dir)`` like those of :mod:`forecourt.jobs`. It streams the files that make up a raw table and
returns what it has stored after the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs import RUN_CLOCK
from forecourt.operators import clean
from forecourt.operators.history import record_key
from forecourt.operators.quality import null_safe_on
from forecourt.plans.ingest import read_history, store_history
from forecourt.plans.raw import read_raw
from forecourt.session import shared_scratch
from forecourt.sources.tables import Warehouse
from forecourt.streaming import after_sales, ingest, marts


def _files(source_dir: str, table: str) -> str:
    # A pattern, since a file stream takes a single file only by pattern.
    return f"{source_dir}/{table}.parque[t]"


def clean_after_sales_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service visits, flagged as they arrive if their vehicle was never sold."""
    return after_sales.clean_after_sales_stream(spark, _files(source_dir, "after_sales_raw"), read_raw(spark, source_dir, "sales_raw"),
                                                shared_scratch(spark, "after_sales_clean"), shared_scratch(spark, "progress"))


def sales_summary_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly sales summary, revised as sales arrive."""
    return marts.sales_summary_incremental(Warehouse.scratch(spark), _files(source_dir, "sales_raw"), shared_scratch(spark, "progress"))


def aftersales_activity_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The after-sales activity mart, kept current as visits arrive."""
    return marts.aftersales_activity_incremental(
        Warehouse.scratch(spark), _files(source_dir, "after_sales_raw"), read_raw(spark, source_dir, "sales_raw"),
        clean.clean_customers(read_raw(spark, source_dir, "customers_raw")),
        clean.clean_addresses(read_raw(spark, source_dir, "customer_addresses_raw")), shared_scratch(spark, "progress"))


def ingest_new_address_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Address rows that loading each newly landed export once adds to the history."""
    wh = Warehouse.scratch(spark)
    before = read_raw(spark, source_dir, "customer_addresses_raw")
    store_history(wh, before)
    ingest.ingest_new_files(wh, _files(source_dir, "address_files"), shared_scratch(spark, "progress"), clock=RUN_CLOCK)
    rows = read_history(wh)
    keyed, known = rows.select("*", *record_key()), before.select(*record_key()).distinct()
    return keyed.join(known, null_safe_on(keyed, known, known.columns), "left_anti").select(*rows.columns)
