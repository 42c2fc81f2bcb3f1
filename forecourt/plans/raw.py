"""Reading the raw tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses_raw", "address_files")


def table_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``source_dir`` (one Parquet file or folder per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``source_dir``."""
    if name not in RAW_TABLES:
        raise ValueError(f"unknown raw table {name!r}")
    return spark.read.parquet(table_path(source_dir, name))
