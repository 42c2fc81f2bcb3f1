"""Database connections: import raw tables in parallel and export stored tables.

No database driver ships with this library; pass the driver class of your database and
put its jar on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.sources.landing import ADDRESS_SCHEMA
from forecourt.sources.tables import Warehouse
from forecourt.streaming.common import AFTER_SALES_SCHEMA, SALES_SCHEMA

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("dob", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
])

# Declared types of the raw tables, with the integer column each import splits its reads on.
RAW_TABLE_TYPES = {
    "customers_raw": (CUSTOMERS_SCHEMA, "id"),
    "sales_raw": (SALES_SCHEMA, "customer_id"),
    "after_sales_raw": (AFTER_SALES_SCHEMA, "customer_id"),
    "customer_addresses_raw": (ADDRESS_SCHEMA, "id"),
}


def read_jdbc(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              partition_column: str | None = None, num_partitions: int = 64, fetch_size: int = 10_000) -> DataFrame:
    """Read a table in ``num_partitions`` parallel range queries over an integer column.

    The column's bounds come from one ``min``/``max`` query; rows outside them (and nulls)
    still land in the first and last partitions, so nothing is lost.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.load()
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}"))
    for k, v in properties.items():
        bounds = bounds.option(k, v)
    lo, hi = bounds.load().first()
    if lo is None:
        return reader.load()
    return (reader.option("partitionColumn", partition_column).option("lowerBound", int(lo))
            .option("upperBound", int(hi) + 1).option("numPartitions", num_partitions).load())


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast a table's columns to their declared types (bad values become null)."""
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def import_raw_tables(spark: SparkSession, url: str, properties: Mapping[str, str], wh: Warehouse,
                      tables: Iterable[str] = tuple(RAW_TABLE_TYPES), num_partitions: int = 64) -> dict[str, DataFrame]:
    """Copy the raw tables from a database into warehouse tables with declared types."""
    out = {}
    for name in tables:
        schema, split_on = RAW_TABLE_TYPES[name]
        df = read_jdbc(spark, url, name, properties, split_on, num_partitions)
        out[name] = wh.replace(name, conform(df, schema))
    return out


def export_tables(wh: Warehouse, url: str, properties: Mapping[str, str], names: Iterable[str],
                  batch_size: int = 5_000, writers: int = 16) -> None:
    """Replace each named warehouse table in a database, writing from ``writers`` tasks in batches.

    The copy keeps the database's table definition (``truncate``), so declared keys and
    lengths there still apply.
    """
    for name in names:
        df = wh.read(name)
        writer = (df.repartition(writers).write.format("jdbc").mode("overwrite").option("url", url)
                  .option("dbtable", name).option("truncate", "true").option("batchsize", batch_size))
        for k, v in properties.items():
            writer = writer.option(k, v)
        writer.save()
