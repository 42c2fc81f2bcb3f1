"""What is stored stays as it was when a write fails, and broken input is reported rather than ending a load."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt.plans import load, refresh
from forecourt.plans.ingest import ingest_addresses

from seed import EXPORT, customers, export_files, landed, sales, services


def failing(df):
    """``df`` with a column whose computation fails on the last row that is written."""
    return df.withColumn(df.columns[-1], F.when(F.rand() >= 0, F.raise_error(F.lit("made to fail"))).cast(df.dtypes[-1][1]))


def test_each_kind_of_write(spark, warehouse):
    warehouse.replace("t", spark.range(100))
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(PySparkException):
            write("t", failing(spark.range(50)))
        assert warehouse.read("t").count() == 100
    warehouse.append("t", spark.range(5))
    warehouse.replace("t", warehouse.read("t").where("id < 5"))
    assert warehouse.read("t").count() == warehouse.rows["t"] == 10


def test_partitions_change_alone(spark, warehouse):
    rows = spark.range(9).select("id", F.when(F.col("id") < 6, F.concat(F.lit("it's "), F.col("id") % 3)).alias("part"))
    warehouse.create_partitioned("t", rows.schema, ["part"])
    warehouse.append("t", rows)
    with pytest.raises(PySparkException):
        warehouse.replace_partitions("t", failing(rows.select("part", "id")))
    warehouse.replace_partitions("t", warehouse.read("t").where("id = 0 or id = 8"))
    assert sorted(r.id for r in warehouse.read("t").collect()) == [0, 1, 2, 4, 5, 8]
    warehouse.drop_partitions("t", "part", [None, "it's 1", "none such"])
    assert sorted(r.id for r in warehouse.read("t").collect()) == [0, 2, 5]


@pytest.mark.parametrize("step", ["sales_summary", "aftersales_activity"])
def test_refresh_that_fails_in_a_mart_changes_no_table(spark, warehouse, monkeypatch, step):
    args = (export_files(spark), customers(spark), sales(spark), services(spark))
    now = dt.datetime(2024, 7, 1)
    before = refresh.refresh_warehouse(warehouse, *args, now=now).collect()
    build = getattr(refresh.marts, step)
    monkeypatch.setattr(refresh.marts, step, lambda *a, **k: failing(build(*a, **k)))
    with pytest.raises(PySparkException):
        refresh.refresh_warehouse(warehouse, args[0], customers(spark).limit(1), *args[2:], now=now)
    assert [(r.table_name, warehouse.read(r.table_name).count()) for r in before] == [tuple(r) for r in before]


def test_a_broken_export_is_named_and_the_others_load(spark, warehouse):
    # Made-up file whose last quote is never closed, longer than common limits for a field.
    broken = EXPORT + '4,13,"' + "never closed\n" * 20_000
    files = landed(spark, [("a/customer_address_20240601.csv", broken), ("b/customer_address_20240602.csv", EXPORT)])
    result = ingest_addresses(warehouse, files, now=dt.datetime(2024, 7, 1))
    assert result.appended.count() == 3
    assert [(r.file_path, r.open_quote) for r in result.rejected.collect()] == [("a/customer_address_20240601.csv", True)]


def test_strict_cleaning_lists_every_rejected_value(spark, warehouse):
    many = spark.range(1500).select(F.col("id"), F.lit("n").alias("name"), F.lit("soon").alias("dob"), F.lit(None).cast("timestamp_ntz").alias("created_at"))
    assert load.clean_strictly(warehouse, many, sales(spark).limit(0)).count() == 1500
    assert not warehouse.exists("customers_clean") and not warehouse.exists("sales_clean")


def test_checked_load_that_fails_changes_no_table(spark, warehouse):
    tables = {"customers_raw": customers(spark), "sales_raw": sales(spark)}
    load.load_raw_tables(warehouse, tables)
    with pytest.raises(PySparkException):
        load.load_raw_tables(warehouse, {"customers_raw": customers(spark).limit(1), "sales_raw": failing(sales(spark))})
    assert [warehouse.read(name).count() for name in tables] == [6, 9]
