"""Plan shape and invariants: no Python in the hot path, no unpartitioned windows, pruned scans."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from forecourt import jobs
from forecourt.operators import clean, marts, quality
from forecourt.plans import ingest


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def raw(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("name", ["clean_customers_python", "clean_sales_python", "clean_after_sales_python",
                                  "dob_parse_swap_year_first", "sales_summary_preview", "aftersales_activity_preview",
                                  "mart_constraint_check", "priority_distribution", "customer_multi_address",
                                  "unknown_customer_references", "services_before_sale", "model_case_variants",
                                  "flag_duplicates_collated", "clean_addresses_title_fallback"])
def test_no_python_or_cartesian(spark, sf001, name):
    text = plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_duplicate_flag_is_an_aggregate_not_a_window(spark, sf001):
    text = plan(clean.clean_sales(raw(spark, sf001, "sales_raw")))
    assert "Window" not in text and "HashAggregate" in text


def test_scans_read_only_needed_columns(spark, sf001):
    df = clean.clean_after_sales(raw(spark, sf001, "after_sales_raw"), raw(spark, sf001, "sales_raw"))
    summary = marts.visit_counts(df)
    text = plan(summary)
    assert "ReadSchema: struct<vin:string>" in text
    assert "service_type" not in text


def test_preview_windows_only_run_over_the_top_rows(spark, sf001):
    text = plan(jobs.sales_summary_preview(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    sales = raw(spark, sf001, "sales_raw")
    one = clean.clean_sales(sales.coalesce(1))
    many = clean.clean_sales(sales.repartition(7))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_row_counts_are_kept(spark, sf001):
    for name, table in [("clean_customers_python", "customers_raw"), ("clean_sales_python", "sales_raw"),
                        ("clean_after_sales_python", "after_sales_raw"),
                        ("clean_addresses_title_fallback", "customer_addresses_raw")]:
        assert getattr(jobs, name)(spark, sf001).count() == raw(spark, sf001, table).count()


def test_mart_total_equals_unflagged_prices(spark, sf001):
    sales = clean.clean_sales(raw(spark, sf001, "sales_raw"))
    expected = sales.where("is_duplicate_flag = 0").agg(F.sum("price")).first()[0]
    got = marts.sales_summary(sales).agg(F.sum("total")).first()[0]
    assert got == expected


def test_activity_counts_visits_before_joining_names_and_addresses(spark, sf001):
    after = clean.clean_after_sales(raw(spark, sf001, "after_sales_raw"), raw(spark, sf001, "sales_raw"))
    df = marts.aftersales_activity(after, clean.clean_customers(raw(spark, sf001, "customers_raw")),
                                   clean.clean_addresses(raw(spark, sf001, "customer_addresses_raw")), ordered=False)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    lines = text.splitlines()
    first_join = next(i for i, line in enumerate(lines) if "Join LeftOuter" in line)
    below = "\n".join(lines[first_join:])
    assert "Aggregate [periode" in below and "count(service_ticket" in below


def test_loads_read_only_the_history_of_their_months(spark, sf001, warehouse, monkeypatch):
    ingest.store_history(warehouse, raw(spark, sf001, "customer_addresses_raw"))
    seen = []
    read = ingest.read_history
    monkeypatch.setattr(ingest, "read_history", lambda *args: seen.append(read(*args)) or seen[-1])
    files = raw(spark, sf001, "address_files")
    today = jobs.latest_export_day(files)
    assert ingest.ingest_day(warehouse, files, now=dt.datetime.combine(today, dt.time(7))).appended.count() > 0
    (history,) = seen
    assert f"= {today:%Y%m})]" in plan(history).split("PartitionFilters: [isnotnull(export_month", 1)[1]
    assert {r[0][17:23] for r in history.select("source_file").distinct().collect()} <= {f"{today:%Y%m}"}


def test_tables_in_buckets_join_without_a_shuffle(spark, sf001, warehouse):
    visits, sales = raw(spark, sf001, "after_sales_raw"), raw(spark, sf001, "sales_raw")
    stored = [warehouse.replace_bucketed(name, df, "vin", 4) for name, df in (("visits", visits), ("sales", sales))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        flagged = quality.flag_orphans(*stored, co_located=True)
        assert "SortMergeJoin" in plan(flagged) and "Exchange" not in plan(flagged)
        expected = quality.flag_orphans(visits, sales)
        assert flagged.exceptAll(expected).count() == expected.exceptAll(flagged).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Replaced by part of itself, the table keeps its buckets.
    again = warehouse.replace_bucketed("visits", warehouse.read("visits").where("vin is not null"), "vin", 4)
    assert again.count() == visits.where("vin is not null").count()


def test_looking_up_a_vehicle_reads_one_bucket(spark, sf001):
    timeline = jobs.vehicle_timeline(spark, sf001, buckets=16)
    try:
        # Else Spark reads the one bucket without showing it in the plan.
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
        assert "SelectedBucketsCount: 1 out of 16" in plan(timeline.where(F.col("vin") == timeline.first().vin))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
