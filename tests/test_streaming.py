"""Streaming jobs end equal to their batch versions, also when stopped and restarted."""

import glob
import os

import pyarrow.parquet as pq

from forecourt import jobs
from forecourt.operators import clean
from forecourt.plans.ingest import read_history, store_history
from forecourt.plans.raw import read_raw
from forecourt.session import shared_scratch
from forecourt.sources.tables import Warehouse
from forecourt.streaming import jobs as streaming_jobs
from forecourt.streaming.after_sales import clean_after_sales_stream
from forecourt.streaming.ingest import ingest_new_files
from forecourt.streaming.marts import aftersales_activity_incremental, sales_summary_incremental


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def land_in_two_steps(spark, df):
    """Write half of the files now; return the folder and a function landing the rest."""
    staged = shared_scratch(spark, "staged")
    df.repartition(4).write.parquet(staged)
    folder = _local(shared_scratch(spark, "landing"))
    os.makedirs(folder)
    parts = sorted(glob.glob(os.path.join(_local(staged), "*.parquet")))

    def land(chunk):
        for p in chunk:
            pq.write_table(pq.read_table(p), os.path.join(folder, os.path.basename(p)))

    land(parts[:2])
    return folder, lambda: land(parts[2:])


def test_registered_streams_equal_batch(spark, sf001):
    assert same(streaming_jobs.clean_after_sales_stream(spark, sf001), jobs.clean_after_sales(spark, sf001))
    assert same(streaming_jobs.sales_summary_incremental(spark, sf001),
                jobs.sales_summary(spark, sf001).drop("updated_at"))
    assert same(streaming_jobs.ingest_new_address_files(spark, sf001), jobs.ingest_address_backfill(spark, sf001))


def test_orphan_stream_restarts_exactly(spark, sf001):
    folder, land_rest = land_in_two_steps(spark, read_raw(spark, sf001, "after_sales_raw"))
    sink, progress = shared_scratch(spark, "after_sales_clean"), shared_scratch(spark, "progress")
    sales = read_raw(spark, sf001, "sales_raw")
    clean_after_sales_stream(spark, folder, sales, sink, progress, max_files_per_trigger=1)
    land_rest()
    out = clean_after_sales_stream(spark, folder, sales, sink, progress, max_files_per_trigger=1)
    assert same(out, jobs.clean_after_sales(spark, sf001))
    again = clean_after_sales_stream(spark, folder, sales, sink, progress)
    assert again.count() == out.count()


def test_summary_restarts_exactly(spark, sf001):
    folder, land_rest = land_in_two_steps(spark, read_raw(spark, sf001, "sales_raw"))
    wh, progress = Warehouse.scratch(spark), shared_scratch(spark, "progress")
    sales_summary_incremental(wh, folder, progress, max_files_per_trigger=1)
    land_rest()
    out = sales_summary_incremental(wh, folder, progress, max_files_per_trigger=1)
    assert same(out, jobs.sales_summary(spark, sf001).drop("updated_at"))


def test_activity_restarts_exactly(spark, sf001):
    folder, land_rest = land_in_two_steps(spark, read_raw(spark, sf001, "after_sales_raw"))
    wh, progress = Warehouse.scratch(spark), shared_scratch(spark, "progress")
    args = (read_raw(spark, sf001, "sales_raw"), clean.clean_customers(read_raw(spark, sf001, "customers_raw")),
            clean.clean_addresses(read_raw(spark, sf001, "customer_addresses_raw")))
    aftersales_activity_incremental(wh, folder, *args, progress, max_files_per_trigger=1)
    land_rest()
    out = aftersales_activity_incremental(wh, folder, *args, progress, max_files_per_trigger=1)
    assert same(out, jobs.aftersales_activity(spark, sf001).drop("updated_at"))


def test_file_watcher_restarts_exactly(spark, sf001):
    folder, land_rest = land_in_two_steps(spark, read_raw(spark, sf001, "address_files"))
    wh = Warehouse.scratch(spark)
    store_history(wh, read_raw(spark, sf001, "customer_addresses_raw"))
    progress = shared_scratch(spark, "progress")
    ingest_new_files(wh, folder, progress, clock=jobs.RUN_CLOCK, max_files_per_trigger=1)
    land_rest()
    ingest_new_files(wh, folder, progress, clock=jobs.RUN_CLOCK, max_files_per_trigger=1)
    before = read_history(wh).count()
    ingest_new_files(wh, folder, progress, clock=jobs.RUN_CLOCK)
    assert read_history(wh).count() == before
    expected = jobs.ingest_address_backfill(spark, sf001).count()
    assert before == read_raw(spark, sf001, "customer_addresses_raw").count() + expected
