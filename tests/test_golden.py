"""The small dealer scenario end to end, against rows worked out by hand."""

import datetime as dt
from collections import Counter

import pytest

from forecourt import jobs
from forecourt.plans.ingest import ingest_addresses, read_history
from forecourt.plans.refresh import refresh_warehouse

from seed import customers, export_files, sales, services

NOW = dt.datetime(2024, 7, 1, 1, 0, 0)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """The scenario as a source folder, its export already landed."""
    from forecourt.sources.tables import Warehouse
    folder = str(tmp_path_factory.mktemp("dealer"))
    wh = Warehouse.scratch(spark)
    ingest_addresses(wh, export_files(spark), now=NOW)
    for name, rows in (("customers_raw", customers(spark)), ("sales_raw", sales(spark)), ("after_sales_raw", services(spark)),
                       ("customer_addresses_raw", read_history(wh)), ("address_files", export_files(spark))):
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


#: Two of seven summary rows lack a total, and one of six activity rows lacks a vehicle.
COUNTS = [("customers_clean", 6), ("sales_clean", 9), ("after_sales_clean", 20), ("customer_addresses_clean", 3),
          ("dm_sales_summary", 5), ("dm_aftersales_activity", 5)]

EXPECTED = {
    "customer_type_breakdown": [("INDIVIDUAL", 4), ("COMPANY", 2)],
    "sold_vin_set": [("A1",), ("A2",), ("A3",), ("A4",), ("A5",), ("A6",)],
    "duplicate_sales_report": [("A6", 14, "SEDAN", dt.date(2024, 3, 3), 300_000_000)] * 2,
    "orphan_service_report": [("T9", "Z9", 99, "SEDAN"), ("T0", None, None, None)],
    "city_value_counts": [("Jakarta Timur", 1), ("Denpasar selatan", 1), (None, 1)],
    "rejected_values": [("customers_raw", "13", "dob", "7/8/1985", "bad_date"), ("customers_raw", "14", "dob", "1900-01-01", "sentinel"),
                        ("customers_raw", "15", "dob", "unknown", "bad_date"), ("sales_raw", "A4", "price", "TBD", "bad_price")],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_reports(spark, source, name):
    assert Counter(map(tuple, getattr(jobs, name)(spark, source).collect())) == Counter(EXPECTED[name])


def test_sales_summary(spark, source):
    rows = [tuple(r)[:4] for r in jobs.sales_summary(spark, source).collect()]
    # A sale without a price still makes a row; the pair entered twice is left out.
    assert sorted(rows, key=str) == sorted([
        ("2024-01", "LOW", "KIJANG", 120_000_000), ("2024-01", "MEDIUM", "KIJANG", 250_000_000), ("2024-01", "UNKNOWN", "PICKUP", 99_000_000),
        ("2024-02", "HIGH", "SEDAN", 700_000_000), ("2024-02", "UNKNOWN", "SEDAN", None), ("2024-03", "UNKNOWN", "SEDAN", None),
        ("2026-02", "MEDIUM", "SEDAN", 300_000_000)], key=str)


def test_activity(spark, source):
    rows = [tuple(r)[:6] for r in jobs.aftersales_activity(spark, source).collect()]
    # Both addresses of customer 12 show all its visits; the vehicle sold twice counts its visit twice.
    assert sorted(rows, key=str) == sorted([
        ("2025", "A1", "Wayan", "Gang Melati 4, Blok B, Jakarta Timur, DKI Jakarta", 11, "HIGH"),
        ("2025", "A2", "CV Roda Tiga", "Pasar Lama 8, Denpasar selatan, Bali", 5, "MED"),
        ("2025", "A2", "CV Roda Tiga", "Pasar Baru 9, Bali", 5, "MED"),
        ("2025", "A5", "Sri", "", 2, "LOW"), ("2025", "Z9", None, "", 1, "LOW"), ("2024", None, None, "", 1, "LOW")], key=str)
    shown = {r.vin: r.address for r in jobs.aftersales_activity_fallback_label(spark, source).collect()}
    assert shown["Z9"] == "No address on file" and shown["A1"].startswith("Gang")


def test_refresh_counts_and_rerun(spark, warehouse):
    args = (export_files(spark), customers(spark), sales(spark), services(spark))
    for _ in range(2):
        assert [tuple(r) for r in refresh_warehouse(warehouse, *args, now=NOW).collect()] == COUNTS
    rejects = warehouse.read("dm_sales_summary_rejects").select("periode", "model", "total").collect()
    assert sorted(map(tuple, rejects)) == [("2024-02", "SEDAN", None), ("2024-03", "SEDAN", None)]
    assert [(r.periode, r.vin) for r in warehouse.read("dm_aftersales_activity_rejects").collect()] == [("2024", None)]
    again = ingest_addresses(warehouse, export_files(spark), now=NOW)
    assert again.appended.count() == 0
    assert [tuple(r) for r in again.report.collect()] == [("east/customer_address_20240601.csv", 3, 0, 3)]
