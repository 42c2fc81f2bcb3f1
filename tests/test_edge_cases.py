"""Row-level rules the sample data rarely reaches, on small rows built here."""

import datetime as dt

from forecourt.operators import clean, marts, reports
from forecourt.operators.history import latest_address_per_record, repair_address_history
from forecourt.plans.load import clean_strictly
from forecourt.sources import landing
from forecourt.sources.landing import ADDRESS_SCHEMA
from forecourt.sources.tables import Warehouse
from forecourt.streaming.common import AFTER_SALES_SCHEMA, SALES_SCHEMA

D = dt.date(2025, 8, 2)
T0 = dt.datetime(2025, 8, 2, 10, 0, 0)


def sales_rows(spark, rows):
    return spark.createDataFrame([(v, c, m, d, p, T0) for v, c, m, d, p in rows], SALES_SCHEMA)


def visit_rows(spark, rows):
    return spark.createDataFrame([(t, v, c, "M", d, "PM", T0) for t, v, c, d in rows], AFTER_SALES_SCHEMA)


def test_duplicates_with_null_keys_and_exact_repeats(spark):
    df = sales_rows(spark, [("A", 1, None, D, "1"), ("B", 1, None, D, "2"), ("C", 2, "X", D, "3"),
                            ("C", 2, "X", D, "3"), ("E", 3, "Y", None, "4"), ("F", 3, "y", None, "5")])
    flags = sorted((r.vin, r.is_duplicate_flag) for r in clean.clean_sales(df).collect())
    assert flags == [("A", 1), ("B", 1), ("C", 1), ("C", 1), ("E", 0), ("F", 0)]
    collated = sorted((r.vin, r.is_duplicate_flag) for r in clean.clean_sales(df, collation="UNICODE_CI_AI").collect())
    assert collated == [("A", 1), ("B", 1), ("C", 1), ("C", 1), ("E", 1), ("F", 1)]


def test_collation_ignores_accents_but_not_spaces(spark):
    df = sales_rows(spark, [("A", 1, "Kalváro", D, "1"), ("B", 1, "KALVARO", D, "1"), ("C", 1, "KALVARO ", D, "1")])
    flags = dict((r.vin, r.is_duplicate_flag) for r in clean.clean_sales(df, collation="UNICODE_CI_AI").collect())
    assert flags == {"A": 1, "B": 1, "C": 0}


def test_orphans_fan_out_and_null_vins(spark):
    sales = sales_rows(spark, [("V1", 1, "M", D, "1"), ("V1", 2, "M", D, "1"), (None, 3, "M", D, "1")])
    visits = visit_rows(spark, [("T1", "V1", 1, D), ("T2", None, 1, D), ("T3", "v1", 1, D)])
    sql = sorted((r.service_ticket, r.is_orphan_vin) for r in clean.clean_after_sales(visits, sales).collect())
    assert sql == [("T1", 0), ("T1", 0), ("T2", 1), ("T3", 1)]
    py = clean.clean_after_sales(visits, sales, "python")
    assert py.columns[-1] == "is_orphan_vin"
    assert sorted((r.service_ticket, r.is_orphan_vin) for r in py.collect()) == [("T1", 0), ("T2", 0), ("T3", 1)]


def addresses(spark, rows):
    return spark.createDataFrame([(i, c, a, ci, p, T0, T0, "f.csv") for i, c, a, ci, p in rows], ADDRESS_SCHEMA)


def activity(spark, visits, addrs):
    cust = spark.createDataFrame([(1, "Ann", None, T0)], "id bigint, name string, dob string, created_at timestamp_ntz")
    sales = sales_rows(spark, [("V1", 1, "M", D, "1")])
    return [tuple(r)[:6] for r in marts.aftersales_activity(
        clean.clean_after_sales(visits, sales), clean.clean_customers(cust), clean.clean_addresses(addrs), T0).collect()]


def test_activity_address_fan_out(spark):
    visits = visit_rows(spark, [("T1", "V1", 1, D), ("T2", "V1", 1, D), ("T3", "V1", 1, D)])
    two = activity(spark, visits, addresses(spark, [(1, 1, "a", "b", "c"), (2, 1, "x", "y", "z")]))
    assert sorted(two) == [("2025", "V1", "Ann", "a, B, C", 3, "LOW"), ("2025", "V1", "Ann", "x, Y, Z", 3, "LOW")]
    same = activity(spark, visits, addresses(spark, [(1, 1, "a", "b", "c"), (2, 1, "a", "b", "c")]))
    assert same == [("2025", "V1", "Ann", "a, B, C", 6, "MED")]
    null_ticket = activity(spark, visit_rows(spark, [(None, "V1", 1, D)]), addresses(spark, []))
    assert null_ticket == [("2025", "V1", "Ann", "", 0, "LOW")]


def test_priority_order_within_a_year(spark):
    visits = visit_rows(spark, [(f"T{i}", "V1", 1, D) for i in range(12)]
                        + [(f"U{i}", "V2", 1, D) for i in range(6)] + [("W", "V3", 1, D)])
    got = [r[5] for r in activity(spark, visits, addresses(spark, []))]
    assert got == ["MED", "LOW", "HIGH"]


def test_empty_inputs_keep_schemas(spark):
    empty_sales = sales_rows(spark, [])
    empty_visits = visit_rows(spark, [])
    assert clean.clean_sales(empty_sales).count() == 0
    out = marts.sales_summary(clean.clean_sales(empty_sales), T0)
    assert out.columns == ["periode", "class", "model", "total", "updated_at"] and out.count() == 0
    assert clean.clean_after_sales(empty_visits, empty_sales).count() == 0


def test_rejected_values_and_strict_mode(spark):
    cust = spark.createDataFrame([(1, "A", "1900-01-01", T0), (2, "B", "31/02/1990", T0), (3, "C", "  ", T0),
                                  (4, "D", None, T0), (5, "E", "1990-01-01", T0)],
                                 "id bigint, name string, dob string, created_at timestamp_ntz")
    sales = sales_rows(spark, [("V1", 1, "M", D, "nego"), ("V2", 1, "M", D, ""), ("V3", 1, "M", D, "1.000")])
    rej = sorted(tuple(r) for r in clean.rejected_values(cust, sales).collect())
    assert rej == [("customers_raw", "1", "dob", "1900-01-01", "sentinel"),
                   ("customers_raw", "2", "dob", "31/02/1990", "bad_date"),
                   ("sales_raw", "V1", "price", "nego", "bad_price")]
    wh = Warehouse.scratch(spark)
    assert clean_strictly(wh, cust.where("id >= 3"), sales.where("vin <> 'V1'")).collect() == []
    stored = [sorted(wh.read(name).collect()) for name in ("customers_clean", "sales_clean")]
    assert [r.id for r in stored[0]] == [3, 4, 5] and [r.price for r in stored[1]] == [None, 1000]
    # One bad value in either table leaves both as they were.
    for some_customers, some_sales, bad in ((cust, sales, 3), (cust.where("id > 4"), sales, 1), (cust, sales.where("vin = 'V3'"), 2)):
        found = clean_strictly(wh, some_customers, some_sales)
        assert found.columns == ["table_name", "record_id", "column_name", "raw_value"] and found.count() == bad
        assert [sorted(wh.read(name).collect()) for name in ("customers_clean", "sales_clean")] == stored


def test_history_repair_and_latest(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    rows = [(1, 10, "a", "c", "p", T0, t2, "f1"), (1, 10, "A", "c", "p", T0, t1, "f1"),
            (1, 10, "b", "c", "p", T0, t1, "f1"), (None, 11, "z", None, None, None, t2, "f1"),
            (None, 11, "z", None, None, None, t1, "f1"), (1, 12, "n", "c", "p", T0, t2, "f2")]
    df = spark.createDataFrame(rows, ADDRESS_SCHEMA)
    repaired = sorted(((r.id, r.address, r.ingested_at, r.source_file) for r in repair_address_history(df).collect()),
                      key=repr)
    assert repaired == sorted([(1, "A", t1, "f1"), (None, "z", t1, "f1"), (1, "n", t2, "f2")], key=repr)
    assert repair_address_history(repair_address_history(df)).count() == 3
    latest = [tuple(r) for r in latest_address_per_record(df).collect()]
    assert latest == [(1, 12, "n", "c", "p", T0, "f2", 4)]


def test_model_variants_and_malformed_vins(spark):
    sales = sales_rows(spark, [("1HGCM82633A00435Z", 1, "Raiza", D, "1"), ("1hgcm82633a004352", 1, "RAIZA ", D, "1"),
                               ("1HGCM82633A0043I2", 1, "RAIZA", D, "1")])
    visits = visit_rows(spark, [("T1", " 1HGCM82633A004352", 1, D)])
    variants = [tuple(r) for r in reports.model_case_variants(sales, visits).collect()]
    assert variants == [("RAIZA", ["RAIZA", "RAIZA ", "Raiza"], 3)]
    bad = sorted(tuple(r) for r in reports.malformed_vins({"sales_raw": sales, "after_sales_raw": visits}).collect())
    assert bad == [("after_sales_raw", " 1HGCM82633A004352", 1), ("sales_raw", "1HGCM82633A0043I2", 1),
                   ("sales_raw", "1hgcm82633a004352", 1)]


def test_owner_change_counts_only_visits_since_the_latest_sale(spark):
    later = dt.date(2025, 9, 1)
    sales = sales_rows(spark, [("V1", 1, "M", D, "1"), ("V1", 2, "M", later, "1"), ("V1", None, "M", dt.date(2026, 1, 1), "1"),
                               ("V2", 5, "M", None, "1"), ("V3", 6, "M", D, "1"), ("V3", 7, "M", D, "1"), (None, 8, "M", D, "1")])
    visits = visit_rows(spark, [("T1", "V1", 1, D), ("T2", "V1", 9, later), ("T2", "V1", 9, later), ("T3", "V1", 4, dt.date(2025, 9, 5)),
                                ("T4", "V1", 2, dt.date(2025, 9, 9)), ("T5", "V2", 6, D), ("T6", "V3", 7, D), ("T7", "V2", 7, None),
                                ("T8", None, 1, D), ("T9", "v1", 1, later), ("T10", "V2", None, later)])
    got = sorted(tuple(r) for r in reports.owner_change_report(sales, visits).collect())
    assert got == [("V1", 2, [4, 9], later, dt.date(2025, 9, 5)), ("V2", 5, [6], D, D)]


def test_service_type_mix_normalises_codes(spark):
    types = [(" pm\t", D), ("PM", D), ("PM", D), ("Gr", D), ("P M", D), ("WAR", D), (None, D), ("bp", None)]
    visits = spark.createDataFrame([("T", "V", 1, "M", d, t, T0) for t, d in types], AFTER_SALES_SCHEMA)
    got = {(r.periode, r.service_type): (r.visits, r.share) for r in reports.service_type_mix(visits).collect()}
    assert got == {("2025", "PM"): (3, 0.75), ("2025", "GR"): (1, 0.25), (None, "BP"): (1, 1.0)}


def test_canonical_coverage_per_file(spark):
    header = "id,customer_id,address,city,province,created_at\n"
    body = header + '1,1,A, jakarta pusat ,DKI Jakarta,\n2,1,B,Jakarta  Pusat,jawa barat,\n3,1,C,,Jawa Timur,\n4,1,D,Bogor,,\n'
    files = spark.createDataFrame([("a/customer_address_20250801.csv", T0, body), ("b/customer_address_20250801.csv", T0, header),
                                   ("c/customer_address_20250801.csv", T0, "id,city\n1,Bogor\n")],
                                  "file_path string, modified_at timestamp_ntz, body string")
    parsed = landing.with_records(files)
    got = reports.address_canonical_coverage(landing.parse_address_rows(parsed, T0), landing.rows_read(parsed))
    assert sorted(tuple(r) for r in got.collect()) == [("a/customer_address_20250801.csv", 4, 0.25, 0.75, 0.25),
                                                       ("b/customer_address_20250801.csv", 0, None, None, None)]
