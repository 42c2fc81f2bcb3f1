"""Reports over time and the checked load, on rows made up and worked out by hand."""

import datetime as dt

from forecourt.operators import clean, customers, vehicles
from forecourt.plans import load, months
from forecourt.sources.landing import ADDRESS_SCHEMA
from forecourt.streaming.common import AFTER_SALES_SCHEMA, SALES_SCHEMA

D = dt.date
T = [dt.datetime(2024, m, 1) for m in range(1, 7)]


def addresses(spark):
    rows = [(1, 7, "A", "X", None, T[0]), (1, 7, "A", "X", None, T[0]),       # loaded twice
            (2, 7, "A", "X", None, T[1]),                                       # the same address again
            (4, 7, "B", "X", None, T[2]), (3, 7, "C", "X", None, T[2]),       # the greater id counts
            (None, 7, "D", "X", None, T[2]),
            (5, 7, "A", "X", None, T[3]),                                       # returns
            (6, 8, "B", None, "", None), (6, 8, None, "Z", "", None),          # one time, one id: the smallest address, null lowest
            (7, 8, "B", None, "", T[4]), (8, None, "E", None, None, T[0]), (9, 9, None, None, None, None)]
    return spark.createDataFrame([(*r, T[5], "f.csv") for r in rows], ADDRESS_SCHEMA)


def test_address_periods(spark):
    found = customers.address_periods(addresses(spark)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (7, "A", "X", None, T[0], T[2]), (7, "B", "X", None, T[2], T[3]), (7, "A", "X", None, T[3], None),
        (8, None, "Z", "", None, T[4]), (8, "B", None, "", T[4], None), (9, None, None, None, None, None)], key=str)


def sales(spark, rows):
    return spark.createDataFrame([(*r, T[0]) for r in rows], SALES_SCHEMA)


def visits(spark, rows):
    return spark.createDataFrame([(ticket, vin, customer, "M", day, "PM", T[0]) for ticket, vin, customer, day in rows], AFTER_SALES_SCHEMA)


def test_overview_counts_nothing_twice(spark):
    people = spark.createDataFrame([(7, "CV Roda", None, T[0]), (8, None, None, T[0]), (9, "Sri", None, T[0]), (10, "Made", None, T[0])],
                                   "id bigint, name string, dob string, created_at timestamp_ntz")
    sold = sales(spark, [("V1", 7, "M", D(2024, 1, 1), "100"), ("V1", 7, "M", D(2024, 1, 2), "10"), ("V2", 7, "M", D(2024, 1, 3), None),
                         ("V3", 7, "M", D(2024, 1, 4), "5"), ("V3", 7, "M", D(2024, 1, 4), "5"), (None, 8, "M", D(2024, 1, 5), "nego"),
                         ("V9", None, "M", D(2024, 1, 6), "1")])
    seen = visits(spark, [("T1", "V1", 7, D(2024, 2, 1)), ("T1", "V1", 7, D(2024, 2, 1)), ("T2", "V2", 7, None), (None, "V2", 7, D(2024, 3, 1)),
                          ("T3", "V9", None, D(2024, 4, 1)), (None, "V1", 8, None)])
    found = customers.customer_overview(clean.clean_customers(people), clean.clean_sales(sold), seen, customers.address_periods(addresses(spark)))
    assert sorted(map(tuple, found.collect())) == [
        (7, "CV Roda", "COMPANY", "A, X", 3, 110, 2, D(2024, 3, 1)), (8, None, "INDIVIDUAL", "B, ", 0, None, 0, None),
        (9, "Sri", "INDIVIDUAL", "", 0, None, 0, None), (10, "Made", "INDIVIDUAL", None, 0, None, 0, None)]


def test_retention_counts_vehicles_once(spark):
    sold = sales(spark, [("A", 1, "M", D(2020, 5, 1), "1"), ("A", 2, "M", D(2022, 5, 1), "1"), ("B", 1, "M", D(2020, 6, 1), "1"), ("C", 1, "M", None, "1"),
                         (None, 1, "M", D(2020, 1, 1), "1"), ("E", 1, "M", D(2021, 1, 1), "1")])
    seen = visits(spark, [("T1", "A", 1, D(2020, 7, 1)), ("T2", "A", 9, D(2020, 8, 1)), ("T3", "A", 1, D(2023, 1, 1)), ("T4", "B", 1, D(2023, 1, 1)),
                          ("T5", "B", 1, D(2019, 1, 1)), ("T6", "C", 1, D(2023, 1, 1)), ("T7", None, 1, D(2023, 1, 1)), ("T8", "B", 1, None)])
    for times in (1, 3):
        found = vehicles.service_retention(sold, seen) if times == 1 else vehicles.service_retention(sold.union(sold), seen.union(seen).union(seen))
        assert sorted(map(tuple, found.collect())) == [("2020", "2020", 2, 1, 0.5), ("2020", "2023", 2, 2, 1.0)]


def test_orphans_match_other_spellings(spark):
    sold = sales(spark, [(v, 1, "M", D(2024, 1, 1), "1") for v in ("ab1", " AB1", "ab1", "X", "", None)])
    seen = visits(spark, [("T", v, 1, D(2024, 1, 1)) for v in ("AB1 ", "AB1 ", "ab1", "\tx ", "  ", "Y", None)])
    assert sorted(map(tuple, vehicles.orphan_vin_matches(seen, sold).collect())) == [("\tx ", "X", 1), ("AB1 ", " AB1", 2), ("AB1 ", "ab1", 2)]


def test_checked_load_keeps_every_broken_rule(spark, warehouse):
    people = spark.createDataFrame([("1", "A", "1990-01-01", "2024-01-01 00:00:00"), ("2", "B" * 101, "x" * 21, "soon"), ("2", "C", None, None), (None, None, None, None),
                                    ("many", "D", None, None), ("3", "E" * 100, " " * 20, None)], "id string, name string, dob string, created_at string")
    sold = sales(spark, [("V" * 21, 1, "M", None, "1"), ("V", 1, "M", None, "1"), ("V", 1, "M", None, "1")])
    for _ in range(2):
        counts = load.load_raw_tables(warehouse, {"customers_raw": people, "sales_raw": sold})
        assert sorted(map(tuple, counts.collect())) == [("customers_raw", 6, 2, 4), ("sales_raw", 3, 2, 1)]
        assert sorted((r.id, r.created_at) for r in warehouse.read("customers_raw").collect()) == [(1, dt.datetime(2024, 1, 1)), (3, None)]
        rejects = {(r.id, r.name): (r.created_at, r.breaks) for r in warehouse.read("customers_raw_rejects").collect()}
        assert rejects == {("2", "B" * 101): ("soon", ["id_repeated", "name_too_long", "dob_too_long", "created_at_unreadable"]), ("2", "C"): (None, ["id_repeated"]),
                           (None, None): (None, ["id_null"]), ("many", "D"): (None, ["id_unreadable"])}


def test_revisions_touch_only_changed_months(spark, warehouse):
    day = {m: D(2024, m, 3) for m in (1, 2, 3, 4)}
    old = [("A", 1, "K", day[1], "300.000.000", T[0]), ("B", 2, "K", day[2], "300.000.000", T[0]), ("C", 3, "K", day[3], "300.000.000", None), ("F", 6, "K", day[4], "1", T[0])]
    new = [("B2", 2, "K", day[2], "120.000.000", T[4]),      # makes the sale of B a duplicate, so the month has no line left
           ("D", 4, "K", day[3], "300.000.000", T[4]), ("E", 5, "L", None, "TBD", T[5]), ("F", 6, "K", D(2024, 4, 9), "TBD", T[4])]
    frame = lambda rows: spark.createDataFrame(rows, SALES_SCHEMA)
    months.store_months(warehouse, months.summarise(frame(old), T[3]), [])
    found = months.revise_summary(warehouse, frame(old + new), T[4], T[5])
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("2024-02", "MEDIUM", "K", "removed", 300_000_000, None), ("2024-03", "MEDIUM", "K", "changed", 300_000_000, 600_000_000),
        (None, "UNKNOWN", "L", "added", None, None)], key=str)
    stored = {(r.periode, r.model): (r.total, r.updated_at) for r in warehouse.read(months.SUMMARY).collect()}
    assert stored == {("2024-01", "K"): (300_000_000, T[3]), ("2024-03", "K"): (600_000_000, T[5]), (None, "L"): (None, T[5]), ("2024-04", "K"): (1, T[3])}
    assert months.revise_summary(warehouse, frame(old + new), dt.datetime(2025, 1, 1), T[5]).count() == 0


def test_timeline_follows_owners(spark):
    sold = sales(spark, [("A", 1, "M", D(2024, 1, 5), "1"), ("A", 1, "N", D(2024, 1, 5), "2"), ("A", None, "M", D(2024, 3, 1), "1"), ("A", 2, "M", None, "1"), (None, 3, "M", D(2024, 1, 1), "1")])
    seen = visits(spark, [("T2", "A", 9, D(2024, 1, 5)), ("T1", "A", 1, D(2024, 1, 5)), ("T1", "A", 1, D(2024, 1, 5)), (None, "A", 1, D(2024, 3, 4)), ("T5", "B", 4, D(2024, 1, 1))])
    assert sorted(map(tuple, vehicles.vehicle_timeline(sold, seen).collect())) == [
        ("A", 1, "sale", None, 2, None, 2, None), ("A", 2, "sale", D(2024, 1, 5), 1, None, 1, None), ("A", 3, "service", D(2024, 1, 5), 1, "T1", 1, 0),
        ("A", 4, "service", D(2024, 1, 5), 9, "T2", 1, 0), ("A", 5, "sale", D(2024, 3, 1), None, None, None, 56),
        ("A", 6, "service", D(2024, 3, 4), 1, None, None, 3), ("B", 1, "service", D(2024, 1, 1), 4, "T5", None, None)]
