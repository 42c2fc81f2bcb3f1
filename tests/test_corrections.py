"""Accounts, places, return scores, reloads and erasure, on rows made up and worked out by hand."""

import datetime as dt

import numpy as np
import pytest

from forecourt import jobs
from forecourt.operators import accounts, customers, vehicles
from forecourt.plans import erase
from forecourt.plans.ingest import read_history, reload_month, store_history
from forecourt.sources.landing import ADDRESS_SCHEMA, LANDED_FILE_SCHEMA
from forecourt.streaming.common import AFTER_SALES_SCHEMA, SALES_SCHEMA

D = dt.date
T = [dt.datetime(2024, m, 1) for m in range(1, 7)]
CUSTOMERS = "id bigint, name string, dob string, created_at timestamp_ntz"
HEADER = "id,customer_id,address,city,province,created_at\n"


def test_accounts_join_companies_by_name_and_persons_by_name_and_birth(spark):
    rows = [(1, "PT. Maju", None), (2, " pt  MAJÚ ", "1990-01-01"), (3, "CV Maju", None), (4, "José Ñu", "1990-02-01"), (5, "josé-nu", "01/02/1990"),
            (6, "Jose Nu", "1990-02-02"), (7, "Jose Nu", None), (8, "Jose Nu", None), (9, "Ana", "1900/01/01"), (10, "Ana", "1900-01-01"), (11, "Ana", "1.1.1900"),
            (12, None, "1990-02-01"), (13, None, "1990-02-01"), (14, "--", "1990-02-01"), (15, ".", "1990-02-01"), (16, "PT", "1990-02-01"), (17, "pt.", "1990-02-01")]
    found = accounts.customer_accounts(spark.createDataFrame([(*r, T[0]) for r in rows], CUSTOMERS))
    shared = {1: (1, 2), 2: (1, 2), 4: (4, 2), 5: (4, 2), 16: (16, 2), 17: (16, 2)}
    assert {r.id: (r.account_id, r.records) for r in found.collect()} == {i: shared.get(i, (i, 1)) for i, _, _ in rows}


def test_a_visit_counts_where_its_customer_lived(spark):
    periods = [(1, "a", "X", "P", T[1], T[3]), (1, "b", "Y", "P", T[3], T[3] + dt.timedelta(hours=5)), (1, "c", "Z", None, T[3] + dt.timedelta(hours=5), None),
               (2, "d", "X", "P", None, T[2]), (2, "e", "W", "P", T[2], None)]
    days = [("A", 1, D(2023, 1, 1)), ("B", 1, D(2024, 3, 31)), ("B", 1, D(2024, 3, 31)), ("C", 1, D(2024, 4, 1)), ("D", 1, None), ("E", 2, D(2024, 2, 1)), ("F", 2, D(2024, 3, 1)),
            ("G", None, D(2024, 3, 1)), ("H", 9, D(2024, 3, 1)), (None, 1, D(2024, 5, 1))]
    visits = spark.createDataFrame([(t, "V", c, "M", d, "PM", T[0]) for t, c, d in days], AFTER_SALES_SCHEMA)
    found = customers.regional_service_demand(visits, spark.createDataFrame(
        periods, "customer_id bigint, address string, city string, province string, valid_from timestamp_ntz, valid_to timestamp_ntz"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("2023", "P", "X", 1, 1), ("2024", "P", "X", 2, 1), ("2024", None, "Z", 1, 1), (None, None, "Z", 1, 1), ("2024", "P", "W", 1, 1), ("2024", None, None, 2, 1)], key=str)


def test_scores_rank_vehicles_better_than_their_visits_do(spark, sf001):
    day = D(2026, 1, 1)
    rows = {r.vin: r for r in jobs.service_return_scores(spark, sf001, day).collect()}
    came = spark.read.parquet(f"{sf001}/after_sales_raw.parquet").where("created_at < '2026-01-01' and service_date < '2026-01-01'").groupBy("vin").count()
    visits = {r.vin: r["count"] for r in came.collect()}

    def right_pairs(score):
        back, away = (np.array([score(r) for r in rows.values() if r.returned == came]) for came in (1, 0))
        return np.mean([(b > away).mean() + (b == away).mean() / 2 for b in back])

    assert abs(np.mean([r.score for r in rows.values()]) - np.mean([r.returned for r in rows.values()])) < 0.05
    assert right_pairs(lambda r: r.score) > right_pairs(lambda r: visits.get(r.vin, 0)) + 0.02


def test_scores_rest_on_what_was_known(spark):
    sold = [(f"V{i}", i, "M", D(2020 + i % 4, 3, 1), "1", dt.datetime(2020 + i % 4, 3, 2)) for i in range(40)]
    seen = [(f"T{i}", f"V{i % 13}", 1, "M", D(2021 + i % 3, 6, 1), "PM", dt.datetime(2021 + i % 3, 6, 2)) for i in range(60)]
    later = [("L1", "V20", 1, "M", D(2023, 6, 1), "PM", dt.datetime(2024, 5, 1)), ("L2", "V21", 1, "M", D(2024, 1, 1), "PM", None), ("L3", "V22", 1, "M", D(2025, 1, 1), "PM", None)]
    found = []
    for visits in (seen, seen + later):
        frames = spark.createDataFrame(sold + [(None, 1, "M", D(2020, 1, 1), "1", T[0])], SALES_SCHEMA), spark.createDataFrame(visits, AFTER_SALES_SCHEMA)
        found.append({r.vin: (r.score, r.returned) for r in vehicles.service_return_scores(*frames, D(2024, 1, 1)).collect()})
    assert {v: s for v, (s, _) in found[0].items()} == {v: s for v, (s, _) in found[1].items()} and len(found[0]) == 40
    assert {v for v, (_, back) in found[1].items() if back} == {"V21"}
    assert vehicles.service_return_scores(frames[0].limit(0), frames[1].limit(0), D(2024, 1, 1)).count() == 0


def files(spark, bodies):
    return spark.createDataFrame([(path, T[0], body) for path, body in bodies.items()], LANDED_FILE_SCHEMA)


def landed(wh):
    return sorted(((r.source_file, r.id, r.address, r.ingested_at) for r in read_history(wh).collect()), key=str)


def test_reload_replaces_one_month_by_file_name(spark, warehouse):
    day = "customer_address_202407{}.csv".format
    old = [(1, 7, "A", None, None, None, T[0], day("01")), (1, 7, "A", None, None, None, T[1], day("01")), (2, 7, "B", None, None, None, T[0], day("02")),
           (3, 7, "C", None, None, None, T[0], day("03")), (4, 7, "D", None, None, None, T[0], day("01").replace(".csv", "_v2.csv")),
           (5, 7, "E", None, None, None, T[0], "customer_address_20240801.csv")]
    store_history(warehouse, spark.createDataFrame(old, ADDRESS_SCHEMA))
    now = files(spark, {f"north/{day('01')}": HEADER + "1,7,A,,,\n9,7,New,,,\n", f"south/{day('01')}": HEADER + "1,7,A,,,\n", f"north/{day('02')}": HEADER + "2,7,B2,,,\n",
                        f"south/{day('02')}": "id,customer_id\n2,7\n", f"north/{day('03')}": HEADER, f"north/{day('32')}": HEADER + "1,1,x,,,\n",
                        "north/customer_address_20240801.csv": HEADER + "5,7,changed,,,\n"})
    result = reload_month(warehouse, now, D(2024, 7, 9), now=T[5])
    assert sorted(map(tuple, result.report.collect())) == [(day("01"), 2, 2, 1), (day("03"), 1, 0, 0)]
    assert [r.file_path for r in result.rejected.collect()] == [f"south/{day('02')}"]
    stored = sorted([(day("01"), 1, "A", T[5]), (day("01"), 9, "New", T[5]), (day("02"), 2, "B", T[0]), (day("01").replace(".csv", "_v2.csv"), 4, "D", T[0]),
                     ("customer_address_20240801.csv", 5, "E", T[0])], key=str)
    assert landed(warehouse) == stored
    again = reload_month(warehouse, now, D(2024, 7, 1), now=T[5])
    assert sorted(map(tuple, again.report.collect())) == [(day("01"), 2, 2, 0), (day("03"), 0, 0, 0)]
    assert landed(warehouse) == stored


def test_reload_may_empty_a_month(spark, warehouse):
    name = "customer_address_20240701.csv"
    store_history(warehouse, spark.createDataFrame([(1, 7, "A", None, None, None, T[0], name)], ADDRESS_SCHEMA))
    assert [tuple(r) for r in reload_month(warehouse, files(spark, {name: HEADER}), D(2024, 7, 1)).report.collect()] == [(name, 1, 0, 0)]
    assert landed(warehouse) == []


@pytest.fixture()
def dealer(spark, warehouse):
    """Made-up customers 1 to 3 with sales, visits, addresses and files."""
    store_history(warehouse, spark.createDataFrame([(1, 1, "A", "X", "P", None, T[0], "customer_address_20240701.csv"), (2, 2, "B", "X", "P", None, T[0], "customer_address_20240701.csv"),
                                                    (3, 1, "A", "X", "P", None, T[0], "customer_address_20240801.csv"), (4, None, "N", "X", "P", None, T[0], "other.csv")], ADDRESS_SCHEMA))
    bodies = {"a/customer_address_20240701.csv": HEADER + '1,1,"Line, one\nline ""two""",X,P,\r\n2,2,"B ",X,P,\n\n5,+01,C,X,P,', "a/readme.txt": "customer_id 1\n1\n",
              "a/x.CSV": "customer_id,id\n1,1\n 1,2\n40,3\n1", "a/none.csv": "id,city\n1,1\n", "a/empty.csv": ""}
    return {"customers_raw": spark.createDataFrame([(1, "A", None, T[0]), (2, "B", None, T[0]), (3, "C", None, T[0])], CUSTOMERS),
            "sales_raw": spark.createDataFrame([("V1", 1, "M", D(2024, 1, 1), "300.000.000", T[0]), ("V2", 2, "M", D(2024, 1, 1), "100", T[0]), ("V3", None, "M", D(2024, 1, 1), "5", T[0])], SALES_SCHEMA),
            "after_sales_raw": spark.createDataFrame([("T1", "V1", 1, "M", D(2024, 2, 1), "PM", T[0]), ("T2", "V2", 30, "M", D(2024, 2, 1), "PM", T[0])], AFTER_SALES_SCHEMA),
            "address_files": files(spark, bodies)}


def test_erased_customers_leave_sales_and_totals(spark, warehouse, dealer):
    counts = erase.erase_customers(warehouse, [1, 3, 99], **dealer, now=T[5])
    assert sorted(map(tuple, counts.collect())) == [("address_files", 0, 2), ("after_sales_raw", 0, 1), ("customer_addresses_raw", 2, 0), ("customers_raw", 2, 0), ("sales_raw", 0, 1)]
    assert [r.id for r in warehouse.read("customers_raw").collect()] == [2]
    owner = {r.vin: r.customer_id for r in warehouse.read("sales_raw").collect()}
    assert owner == {"V1": 100, "V2": 2, "V3": None}       # 99 was the greatest id in use
    assert {r.vin: r.customer_id for r in warehouse.read("after_sales_raw").collect()} == {"V1": 100, "V2": 30}
    bodies = {r.file_path: r.body for r in warehouse.read("address_files").collect()}
    assert bodies == {"a/customer_address_20240701.csv": HEADER + '2,2,"B ",X,P,\n\n', "a/readme.txt": "customer_id 1\n1\n", "a/x.CSV": "customer_id,id\n 1,2\n40,3\n",
                      "a/none.csv": "id,city\n1,1\n", "a/empty.csv": ""}
    assert [r[1] for r in landed(warehouse)] == [2, 4]
    assert {r.total for r in warehouse.read("dm_sales_summary").collect()} == {300_000_000, 105}
    assert {r.customer_name for r in warehouse.read("dm_aftersales_activity").collect()} <= {None, "B"}
    stored = {name: warehouse.read(name) for name in dealer}
    again = erase.erase_customers(warehouse, [1, 3, 99], **stored, now=T[5])
    assert {(r.removed, r.changed) for r in again.collect()} == {(0, 0)}


def test_a_failed_erasure_changes_nothing(spark, warehouse, dealer, monkeypatch):
    for name, table in dealer.items():
        warehouse.replace(name, table)
    before = landed(warehouse)

    def lost(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(erase, "stage_marts", lost)
    with pytest.raises(RuntimeError, match="lost"):
        erase.erase_customers(warehouse, [1], **{name: warehouse.read(name) for name in dealer})
    assert landed(warehouse) == before
    assert warehouse.read("customers_raw").count() == 3 and warehouse.read("sales_raw").where("customer_id = 1").count() == 1
