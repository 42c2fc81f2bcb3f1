"""Landing address exports, checked against a plain-Python loader written from the rules."""

import csv
import datetime as dt
import io
import os
import re
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.plans.ingest import NoLandedFiles, ingest_addresses, store_history
from forecourt.sources import landing
from forecourt.sources.landing import csv_splitter, header_check

from seed import landed

NOW = dt.datetime(2026, 7, 1, 0, 0, 0)
REQUIRED = ["id", "customer_id", "address", "city", "province", "created_at"]
NULLS = {"", "NA", "NULL", "n/a"}
TS = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,3}))?$")


def py_title(s):
    return re.sub(r"[^\W\d_]+", lambda m: m.group(0)[0].upper() + m.group(0)[1:].lower(), s)


def py_int(s):
    return int(s) if s is not None and re.fullmatch(r"[+-]?[0-9]+", s) else None


def py_ts(s):
    m = TS.fullmatch(s) if s is not None else None
    if not m:
        return None
    try:
        return dt.datetime(*map(int, m.groups()[:6]), int((m.group(7) or "0").ljust(3, "0")) * 1000)
    except ValueError:
        return None


def py_parse(files):
    """(accepted rows, rejected {path: missing}, rows read per accepted path) from [(path, body)]."""
    rows, rejected, read = [], {}, {}
    for path, body in files:
        name = path.rsplit("/", 1)[-1]
        if not re.fullmatch(r"customer_address_.*\.csv", name, re.S):
            continue
        recs = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        header = recs[0] if recs else []
        missing = [c for c in REQUIRED if c not in header]
        if missing:
            rejected[path] = missing
            continue
        read[path] = len(recs) - 1
        for rec in recs[1:]:
            def field(c):
                i = header.index(c)
                v = rec[i] if i < len(rec) else None
                return None if v is None or v in NULLS else v
            strip = lambda v: None if v is None else v.strip()
            rows.append(dict(id=py_int(field("id")), customer_id=py_int(field("customer_id")),
                             address=strip(field("address")),
                             city=None if field("city") is None else py_title(field("city").strip()),
                             province=None if field("province") is None else py_title(field("province").strip()),
                             created_at=py_ts(field("created_at")), source_file=name, file_path=path))
    return rows, rejected, read


def key(r):
    if r["id"] is not None:
        return (r["id"], r["source_file"])
    return (None, r["source_file"], r["customer_id"], r["address"], r["city"], r["province"], r["created_at"])


def order(r):
    return tuple((v is not None, v) for v in (r["customer_id"], r["address"], r["city"], r["province"],
                                                r["created_at"]))


def py_backfill(rows, existing):
    seen = {key(r) for r in existing}
    best, owner = {}, {}
    for r in rows:
        k = key(r)
        if k in seen:
            continue
        if k not in best or order(r) < order(best[k]):
            best[k] = r
        owner[k] = min(owner.get(k, r["file_path"]), r["file_path"])
    return list(best.values()), owner


def as_tuple(r):
    return (r["id"], r["customer_id"], r["address"], r["city"], r["province"], r["created_at"], r["source_file"])


def spark_tuple(r):
    return (r.id, r.customer_id, r.address, r.city, r.province, r.created_at, r.source_file)


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    files = pq.read_table(os.path.join(folder, "address_files.parquet")).to_pylist()
    existing = pq.read_table(os.path.join(folder, "customer_addresses_raw.parquet")).to_pylist()
    return folder, [(f["file_path"], f["body"]) for f in files], existing


def test_backfill_matches_plain_python(spark, warehouse, tables):
    folder, files, existing = tables
    store_history(warehouse, spark.read.parquet(os.path.join(folder, "customer_addresses_raw.parquet")))
    result = ingest_addresses(warehouse, spark.read.parquet(os.path.join(folder, "address_files.parquet")), now=NOW)
    rows, rejected, read = py_parse(files)
    expected, owner = py_backfill(rows, existing)
    got = result.appended.collect()
    assert sorted(map(spark_tuple, got), key=repr) == sorted(map(as_tuple, expected), key=repr)
    assert {r.ingested_at for r in got} <= {NOW}
    assert {r.file_path: list(r.missing_columns) for r in result.rejected.collect()} == rejected
    inserted = {}
    for p in owner.values():
        inserted[p] = inserted.get(p, 0) + 1
    assert {r.file_path: (r.rows_read, r.rows_inserted, r.rows_skipped) for r in result.report.collect()} == {
        p: (n, inserted.get(p, 0), n - inserted.get(p, 0)) for p, n in read.items()}
    again = ingest_addresses(warehouse, spark.read.parquet(os.path.join(folder, "address_files.parquet")), now=NOW)
    assert again.appended.count() == 0
    assert warehouse.read("customer_addresses_raw").count() == len(existing) + len(expected)


def test_plain_append_keeps_every_row(spark, warehouse, tables):
    folder, files, _ = tables
    result = ingest_addresses(warehouse, spark.read.parquet(os.path.join(folder, "address_files.parquet")), now=NOW,
                              skip_loaded=False)
    rows, _, _ = py_parse(files)
    assert sorted(map(spark_tuple, result.appended.collect()), key=repr) == sorted(map(as_tuple, rows), key=repr)


# The exports below are made up for the test; they exercise the CSV and header rules.
ODD_EXPORTS = [
    ("a/customer_address_20260101.csv",
     'customer_id,id,postal_code,address,province,city,created_at\r\n'
     '7,1,12345,"Jl. ""Mawar"", No 1",dki jakarta,  toli-toli\t,2026-01-01 10:00:00\r\n'
     '8,,NA,"two\nlines",NA,n/a,2026-01-01 10:00:00.5\r\n'
     '9,3,,  spaced  ,NULL,KOTA BANDUNG,bad'),
    ("b/customer_address_20260101.csv",
     "id,customer_id,address,city,province,created_at\n1,70,other,x,y,2026-01-01 10:00:00\n"),
    ("b/customer_address_20260102.csv", "id,customer_id,address,city,created_at\n1,1,a,b,2026-01-01 10:00:00\n"),
    ("b/customer_address_20260103.csv", "id,customer_id,address,city,province,created_at\n"),
    ("b/readme.txt", "not an export\n"),
    ("b/customer_address_20260101.CSV", "id,customer_id,address,city,province,created_at\n5,5,a,b,c,\n"),
]


def test_odd_exports(spark, warehouse):
    files = landed(spark, ODD_EXPORTS)
    result = ingest_addresses(warehouse, files, now=NOW)
    rows, rejected, read = py_parse(ODD_EXPORTS)
    expected, _ = py_backfill(rows, [])
    got = sorted(map(spark_tuple, result.appended.collect()), key=repr)
    assert got == sorted(map(as_tuple, expected), key=repr)
    first = [r for r in got if r[0] == 1]
    assert first == [(1, 7, 'Jl. "Mawar", No 1', "Toli-Toli", "Dki Jakarta", dt.datetime(2026, 1, 1, 10), 
                      "customer_address_20260101.csv")]
    assert (None, 8, "two\nlines", None, None, dt.datetime(2026, 1, 1, 10, 0, 0, 500000),
            "customer_address_20260101.csv") in got
    assert {r.file_path: list(r.missing_columns) for r in header_check(files).collect()} == {
        "b/customer_address_20260102.csv": ["province"]}
    report = {r.file_path: (r.rows_read, r.rows_inserted, r.rows_skipped) for r in result.report.collect()}
    assert report["b/customer_address_20260101.csv"] == (1, 0, 1)
    assert report["a/customer_address_20260101.csv"] == (3, 3, 0)
    assert report["b/customer_address_20260103.csv"] == (0, 0, 0)


def test_split_records_are_handed_on_file_by_file():
    """Made-up exports in one batch: what their records take in memory does not grow with the number of files."""
    body = "id,customer_id,address,city,province,created_at\n" + "1,2,a street,b,c,2026-01-01 10:00:00\n" * 5000
    peaks = []
    for files in (10, 80):
        batch = pa.record_batch({"file_path": [f"{i}" for i in range(files)], "body": [body] * files})
        tracemalloc.start()
        sizes = [(len(part), len(part["found"][0])) for part in csv_splitter()(iter([batch]))]
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert sum(n for n, _ in sizes) == files and {rows for _, rows in sizes} == {5001}
    assert peaks[1] < 1.5 * peaks[0]


def test_records_of_a_large_file_are_not_all_held_as_python_strings():
    """A made-up export of 200,000 rows: splitting it takes little more memory in Python than its text."""
    body = "id,customer_id,address,city,province,created_at\n" + "1,2,a street,b,c,2026-01-01 10:00:00\n" * 200_000
    batch = pa.record_batch({"file_path": ["a"], "body": [body]})
    tracemalloc.start()
    sizes = [len(part["found"][0]) for part in csv_splitter()(iter([batch]))]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sizes == [200_001]
    assert peak < 3 * len(body)


def test_header_check_hands_on_each_file_alone(spark, monkeypatch):
    monkeypatch.setattr(landing, "_SPLIT_AT_ONCE", 1)
    files = landed(spark, ODD_EXPORTS).coalesce(1)
    assert [(r.file_path, r.missing_columns) for r in header_check(files).collect()] == [("b/customer_address_20260102.csv", ["province"])]


def test_backfill_hands_on_each_file_alone(spark, warehouse, monkeypatch):
    monkeypatch.setattr(landing, "_SPLIT_AT_ONCE", 1)
    result = ingest_addresses(warehouse, landed(spark, ODD_EXPORTS).coalesce(1), now=NOW)
    expected, _ = py_backfill(py_parse(ODD_EXPORTS)[0], [])
    assert sorted(map(spark_tuple, result.appended.collect()), key=repr) == sorted(map(as_tuple, expected), key=repr)


def test_backfill_of_large_files(spark, warehouse):
    """Made-up exports split in several parts: one loads whole, the other ends inside a quote and loads nothing."""
    body = "id,customer_id,address,city,province,created_at\n" + "".join(f'{i},2,"a\nstreet",b,c,\n' for i in range(12_000))
    files = landed(spark, [("a/customer_address_20260101.csv", body), ("a/customer_address_20260102.csv", body + '7,2,"a')])
    result = ingest_addresses(warehouse, files, now=NOW)
    assert sorted(r.id for r in result.appended.collect()) == list(range(12_000))
    assert [(r.file_path, r.open_quote) for r in result.rejected.collect()] == [("a/customer_address_20260102.csv", True)]


def test_one_day(spark, warehouse):
    files = landed(spark, ODD_EXPORTS)
    day = ingest_addresses(warehouse, files, now=NOW, day=dt.date(2026, 1, 1))
    assert {r.source_file for r in day.appended.collect()} == {"customer_address_20260101.csv"}
    with pytest.raises(NoLandedFiles):
        ingest_addresses(warehouse, files, now=NOW, day=dt.date(2026, 2, 1))
    assert warehouse.read("customer_addresses_raw").count() == day.appended.count()


def test_null_id_rows_are_kept_apart(spark, warehouse):
    # Made-up export: two different rows without ids, loaded twice.
    body = "id,customer_id,address,city,province,created_at\n,1,a,b,c,\n,2,a,b,c,\n"
    files = landed(spark, [("x/customer_address_20260105.csv", body)])
    assert ingest_addresses(warehouse, files, now=NOW).appended.count() == 2
    assert ingest_addresses(warehouse, files, now=NOW).appended.count() == 0
    assert warehouse.read("customer_addresses_raw").count() == 2
