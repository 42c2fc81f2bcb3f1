"""Every job that has reference SQL returns exactly the rows DuckDB computes from it."""

import decimal
import os

import duckdb
import pytest

from forecourt import jobs
from forecourt.reference_sql import reference_sql, sql_names

TABLES = ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses_raw", "address_files")
JOBS = [n for n in sql_names() if hasattr(jobs, n)]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, source, name):
    folder, con = source
    expected = _rows(con.execute(reference_sql([name])[name]).fetchall())
    got = _rows(getattr(jobs, name)(spark, folder).collect())
    assert got == expected


def test_report_order(spark, source):
    folder, _ = source
    summary = [(r.periode, r["class"], r.model) for r in jobs.sales_summary(spark, folder).collect()]
    key = [tuple((v is not None, v) for v in row) for row in summary]
    assert key == sorted(key)
    activity = jobs.aftersales_activity(spark, folder).collect()
    prio = {"MED": 0, "LOW": 1, "HIGH": 2}
    key = [((r.periode is not None, r.periode), prio[r.priority], -r.count_service) for r in activity]
    assert key == sorted(key)
