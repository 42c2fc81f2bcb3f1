"""Estimated distinct counts stay within their stated bounds and are exact when small."""

import os

import duckdb
import pytest

from forecourt import jobs
from forecourt.operators.profile import column_profile


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    for r in jobs.raw_column_profile(spark, folder).collect():
        rows, nulls, exact = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE \"{r.column_name}\" IS NULL), count(DISTINCT \"{r.column_name}\") "
            f"FROM read_parquet('{folder}/{r.table_name}.parquet')").fetchone()
        assert (r.rows, r.nulls) == (rows, nulls)
        if exact < 100:
            assert r.approx_distinct == exact
        else:
            assert abs(r.approx_distinct - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_vehicles_per_year_bounds(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    exact = dict(((p, (n, v)) for p, n, v in duckdb.connect().execute(
        f"SELECT strftime(service_date, '%Y'), count(*), count(DISTINCT vin) "
        f"FROM read_parquet('{folder}/after_sales_raw.parquet') GROUP BY 1").fetchall()))
    got = jobs.approx_vehicles_serviced_per_year(spark, folder).collect()
    assert {r.periode for r in got} == set(exact)
    for r in got:
        visits, vehicles = exact[r.periode]
        assert r.visits == visits
        assert r.vehicles == vehicles if vehicles < 100 else abs(r.vehicles - vehicles) <= 0.02 * vehicles


def test_empty_text_is_a_value_and_null_is_not(spark):
    rows = spark.createDataFrame([("", 1.5), ("a", None), ("A", 1.5), (None, None), ("", 2.5)], "t string, d double")
    assert [tuple(r) for r in column_profile(rows, "x").collect()] == [("x", "t", 5, 1, 3), ("x", "d", 5, 2, 2)]
    assert [r.approx_distinct for r in column_profile(rows.limit(0), "x").collect()] == [0, 0]
