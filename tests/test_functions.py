"""Column functions on small rows built here, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions import (canonicalize, classify_prefix, join_text, null_sentinels, parse_amount, parse_date,
                                 parse_date_lenient, parse_timestamp, period, price_class, priority, sentence_case,
                                 strip_text, title_case)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, fn, dtype="string"):
    return [r[0] for r in one_col(spark, values, dtype).select(fn(F.col("v"))).collect()]


def test_strip_and_title_case(spark):
    values = ["\ttoli-toli\t", "  d.i. YOGYA\n", "blok 3a ", "DKI JAKARTA", "", None]
    got = apply(spark, values, lambda c: title_case(strip_text(c)))
    assert got == ["Toli-Toli", "D.I. Yogya", "Blok 3A", "Dki Jakarta", "", None]


def test_strip_matches_python(spark):
    values = ["\x1c a \x1f", "　b ", " c\r\n", "d"]
    assert apply(spark, values, strip_text) == [v.strip() for v in values]


def test_canonicalize_city_sentence_fallback(spark):
    values = ["jakarta timur", "Kota Bandung", "toli-toli", "", None, " Jakarta Pusat"]
    got = apply(spark, values, lambda c: canonicalize(c, rules.CITY_CANON))
    assert got == ["Jakarta Timur", "Kota bandung", "Toli-toli", "", None, " jakarta pusat"]


def test_canonicalize_province_title_fallback(spark):
    values = ["dki jakarta", "jawa BARAT", "d.i. yogyakarta", "KOTA BANDUNG"]
    got = apply(spark, values, lambda c: canonicalize(c, rules.PROVINCE_CANON, title_case))
    assert got == ["DKI Jakarta", "Jawa Barat", "D.I. Yogyakarta", "Kota Bandung"]


def test_sentence_case(spark):
    assert apply(spark, ["kOTA bANDUNG", "x", ""], sentence_case) == ["Kota bandung", "X", ""]


def test_strict_dates(spark):
    values = ["1998-08-04", "1980/11/15", "14/01/1995", "1900-01-01", "01/01/1900", "2020-1-5", "02/25/1990",
              "2023-02-30", "31/02/1990", " 1998-08-04", "1998-08-04\n", "unknown", None]
    got = apply(spark, values, lambda c: parse_date(null_sentinels(c, rules.DOB_SENTINELS)))
    d = dt.date
    assert got == [d(1998, 8, 4), d(1980, 11, 15), d(1995, 1, 14), None, d(1900, 1, 1), None, None,
                   None, None, None, None, None, None]


def test_lenient_dates(spark):
    values = ["17/02/1993", "02/25/1990", "3 Feb 1990", "1997-03-09", "01/01/1900", "31/02/1990", "unknown",
              "2020-1-5", " 9 Mar 1991 ", "Mar 9, 1991", "9 march 1991", "19900225", "5.1.2020", "1900-01-01",
              "   ", None]
    got = apply(spark, values, lambda c: parse_date_lenient(c, rules.DOB_SENTINELS))
    d = dt.date
    assert got == [d(1993, 2, 17), d(1990, 2, 25), d(1990, 2, 3), d(1997, 3, 9), d(1900, 1, 1), None, None,
                   d(2020, 1, 5), d(1991, 3, 9), d(1991, 3, 9), d(1991, 3, 9), d(1990, 2, 25), d(2020, 1, 5),
                   None, None, None]


def test_lenient_dates_year_first_swap(spark):
    values = ["1997-03-09", "1983/10/21", "1998-08-04", "2021-30-02", "17/02/1993"]
    got = apply(spark, values, lambda c: parse_date_lenient(c, rules.DOB_SENTINELS, swap_year_first=True))
    d = dt.date
    assert got == [d(1997, 9, 3), d(1983, 10, 21), d(1998, 4, 8), None, d(1993, 2, 17)]


@pytest.mark.parametrize("chars,strip,expected", [
    (rules.GROUP_CHARS_SQL, "spaces", [412000000, -5000000, None, None, None, None, None, 7, None, 412000000, None]),
    (rules.GROUP_CHARS_PYTHON, "whitespace", [412000000, -5000000, 412000000, 100000, None, None, None, 7, None,
                                              412000000, 412000000]),
])
def test_parse_amount(spark, chars, strip, expected):
    values = ["412.000.000", "-5.000.000", "412,000,000", "1.000,00", "Rp 1.000", "", "nego", "7", None,
              " 412.000.000 ", "\t412.000.000"]
    assert apply(spark, values, lambda c: parse_amount(c, chars, strip)) == expected


def test_price_and_priority_bands(spark):
    prices = [99999999, 100000000, 249999999, 250000000, 399999999, 400000000, -1000, None]
    assert apply(spark, prices, price_class, "bigint") == ["UNKNOWN", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH",
                                                           "UNKNOWN", "UNKNOWN"]
    assert apply(spark, [0, 4, 5, 10, 11], priority, "bigint") == ["LOW", "LOW", "MED", "MED", "HIGH"]


def test_company_prefix(spark):
    names = ["cv maju", "Koperasi Tani", "PT. Maju", "  PT Maju", "Pt Black Bird", "UD", None]
    assert apply(spark, names, lambda c: classify_prefix(c, rules.COMPANY_PREFIXES_SQL)) == [
        "COMPANY", "INDIVIDUAL", "INDIVIDUAL", "INDIVIDUAL", "COMPANY", "INDIVIDUAL", "INDIVIDUAL"]
    assert apply(spark, names, lambda c: classify_prefix(c, rules.COMPANY_PREFIXES_PYTHON))[:2] == ["COMPANY",
                                                                                                   "COMPANY"]


def test_join_text(spark):
    df = spark.createDataFrame([("a", None, "c"), (None, None, None), ("", "", "")], "a string, b string, c string")
    assert [r[0] for r in df.select(join_text(["a", "b", "c"])).collect()] == ["a, c", "", ", , "]
    assert [r[0] for r in df.select(join_text(["a", "b", "c"], fallback="none")).collect()] == ["a, c", "none", ", , "]


def test_period_and_timestamp(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 1),)], "d date")
    assert df.select(period("d", "month"), period("d", "year")).first() == ("2025-03", "2025")
    values = ["2025-07-09 18:05:20.864", "2025-07-09 18:05:20", "2025-02-30 01:00:00", "2025-07-09", "", None]
    got = apply(spark, values, parse_timestamp)
    assert got == [dt.datetime(2025, 7, 9, 18, 5, 20, 864000), dt.datetime(2025, 7, 9, 18, 5, 20), None, None,
                   None, None]
