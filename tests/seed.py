"""A small dealer scenario, made up for the tests; each row is there for a rule."""

import datetime as dt

from pyspark.sql import SparkSession

from forecourt.sources.landing import ADDRESS_SCHEMA, LANDED_FILE_SCHEMA
from forecourt.streaming.common import AFTER_SALES_SCHEMA, SALES_SCHEMA

NOON = dt.datetime(2024, 6, 1, 12, 0, 0)


def customers(spark: SparkSession):
    rows = [(11, "Wayan", "1991-02-03"), (12, "CV Roda Tiga", None), (13, "Sri", "7/8/1985"), (14, "Made", "1900-01-01"),
            (15, "pt Laut Biru", "unknown"), (16, None, "30/11/1979")]
    return spark.createDataFrame([(*r, NOON) for r in rows], "id bigint, name string, dob string, created_at timestamp_ntz")


def sales(spark: SparkSession):
    d = dt.date
    rows = [("A1", 11, "KIJANG", d(2024, 1, 5), "250.000.000"),     # on a boundary
            ("A2", 12, "KIJANG", d(2024, 1, 9), "120.000.000"),
            ("A3", 12, "PICKUP", d(2024, 1, 9), "99.000.000"),      # below every class
            ("A4", 13, "SEDAN", d(2024, 2, 1), "TBD"),
            ("A5", 13, "SEDAN", d(2024, 2, 2), "700.000.000"),
            ("A5", 15, "SEDAN", d(2026, 2, 2), "300.000.000"),      # the same vehicle, sold again
            ("A6", 14, "SEDAN", d(2024, 3, 3), "300.000.000"),      # entered twice
            ("A6", 14, "SEDAN", d(2024, 3, 3), "300.000.000"),
            (None, 16, "SEDAN", d(2024, 3, 4), None)]
    return spark.createDataFrame([(*r, NOON) for r in rows], SALES_SCHEMA)


def services(spark: SparkSession):
    """A1 comes eleven times, A2 five times, A5 once, and one vehicle was never sold here."""
    d = dt.date
    rows = [(f"T1-{i}", "A1", 11, "KIJANG", d(2025, 1, 1 + i), "PM") for i in range(11)]
    rows += [(f"T2-{i}", "A2", 12, "KIJANG", d(2025, 2, 1 + i), "GR") for i in range(5)]
    rows += [("T5", "A5", 13, "SEDAN", d(2025, 3, 1), "BP"), ("T9", "Z9", 99, "SEDAN", d(2025, 4, 1), "XX"),
             ("T0", None, None, None, d(2024, 4, 1), None)]
    return spark.createDataFrame([(*r, NOON) for r in rows], AFTER_SALES_SCHEMA)


EXPORT = (
    "id,customer_id,address,city,province,created_at\n"
    '1,11," Gang Melati 4, Blok B ",jakarta timur,dki jakarta,2024-06-01 08:00:00.000\n'
    "2,12,Pasar Lama 8,DENPASAR SELATAN,BALI,2024-06-01 08:00:00.000\n"
    "3,12,Pasar Baru 9,NA,BALI,2024-06-01 08:00:00.000\n"
)


def landed(spark: SparkSession, files):
    """Landed files from ``[(path, body), ...]``."""
    return spark.createDataFrame([(p, NOON, b) for p, b in files], LANDED_FILE_SCHEMA)


def export_files(spark: SparkSession):
    return landed(spark, [("east/customer_address_20240601.csv", EXPORT)])


def empty_addresses(spark: SparkSession):
    return spark.createDataFrame([], ADDRESS_SCHEMA)
