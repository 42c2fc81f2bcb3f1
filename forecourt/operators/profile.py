"""Column profiles: exact row and null counts with an estimated distinct count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(value: Column, lg_k: int) -> Column:
    """Aggregate: estimated number of distinct non-null values, text compared exactly.

    A theta sketch of ``2**lg_k`` hashes is exact up to that many values; beyond, its relative
    standard error is about ``1 / 2**(lg_k / 2)``. Sketches leave out empty text, so every value is
    sketched as text behind a prefix.
    """
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), value.cast("string")), lg_k))


def column_profile(df: DataFrame, table_name: str, lg_k: int = 14) -> DataFrame:
    """One row per column, from one scan: ``table_name, column_name, rows, nulls, approx_distinct``."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"nulls{i}"), approx_distinct(F.col(c), lg_k).alias(f"distinct{i}")]
    return df.agg(*aggs).select(F.inline(F.array(*(
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col("rows"),
                 F.col(f"nulls{i}").alias("nulls"), F.col(f"distinct{i}").cast("bigint").alias("approx_distinct"))
        for i, c in enumerate(df.columns)))))


def raw_column_profile(tables: dict[str, DataFrame], lg_k: int = 14) -> DataFrame:
    """Profiles of several tables, stacked in the given order."""
    return reduce(DataFrame.unionByName, (column_profile(df, name, lg_k) for name, df in tables.items()))
