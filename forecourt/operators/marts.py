"""The two report marts and their previews."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import join_text, period, price_class, priority

SALES_SUMMARY_ORDER = ("periode", "class", "model")


def _clock(now: _dt.datetime | None) -> Column:
    if now is None:
        return F.localtimestamp().cast("timestamp_ntz")
    return F.lit(now.replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz")


def sales_summary(sales_clean: DataFrame, now: _dt.datetime | None = None, ordered: bool = True) -> DataFrame:
    """dm_sales_summary: revenue per month, price class and model, without duplicate groups.

    Every sale of a duplicate group is left out. Each sale is classed by its own price
    before summing; ``total`` is the sum of the group's non-null prices (null when none).
    """
    out = (sales_clean.where(F.col("is_duplicate_flag") == 0)
           .select(period("invoice_date", "month").alias("periode"), price_class("price").alias("class"),
                   "model", "price")
           .groupBy("periode", "class", "model")
           .agg(F.sum("price").alias("total"))
           .withColumn("updated_at", _clock(now)))
    return out.orderBy(*SALES_SUMMARY_ORDER) if ordered else out


def visit_counts(after_sales_clean: DataFrame) -> DataFrame:
    """``(periode, vin, customer_id, visits)``: non-null tickets per service year, vehicle and owner.

    Counting distributes over the later name and address joins, so aggregating visits first
    makes those joins ship one row per (year, vehicle, owner) instead of one per visit.
    """
    return (after_sales_clean
            .select(period("service_date", "year").alias("periode"), "vin", "customer_id", "service_ticket")
            .groupBy("periode", "vin", "customer_id")
            .agg(F.count("service_ticket").alias("visits")))


def activity_groups(visits: DataFrame, customers_clean: DataFrame, addresses_clean: DataFrame) -> DataFrame:
    """Join visit counts to the owner's name and every address row of the owner, then regroup.

    Groups are (periode, vin, name, address, city, province), exact text, nulls together:
    identical address rows merge and add up, different ones give separate rows each with the
    full count.
    """
    names = customers_clean.where(F.col("id").isNotNull()).select(F.col("id").alias("__cid"), F.col("name").alias("customer_name"))
    addrs = addresses_clean.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("__aid"), "address", "city", "province")
    joined = (visits.join(names, visits["customer_id"].eqNullSafe(names["__cid"]), "left")
              .join(addrs, visits["customer_id"].eqNullSafe(addrs["__aid"]), "left"))
    return (joined.groupBy("periode", "vin", "customer_name", "address", "city", "province")
            .agg(F.sum("visits").alias("count_service")))


def finish_activity(groups: DataFrame, now: _dt.datetime | None = None, fallback: str | None = None,
                    with_clock: bool = True) -> DataFrame:
    """Label the address, band the priority and stamp the run clock."""
    cols = [
        "periode", "vin", "customer_name",
        join_text(["address", "city", "province"], fallback=fallback).alias("address"),
        F.col("count_service").cast("int").alias("count_service"),
        priority("count_service").alias("priority"),
    ]
    if with_clock:
        cols.append(_clock(now).alias("updated_at"))
    return groups.select(*cols)


def aftersales_activity(after_sales_clean: DataFrame, customers_clean: DataFrame, addresses_clean: DataFrame,
                        now: _dt.datetime | None = None, fallback: str | None = None,
                        ordered: bool = True) -> DataFrame:
    """dm_aftersales_activity: service visits per year, vehicle, customer name and address.

    ``count_service`` counts non-null tickets (the orphan join's repeats included);
    ``priority`` is HIGH above 10, MED from 5 to 10, else LOW. With ``fallback`` (for example
    ``"No address on file"``) an empty address label is replaced by it.
    """
    groups = activity_groups(visit_counts(after_sales_clean), customers_clean, addresses_clean)
    out = finish_activity(groups, now, fallback)
    if ordered:
        out = out.orderBy(F.col("periode").asc(), F.col("priority").desc(), F.col("count_service").desc())
    return out


def preview(df: DataFrame, order: list[Column], n: int = 10, position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order``, numbered from 1 in column ``position``.

    The top ``n`` is taken per partition and merged (no global sort); the numbering window
    then runs over at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select(position, *[c for c in df.columns]).orderBy(position)


def sales_summary_preview(summary: DataFrame, n: int = 10) -> DataFrame:
    """First rows of the sales summary in report order (periode, class, model)."""
    return preview(summary.select("periode", "class", "model", "total"),
                   [F.col(c).asc_nulls_first() for c in SALES_SUMMARY_ORDER], n)


def aftersales_activity_preview(activity: DataFrame, n: int = 10) -> DataFrame:
    """First rows of the activity mart in report order, ties broken by vin, name and address."""
    order = [F.col("periode").asc_nulls_first(), F.col("priority").desc_nulls_last(),
             F.col("count_service").desc_nulls_last(), F.col("vin").asc_nulls_first(),
             F.col("customer_name").asc_nulls_first(), F.col("address").asc_nulls_first()]
    return preview(activity.select("periode", "vin", "customer_name", "address", "count_service", "priority"),
                   order, n)

