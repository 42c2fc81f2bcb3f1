"""The sales summary kept by month, so that new entries rewrite only the months they touch.

Sales are duplicates of each other only on the same invoice day, so a month's lines follow from that month's sales alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from forecourt.functions import period
from forecourt.operators import clean, marts
from forecourt.sources.tables import Warehouse

SUMMARY = "dm_sales_summary"
KEYS = ("periode", "class", "model")
SUMMARY_SCHEMA = StructType([StructField("class", StringType()), StructField("model", StringType()), StructField("total", LongType()),
                             StructField("updated_at", TimestampNTZType()), StructField("periode", StringType())])


def one_of(column: Column, months: Sequence[str | None]) -> Column:
    """Whether a month is one of ``months``, null being a month of its own."""
    known = column.isin([m for m in months if m is not None])
    return column.isNull() | F.coalesce(known, F.lit(False)) if None in months else F.coalesce(known, F.lit(False))


def months_of(sales: DataFrame) -> list[str | None]:
    """The invoice months of ``sales``; one value per month reaches the driver."""
    return [r[0] for r in sales.select(period("invoice_date", "month")).distinct().collect()]


def summarise(sales_raw: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """The summary lines of raw sales, see :func:`forecourt.operators.marts.sales_summary`."""
    return marts.sales_summary(clean.clean_sales(sales_raw), now, ordered=False)


def store_months(wh: Warehouse, lines: DataFrame, months: Sequence[str | None]) -> None:
    """Let ``lines`` be the stored summary of ``months``. Months without lines vanish, all others stay as they are."""
    wh.create_partitioned(SUMMARY, SUMMARY_SCHEMA, ["periode"])
    lines = wh.stage(f"{SUMMARY}_months", lines.hint("rebalance", "periode"))
    left = {r[0] for r in lines.select("periode").distinct().collect()}
    wh.replace_partitions(SUMMARY, lines)
    wh.drop_partitions(SUMMARY, "periode", [m for m in months if m not in left])


def line_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """``periode, class, model, change, old_total, new_total`` of each line that was added, removed or has another total."""
    a = old.select(*KEYS, F.col("total").alias("old_total"), F.lit(True).alias("was"))
    b = new.select(*(F.col(k).alias(f"new_{k}") for k in KEYS), F.col("total").alias("new_total"), F.lit(True).alias("is"))
    same = F.lit(True)
    for k in KEYS:
        same = same & F.col(k).eqNullSafe(F.col(f"new_{k}"))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").otherwise("changed")
    found = a.join(b, same, "full").where("was is null or is is null or not (old_total <=> new_total)")
    return found.select(*(F.when(F.col("is").isNull(), F.col(k)).otherwise(F.col(f"new_{k}")).alias(k) for k in KEYS),
                        change.alias("change"), "old_total", "new_total")


def revise_summary(wh: Warehouse, sales_raw: DataFrame, since: dt.datetime, now: dt.datetime | None = None) -> DataFrame:
    """Bring the stored summary up to date with the sales entered from ``since`` on, and return the changed lines.

    Only months with new entries are read again, and only those with a changed line are written. Rows of all other months keep their ``updated_at``.
    A late entry can also lower or remove a line, since it can make an earlier sale a duplicate.
    """
    entered = F.coalesce(F.col("created_at") >= F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz"), F.lit(False))
    touched = months_of(sales_raw.where(entered))
    sales = sales_raw.where(one_of(period("invoice_date", "month"), touched))
    lines = wh.stage(f"{SUMMARY}_new", summarise(sales, now))
    changes = wh.stage(f"{SUMMARY}_changes", line_changes(summarise(sales.where(~entered)), lines))
    changed = [r[0] for r in changes.select("periode").distinct().collect()]
    store_months(wh, lines.where(one_of(F.col("periode"), changed)), changed)
    return changes
