"""Keeping both marts current as records arrive, instead of rebuilding them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from forecourt.functions import period
from forecourt.operators.marts import SALES_SUMMARY_ORDER, finish_activity
from forecourt.operators.quality import flag_orphans, null_safe_on
from forecourt.plans.months import SUMMARY, one_of, store_months, summarise
from forecourt.sources.tables import Warehouse
from forecourt.streaming.common import AFTER_SALES_SCHEMA, SALES_SCHEMA, file_stream, run_to_completion

ARRIVED = "sales_arrived"
COUNTS = "activity_counts"
ACTIVITY_KEYS = ("periode", "vin", "customer_name", "address", "city", "province")


def sales_summary_incremental(wh: Warehouse, sales_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep dm_sales_summary of ``wh`` current as sales rows land in ``sales_dir``.

    Each micro-batch is stored by invoice month. Then only the months it touched are summed up again and replaced. A replayed
    batch replaces its own rows, so a restart from ``checkpoint_dir`` neither loses nor doubles a sale. Returns the
    summary after the stream has caught up.
    """
    wh.create_partitioned(ARRIVED, StructType([*SALES_SCHEMA, StructField("periode", StringType()), StructField("batch", LongType())]), ["periode", "batch"])

    def merge(arrived: DataFrame, batch_id: int) -> None:
        rows = arrived.withColumn("periode", period("invoice_date", "month")).withColumn("batch", F.lit(batch_id).cast("bigint"))
        wh.replace_partitions(ARRIVED, rows.hint("rebalance", "periode"))
        months = [r[0] for r in wh.read(ARRIVED).where(F.col("batch") == batch_id).select("periode").distinct().collect()]
        sales = wh.read(ARRIVED).where(one_of(F.col("periode"), months))
        store_months(wh, summarise(sales.select(*SALES_SCHEMA.names)), months)

    stream = file_stream(wh.spark, sales_dir, SALES_SCHEMA, max_files_per_trigger)
    run_to_completion(stream.writeStream.foreachBatch(merge), checkpoint_dir)
    return wh.read(SUMMARY).select(*SALES_SUMMARY_ORDER, "total").orderBy(*SALES_SUMMARY_ORDER)


def activity_counts(visits: DataFrame, sales_raw: DataFrame, customers_clean: DataFrame,
                    addresses_clean: DataFrame) -> DataFrame:
    """Visits flagged against sales and joined to names and addresses, counted per activity group."""
    flagged = flag_orphans(visits, sales_raw, fan_out=True, before="created_at")
    rows = flagged.select(period("service_date", "year").alias("periode"), "vin", "customer_id", "service_ticket")
    names = customers_clean.select(F.col("id").alias("__cid"), F.col("name").alias("customer_name"))
    addrs = addresses_clean.select(F.col("customer_id").alias("__aid"), "address", "city", "province")
    joined = (rows.join(names, rows["customer_id"] == names["__cid"], "left")
              .join(addrs, rows["customer_id"] == addrs["__aid"], "left"))
    return joined.groupBy(*ACTIVITY_KEYS).agg(F.count("service_ticket").alias("count_service"))


def aftersales_activity_incremental(wh: Warehouse, visits_dir: str, sales_raw: DataFrame, customers_clean: DataFrame, addresses_clean: DataFrame,
                                    checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the counts behind dm_aftersales_activity current as service visits land in ``visits_dir``.

    The group counts live in the streaming aggregation's state (no watermark, so no visit is
    dropped for being late). Each micro-batch's updated groups replace their stored rows, and only the service years they
    belong to are written. Returns the mart after the stream has caught up, in report order.
    """
    columns = [StructField(k, StringType()) for k in ACTIVITY_KEYS[1:]] + [StructField("count_service", LongType()), StructField("periode", StringType())]
    wh.create_partitioned(COUNTS, StructType(columns), ["periode"])

    def merge(updated: DataFrame, batch_id: int) -> None:
        # Stored once, because reading the batch again would compute its state again.
        updated = wh.stage(f"{COUNTS}_updated", updated)
        years = [r[0] for r in updated.select("periode").distinct().collect()]
        old = wh.read(COUNTS).where(one_of(F.col("periode"), years))
        kept = old.join(updated, null_safe_on(old, updated, ACTIVITY_KEYS), "left_anti")
        wh.replace_partitions(COUNTS, kept.unionByName(updated).hint("rebalance", "periode"))

    visits = file_stream(wh.spark, visits_dir, AFTER_SALES_SCHEMA, max_files_per_trigger)
    counts = activity_counts(visits, sales_raw, customers_clean, addresses_clean)
    run_to_completion(counts.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir)
    out = finish_activity(wh.read(COUNTS), with_clock=False)
    return out.orderBy(F.col("periode").asc(), F.col("priority").desc(), F.col("count_service").desc())
