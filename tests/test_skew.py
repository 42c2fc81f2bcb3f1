"""A hot key holding a third of all rows is still counted whole, with the join split by skew handling."""

import datetime as dt

from pyspark.sql import functions as F

from forecourt.operators import clean, marts, quality, reports

T0 = dt.datetime(2025, 1, 1)


def test_hot_fleet_customer(spark):
    # Made-up rows: customer 1 buys one model on one day in a third of all sales.
    n = 30_000
    base = spark.range(n).select(
        F.concat(F.lit("V"), F.col("id").cast("string")).alias("vin"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") + 10).alias("customer_id"),
        F.when(F.col("id") % 3 == 0, F.lit("FLEET")).otherwise(F.lit("CAR")).alias("model"),
        F.lit(dt.date(2025, 1, 2)).alias("invoice_date"),
        F.lit("300.000.000").alias("price"),
        F.lit(T0).cast("timestamp_ntz").alias("created_at"))
    flagged = clean.clean_sales(base.repartition(16))
    counts = {r.is_duplicate_flag: r["count"] for r in flagged.groupBy("is_duplicate_flag").count().collect()}
    assert counts == {1: n // 3, 0: n - n // 3}
    summary = marts.sales_summary(flagged).collect()
    assert [(r.model, r.total) for r in summary] == [("CAR", (n - n // 3) * 300_000_000)]
    visits = spark.range(n).select(
        F.concat(F.lit("T"), F.col("id").cast("string")).alias("service_ticket"),
        F.when(F.col("id") % 3 == 0, F.lit("V0")).otherwise(F.concat(F.lit("X"), F.col("id").cast("string"))).alias("vin"),
        F.lit(1).cast("bigint").alias("customer_id"), F.lit("FLEET").alias("model"),
        F.lit(dt.date(2025, 3, 1)).alias("service_date"), F.lit("PM").alias("service_type"),
        F.lit(T0).cast("timestamp_ntz").alias("created_at"))
    after = clean.clean_after_sales(visits, base)
    assert after.where("vin = 'V0' AND is_orphan_vin = 0").count() == n // 3
    assert after.count() == n


def test_hot_joins_are_split(spark):
    """Half of all visits are of one vehicle and one customer; the final plans split both joins."""
    n = 60_000
    visits = spark.range(n).select(
        F.concat(F.lit("ticket-"), F.sha2(F.col("id").cast("string"), 256)).alias("service_ticket"),
        F.when(F.col("id") % 2 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("V"), F.col("id") % 9000)).alias("vin"),
        F.when(F.col("id") % 2 == 0, F.lit(1)).otherwise(F.col("id") % 9000).cast("bigint").alias("customer_id"),
        F.lit("M").alias("model"), F.lit(dt.date(2025, 3, 1)).alias("service_date"), F.lit("PM").alias("service_type"),
        F.lit(T0).cast("timestamp_ntz").alias("created_at"))
    sold = spark.range(9000).select(F.when(F.col("id") == 0, F.lit("HOT")).otherwise(F.concat(F.lit("V"), F.col("id"))).alias("vin"))
    wanted = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.shuffle.partitions": "16"}
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        flagged = quality.flag_orphans(visits.repartition(16), sold)
        assert flagged.collect() and "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
        days = sold.select("vin", F.lit(dt.date(2026, 1, 1)).alias("invoice_date"))
        early = reports.services_before_sale(visits.repartition(16), days)
        assert len(early.collect()) == n and "skew=true" in early._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
