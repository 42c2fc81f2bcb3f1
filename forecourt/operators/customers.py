"""What is known of each customer: addresses over time, purchases and workshop visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import join_text, period

ADDRESS = ("address", "city", "province")


def address_periods(addresses_clean: DataFrame) -> DataFrame:
    """From when to when each address of a customer was in force: ``customer_id, address, city, province, valid_from, valid_to``.

    Of a customer's rows with one ``created_at`` that with the greatest id counts, ties going to the smallest address, city and province (nulls lowest). Its address holds
    until the next time. Successive times with the same address are one period. An unknown time comes first, as a null ``valid_from``; ``valid_to`` is null in
    the last period, which every customer has.
    """
    # Greatest id first, null last; the complement reverses the order without overflow.
    choice = F.struct(F.col("id").isNull().alias("no_id"), F.bitwise_not("id").alias("id"), *ADDRESS)
    times = (addresses_clean.where("customer_id is not null").groupBy("customer_id", "created_at").agg(F.min(choice).alias("row"))
             .select("customer_id", F.col("created_at").alias("valid_from"), F.struct(*(f"row.{c}" for c in ADDRESS)).alias("place")))
    in_order = Window.partitionBy("customer_id").orderBy("valid_from")
    starts = times.withColumn("before", F.lag("place").over(in_order)).where(~F.col("place").eqNullSafe(F.col("before")))
    return starts.select("customer_id", "place.*", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"))


def customer_overview(customers_clean: DataFrame, sales_clean: DataFrame, after_sales_raw: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per customer: ``id, name, customer_type, address, vehicles, total, visits, last_visit``.

    ``address`` is the current one of ``periods`` (see :func:`address_periods`): its known parts joined, or null without any. ``total`` sums the known prices of the customer's
    sales outside duplicate groups. Vehicles and service tickets count once each, however often they were entered. Every source is brought to one row per
    customer before it is joined, so none multiplies another.
    """
    current = periods.where("valid_to is null").select("customer_id", join_text(ADDRESS).alias("address"))
    bought = sales_clean.groupBy("customer_id").agg(
        F.count_distinct("vin").alias("vehicles"), F.sum(F.when(F.col("is_duplicate_flag") == 0, F.col("price"))).alias("total"))
    serviced = after_sales_raw.groupBy("customer_id").agg(
        F.count_distinct("service_ticket").alias("visits"), F.max("service_date").alias("last_visit"))
    found = customers_clean.select(F.col("id").alias("customer_id"), "name", "customer_type")
    for part in (current, bought, serviced):
        found = found.join(part, "customer_id", "left")
    return found.select(F.col("customer_id").alias("id"), "name", "customer_type", "address", F.coalesce("vehicles", F.lit(0)).alias("vehicles"), "total",
                        F.coalesce("visits", F.lit(0)).alias("visits"), "last_visit")


def regional_service_demand(after_sales_raw: DataFrame, periods: DataFrame) -> DataFrame:
    """Service tickets and vehicles per year and place: ``periode, province, city, visits, vehicles``.

    A visit counts where its customer lived on that day by ``periods`` (see :func:`address_periods`). The first address also stands for the time before it, the last one for visits without
    a date; visits of customers without an address have no place. Since the periods of a customer follow one another without overlap, a visit meets one of them at most.
    """
    first = F.row_number().over(Window.partitionBy("customer_id").orderBy("valid_from")) == 1
    lived = periods.select(F.col("customer_id").alias("resident"), "province", "city", F.when(~first, F.col("valid_from").cast("date")).alias("since"),
                           F.col("valid_to").cast("date").alias("until"))
    day = F.col("service_date")
    # Null-safe, so that the visits of a customer with very many can be split.
    there = (F.col("customer_id").eqNullSafe(F.col("resident")) & (F.col("since").isNull() | day.isNull() | (F.col("since") <= day))
             & (F.col("until").isNull() | (day < F.col("until"))))
    return (after_sales_raw.join(lived, there, "left").groupBy(period("service_date", "year").alias("periode"), "province", "city")
            .agg(F.count_distinct("service_ticket").alias("visits"), F.count_distinct("vin").alias("vehicles")))
