"""The life of vehicles after their sale, and vehicle numbers that fail to match."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import period, strip_text
from forecourt.operators.reports import sold_vin_set


def service_retention(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """How many of the vehicles first sold in a year came in for service in that and each later year.

    ``sale_year, service_year, sold, serviced, share``, for the years in which any came. Vehicles without an invoice date are left out. Both tables
    are brought to one row per vehicle, or vehicle and year, before they meet, so repeated entries change nothing.
    """
    first = (sales_raw.where("vin is not null").groupBy("vin").agg(F.min("invoice_date").alias("day"))
             .where("day is not null").select("vin", period("day", "year").alias("sale_year")))
    visited = after_sales_raw.select("vin", period("service_date", "year").alias("service_year")).where("vin is not null and service_year is not null").distinct()
    sold = first.groupBy("sale_year").agg(F.count("*").alias("sold"))
    serviced = (first.join(visited, "vin").where("service_year >= sale_year").groupBy("sale_year", "service_year").agg(F.count("*").alias("serviced")))
    return serviced.join(sold, "sale_year").select("sale_year", "service_year", "sold", "serviced", (F.col("serviced") / F.col("sold")).alias("share"))


def orphan_vin_matches(after_sales_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Serviced vehicle numbers that were never sold as written, with the sold ones that differ only in case or surrounding white space.

    ``vin, sold_vin, visits``, one row per pair. Only distinct numbers are compared.
    """
    def plain(vin: str):
        return F.upper(strip_text(vin))

    sold = sold_vin_set(sales_raw)
    serviced = after_sales_raw.where("vin is not null").groupBy("vin").agg(F.count("*").alias("visits"))
    orphans = serviced.join(sold, "vin", "left_anti").withColumn("plain", plain("vin")).where("plain <> ''")
    return orphans.join(sold.select(F.col("vin").alias("sold_vin"), plain("vin").alias("plain")), "plain").select("vin", "sold_vin", "visits")


def vehicle_timeline(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Each vehicle's sales and service visits in order, with its owner at the time.

    ``vin, position, event, event_date, customer_id, service_ticket, owner_id, days_since_previous``. Repeated entries are one event. Events are in the order of their
    day, sales before services, then by ticket and customer, nulls first. The owner is the buyer of the last sale so far, null if it names none.
    """
    sold = sales_raw.select("vin", F.lit("sale").alias("event"), F.col("invoice_date").alias("event_date"), "customer_id", F.lit(None).cast("string").alias("service_ticket"))
    serviced = after_sales_raw.select("vin", F.lit("service").alias("event"), F.col("service_date").alias("event_date"), "customer_id", "service_ticket")
    events = sold.union(serviced).where("vin is not null").distinct()
    # "sale" sorts before "service".
    in_order = Window.partitionBy("vin").orderBy("event_date", "event", "service_ticket", "customer_id")
    buyer = F.last(F.when(F.col("event") == "sale", F.struct("customer_id")), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    return events.select(
        "vin", F.row_number().over(in_order).alias("position"), "event", "event_date", "customer_id", "service_ticket",
        buyer["customer_id"].alias("owner_id"), F.date_diff("event_date", F.lag("event_date").over(in_order)).alias("days_since_previous"))


def _visit_history(sales_raw: DataFrame, after_sales_raw: DataFrame, day: Column, known: Column, until: Column) -> DataFrame:
    """``vin, years, days, returned`` of every vehicle sold before ``day``: years since its first sale, days with a visit, and whether it came in the year from ``day``.

    Sales and earlier visits count if entered before ``day``; visits of that year if ``until`` holds.
    """
    year_later = F.add_months(day, 12)
    sold = (sales_raw.where(F.col("vin").isNotNull() & known & (F.col("invoice_date") < day))
            .groupBy("vin").agg((F.date_diff(day, F.min("invoice_date")) / 365.25).alias("years")))
    came = F.col("service_date")
    visits = after_sales_raw.where("vin is not null").groupBy("vin").agg(
        F.count_distinct(F.when(known & (came < day), came)).alias("days"),
        F.max(F.when(until & (came >= day) & (came < year_later), 1)).alias("returned"))
    return (sold.join(visits, "vin", "left")
            .select("vin", "years", F.coalesce("days", F.lit(0)).alias("days"), F.coalesce("returned", F.lit(0)).alias("returned")))


def _return_chance(years: Column, days: Column, shape: Column, rate: Column) -> Column:
    """Chance of at least one visit in the next year, if vehicles differ in how often they come in by a gamma distribution of ``shape`` and ``rate``."""
    return 1 - F.pow((rate + years) / (rate + years + 1), shape + days)


def service_return_scores(sales_raw: DataFrame, after_sales_raw: DataFrame, day: dt.date) -> DataFrame:
    """How likely each vehicle sold before ``day`` is to come in for service in the year from ``day``: ``vin, score, returned``.

    A vehicle that came often in few years is likelier to return than one that came as often in many. How much a vehicle's own past counts against that of all others is
    learned from the year before ``day``: of the shapes and rates tried, those that would have predicted that year's returns best. Only sales and visits that
    took place and were entered before ``day`` bear on a score. ``returned`` tells afterwards whether the vehicle came (1) or not (0).
    """
    today, entered = F.lit(day), F.col("created_at")
    before, year_ago = entered < today.cast("timestamp_ntz"), F.add_months(today, -12)
    past = _visit_history(sales_raw, after_sales_raw, year_ago, entered < year_ago.cast("timestamp_ntz"), before)
    # Vehicles alike to a tenth of a year count as one row for all pairs of shape and rate.
    alike = past.groupBy(F.round("years", 1).alias("years"), "days").agg(F.count("*").alias("sold"), F.sum("returned").alias("came"))
    steps = F.transform(F.sequence(F.lit(1), F.lit(30)), lambda i: i / 10)
    tried = alike.withColumn("shape", F.explode(steps)).withColumn("rate", F.explode(steps))
    chance = _return_chance(F.col("years"), F.col("days"), F.col("shape"), F.col("rate"))
    errors = tried.groupBy("shape", "rate").agg(F.round(F.sum(F.col("sold") * chance * chance - 2 * F.col("came") * chance), 6).alias("error"))
    best = errors.agg(F.min_by(F.struct("shape", "rate"), F.struct("error", "shape", "rate")).alias("best")).first()["best"]
    shape, rate = best or (0.5, 0.5)
    now = _visit_history(sales_raw, after_sales_raw, today, before, F.lit(True))
    return now.select("vin", _return_chance(F.col("years"), F.col("days"), F.lit(shape), F.lit(rate)).alias("score"), "returned")
