"""Data-quality reports over raw and clean tables. Each returns a DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions import period, price_class, priority, strip_text
from forecourt.operators.marts import visit_counts
from forecourt.operators.profile import approx_distinct

# A well-formed vehicle identification number: 17 characters, digits and upper-case
# letters except I, O and Q.
VIN_PATTERN = r"^[A-HJ-NPR-Z0-9]{17}\z"


def value_counts(df: DataFrame, col: str, count_name: str = "count") -> DataFrame:
    """Frequency of each value (null is one value), most frequent first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias(count_name)).orderBy(F.desc(count_name), F.col(col))


def customer_type_breakdown(customers_clean: DataFrame) -> DataFrame:
    """Customers per customer type, most frequent first."""
    return value_counts(customers_clean, "customer_type", "customers")


def city_value_counts(addresses_clean: DataFrame) -> DataFrame:
    """Address rows per cleaned city, most frequent first."""
    return value_counts(addresses_clean, "city", "addresses")


def duplicate_sales_report(sales_clean: DataFrame) -> DataFrame:
    """Every sale flagged as part of a duplicate group, with the fields needed to resolve it."""
    return (sales_clean.where(F.col("is_duplicate_flag") == 1)
            .select("vin", "customer_id", "model", "invoice_date", "price"))


def orphan_service_report(after_sales_clean: DataFrame) -> DataFrame:
    """Service visits whose vehicle does not appear in sales."""
    return (after_sales_clean.where(F.col("is_orphan_vin") == 1)
            .select("service_ticket", "vin", "customer_id", "model"))


def sold_vin_set(sales_raw: DataFrame) -> DataFrame:
    """Distinct non-null vins of sales, exact text: the reference set for orphan checks."""
    return sales_raw.select("vin").where(F.col("vin").isNotNull()).distinct()


def resold_vin_report(sales_raw: DataFrame) -> DataFrame:
    """Vins with two or more sales rows, with buyer count and first and last invoice day."""
    return (sales_raw.where(F.col("vin").isNotNull()).groupBy("vin")
            .agg(F.count(F.lit(1)).alias("sales"), F.count_distinct("customer_id").alias("buyers"),
                 F.min("invoice_date").alias("first_invoice_date"),
                 F.max("invoice_date").alias("last_invoice_date"))
            .where(F.col("sales") >= 2))


def model_case_variants(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Model names written in more than one way across sales and service rows.

    Spellings are first counted per raw value (map-side), so the per-key step only sees
    distinct spellings.
    """
    models = sales_raw.select("model").unionAll(after_sales_raw.select("model")).where(F.col("model").isNotNull())
    per_spelling = models.groupBy("model").agg(F.count(F.lit(1)).alias("n"))
    return (per_spelling.withColumn("model_key", F.upper(strip_text("model")))
            .groupBy("model_key")
            .agg(F.count(F.lit(1)).alias("spellings"), F.sort_array(F.collect_list("model")).alias("variants"),
                 F.sum("n").alias("rows"))
            .where(F.col("spellings") >= 2)
            .select("model_key", "variants", "rows"))


def customers_without_address(customers_raw: DataFrame, addresses_raw: DataFrame) -> DataFrame:
    """Customers with no landed address row (an anti join on customer id)."""
    has = addresses_raw.select(F.col("customer_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return customers_raw.select("id", "name").join(has, "id", "left_anti")


def price_class_distribution(sales_clean: DataFrame) -> DataFrame:
    """Sales per price class before duplicates are removed, with the flagged share."""
    return (sales_clean.groupBy(price_class("price").alias("class"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("is_duplicate_flag").cast("bigint").alias("flagged")))


def priority_distribution(after_sales_clean: DataFrame) -> DataFrame:
    """Year-vehicle service groups per priority band, before the address join."""
    per_vehicle = (visit_counts(after_sales_clean).groupBy("periode", "vin")
                   .agg(F.sum("visits").alias("visits")))
    return (per_vehicle.groupBy(priority("visits").alias("priority"))
            .agg(F.count(F.lit(1)).alias("groups"), F.sum("visits").cast("bigint").alias("visits")))


def customer_multi_address(addresses_clean: DataFrame) -> DataFrame:
    """Customers holding two or more distinct (address, city, province) triples."""
    per_triple = (addresses_clean.where(F.col("customer_id").isNotNull())
                  .groupBy("customer_id", "address", "city", "province").agg(F.count(F.lit(1)).alias("n")))
    return (per_triple.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("addresses"), F.sum("n").alias("rows"))
            .where(F.col("addresses") >= 2))


def duplicate_service_tickets(after_sales_raw: DataFrame) -> DataFrame:
    """Tickets recorded more than once, as exact repeats or corrected versions."""
    cols = after_sales_raw.columns
    per_version = (after_sales_raw.where(F.col("service_ticket").isNotNull())
                   .groupBy(*cols).agg(F.count(F.lit(1)).alias("n")))
    return (per_version.groupBy("service_ticket")
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"),
                 F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))
            .where(F.col("rows") >= 2))


def invalid_service_types(after_sales_raw: DataFrame) -> DataFrame:
    """Visits per service type value that is not a known code (null included)."""
    bad = after_sales_raw.where(~F.col("service_type").isin(list(rules.SERVICE_TYPES))
                                | F.col("service_type").isNull())
    return bad.groupBy("service_type").agg(F.count(F.lit(1)).alias("rows"))


def unknown_customer_references(customers_raw: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, rows whose customer_id is null and rows whose customer_id matches no customer."""
    ids = customers_raw.select(F.col("id").alias("__cid")).where(F.col("__cid").isNotNull())
    parts = []
    for order, (name, df) in enumerate(tables.items()):
        per_id = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        joined = per_id.join(ids, per_id["customer_id"] == ids["__cid"], "left")
        counts = joined.agg(
            F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n"))), F.lit(0)).alias("null"),
            F.coalesce(F.sum(F.when(F.col("customer_id").isNotNull() & F.col("__cid").isNull(), F.col("n"))),
                       F.lit(0)).alias("unknown"))
        parts.append(counts.select(F.lit(order).alias("__o"), F.lit(name).alias("table_name"),
                                   F.inline(F.array(F.struct(F.lit("null").alias("reason"), F.col("null").alias("rows")),
                                                    F.struct(F.lit("unknown").alias("reason"),
                                                             F.col("unknown").alias("rows"))))))
    out = reduce(DataFrame.unionByName, parts)
    return out.orderBy("__o", F.col("reason").desc()).select("table_name", "reason",
                                                              F.col("rows").cast("bigint").alias("rows"))


def services_before_sale(after_sales_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Visits dated before the first recorded sale of the same vehicle."""
    first = (sales_raw.where(F.col("vin").isNotNull() & F.col("invoice_date").isNotNull())
             .groupBy(F.col("vin").alias("__v")).agg(F.min("invoice_date").alias("first_sale")))
    v = after_sales_raw.where(F.col("vin").isNotNull() & F.col("service_date").isNotNull())
    # Null-safe, so that Spark can split the visits of a vehicle that has very many.
    return (v.join(first, v["vin"].eqNullSafe(first["__v"]), "inner")
            .where(F.col("service_date") < F.col("first_sale"))
            .select("service_ticket", "vin", "service_date", "first_sale"))


def malformed_vins(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, each distinct non-null vin that is not a well-formed 17-character VIN."""
    parts = [df.where(F.col("vin").isNotNull() & ~F.col("vin").rlike(VIN_PATTERN))
             .groupBy("vin").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "vin", "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def approx_vehicles_serviced_per_year(after_sales_raw: DataFrame, lg_k: int = 16) -> DataFrame:
    """Visits per service year (exact) and an estimate of distinct vehicles per year.

    The estimate is exact up to ``2**lg_k`` vehicles; its relative standard error beyond is about 0.4%
    at the default.
    """
    return (after_sales_raw.groupBy(period("service_date", "year").alias("periode"))
            .agg(F.count(F.lit(1)).alias("visits"), approx_distinct(F.col("vin"), lg_k).cast("bigint").alias("vehicles")))


def late_entry_report(sales_raw: DataFrame, after_sales_raw: DataFrame, days: int = 30) -> DataFrame:
    """Rows entered more than ``days`` days after their business day, per table and month.

    ``table_name, periode, rows, late_rows, max_delay_days``: for sales the business day is
    the invoice day, for visits the service day; rows without either are left out. Late
    entries are what the incremental marts must absorb after a month was first reported.
    """
    def per_month(df, name, day_col):
        delay = F.datediff(F.to_date("created_at"), F.col(day_col))
        return (df.where(F.col(day_col).isNotNull() & F.col("created_at").isNotNull())
                .groupBy(period(day_col, "month").alias("periode"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_if(delay > days).alias("late_rows"),
                     F.max(delay).alias("max_delay_days"))
                .select(F.lit(name).alias("table_name"), "periode", "rows", "late_rows", "max_delay_days"))
    return per_month(sales_raw, "sales_raw", "invoice_date").unionByName(
        per_month(after_sales_raw, "after_sales_raw", "service_date"))


def owner_change_report(sales_raw: DataFrame, after_sales_raw: DataFrame) -> DataFrame:
    """Vehicles serviced under a customer other than their latest buyer: resales the sales table lacks.

    ``vin, buyer_id, other_customer_ids, first_visit, last_visit``. The latest buyer is that of the latest
    invoice day, then entry time, then customer id. Visits before that invoice day belong to
    earlier owners and don't count. Visits are reduced to distinct days before the join, so a vehicle's repeated
    rows are merged before they are shuffled.
    """
    buyers = (sales_raw.where(F.col("vin").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("vin").agg(F.max(F.struct("invoice_date", "created_at", "customer_id")).alias("sale")))
    visits = (after_sales_raw.select("vin", "customer_id", "service_date").dropna().distinct())
    bought = F.col("sale.invoice_date")
    return (visits.join(buyers, "vin")
            .where((F.col("customer_id") != F.col("sale.customer_id")) & (bought.isNull() | (F.col("service_date") >= bought)))
            .groupBy("vin").agg(F.max("sale.customer_id").alias("buyer_id"),
                                F.sort_array(F.collect_set("customer_id")).alias("other_customer_ids"),
                                F.min("service_date").alias("first_visit"), F.max("service_date").alias("last_visit")))


def service_type_mix(after_sales_raw: DataFrame) -> DataFrame:
    """Visits per service year and known service type, and their share of the year's known visits.

    Case and surrounding white space of a code don't matter; visits without a date form a group of their own.
    """
    visits = (after_sales_raw.select(period("service_date", "year").alias("periode"),
                                     F.upper(strip_text("service_type")).alias("service_type"))
              .where(F.col("service_type").isin(list(rules.SERVICE_TYPES)))
              .groupBy("periode", "service_type").agg(F.count(F.lit(1)).alias("visits")))
    # The window sees one row per year and type.
    return visits.withColumn("share", F.col("visits") / F.sum("visits").over(Window.partitionBy("periode")))


def address_canonical_coverage(rows: DataFrame, read: DataFrame) -> DataFrame:
    """Share of each landed file's address rows whose city and province have a canonical spelling.

    ``rows`` holds parsed address rows with their ``file_path``, ``read`` the ``rows_read`` of every accepted
    file. A file without rows has null shares.
    """
    city = F.coalesce(F.upper("city").isin(list(rules.CITY_CANON)), F.lit(False))
    province = F.coalesce(F.upper("province").isin(list(rules.PROVINCE_CANON)), F.lit(False))
    listed = rows.groupBy("file_path").agg(F.count_if(city).alias("city"), F.count_if(province).alias("province"),
                                           F.count_if(city & province).alias("both"))
    files = read.groupBy("file_path").agg(F.sum("rows_read").alias("rows"))
    return files.join(listed, "file_path", "left").select(
        "file_path", "rows", *(F.try_divide(F.col(c), F.col("rows")).alias(f"{c}_share") for c in ("city", "province", "both")))
