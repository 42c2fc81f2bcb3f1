"""Report jobs over a folder of raw tables.

Each job takes ``(spark, source_dir)``, reads the raw tables it needs from
``<source_dir>/<table>.parquet`` and returns its result as a DataFrame. Jobs that store
tables write them to a fresh warehouse under the cluster's shared checkpoint folder and
return what they stored. Jobs run with the fixed clock :data:`RUN_CLOCK`, so reruns over
the same input give identical rows; call the operators directly to pass another clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import rules
from forecourt.functions import parse_date_lenient, title_case
from forecourt.operators import accounts, clean, constraints, customers, history, marts, profile, reports, rule_differences, vehicles
from forecourt.plans import erase, load, months, refresh
from forecourt.plans.ingest import ingest_addresses, ingest_day, read_history, reload_month, store_history
from forecourt.plans.raw import read_raw
from forecourt.plans.refresh import count_tables, store_mart
from forecourt.sources import landing
from forecourt.sources.landing import base_name, header_check
from forecourt.sources.tables import Warehouse

# Run clock used for load times and mart stamps by these jobs.
RUN_CLOCK = dt.datetime(2026, 7, 1, 0, 0, 0)


def _raw(spark, d, name):
    return read_raw(spark, d, name)


# ---- cleaning, SQL rules ---------------------------------------------------------------

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """customers_clean under the SQL rules, stored and returned."""
    wh = Warehouse.scratch(spark)
    return wh.replace("customers_clean", clean.clean_customers(_raw(spark, source_dir, "customers_raw")))


def clean_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """sales_clean under the SQL rules, stored and returned."""
    wh = Warehouse.scratch(spark)
    return wh.replace("sales_clean", clean.clean_sales(_raw(spark, source_dir, "sales_raw")))


def clean_after_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """after_sales_clean under the SQL rules (one row per matching sale), stored and returned."""
    wh = Warehouse.scratch(spark)
    return wh.replace("after_sales_clean", clean.clean_after_sales(
        _raw(spark, source_dir, "after_sales_raw"), _raw(spark, source_dir, "sales_raw")))


def clean_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """customer_addresses_clean under the SQL rules, stored and returned."""
    wh = Warehouse.scratch(spark)
    return wh.replace("customer_addresses_clean", clean.clean_addresses(
        _raw(spark, source_dir, "customer_addresses_raw")))


def clean_addresses_title_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Addresses canonicalised by the SQL lookups, falling back to word title case."""
    return clean.clean_addresses(_raw(spark, source_dir, "customer_addresses_raw"), fallback=title_case)


# ---- cleaning, alternative script rules ------------------------------------------------

def clean_customers_python(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_customers(_raw(spark, source_dir, "customers_raw"), "python")


def clean_sales_python(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_sales(_raw(spark, source_dir, "sales_raw"), "python")


def clean_after_sales_python(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_after_sales(_raw(spark, source_dir, "after_sales_raw"), _raw(spark, source_dir, "sales_raw"),
                                   "python")


def clean_addresses_python(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.clean_addresses(_raw(spark, source_dir, "customer_addresses_raw"), "python")


def dob_parse_swap_year_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient date-of-birth parsing with the year-first swap, beside the raw text."""
    raw = _raw(spark, source_dir, "customers_raw")
    return raw.select("id", F.col("dob").alias("dob_raw"), parse_date_lenient("dob", rules.DOB_SENTINELS, swap_year_first=True).alias("dob"))


def flag_duplicates_collated(spark: SparkSession, source_dir: str) -> DataFrame:
    """sales_clean with duplicate keys compared ignoring case and accents."""
    return clean.clean_sales(_raw(spark, source_dir, "sales_raw"), collation="UNICODE_CI_AI")


# ---- marts --------------------------------------------------------------------------

def _sales_summary(spark, source_dir):
    return marts.sales_summary(clean.clean_sales(_raw(spark, source_dir, "sales_raw")), RUN_CLOCK)


def _activity(spark, source_dir, fallback=None):
    after = clean.clean_after_sales(_raw(spark, source_dir, "after_sales_raw"), _raw(spark, source_dir, "sales_raw"))
    customers = clean.clean_customers(_raw(spark, source_dir, "customers_raw"))
    addresses = clean.clean_addresses(_raw(spark, source_dir, "customer_addresses_raw"))
    return marts.aftersales_activity(after, customers, addresses, RUN_CLOCK, fallback=fallback)


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """dm_sales_summary, stored after its constraints pass and returned in report order."""
    wh = Warehouse.scratch(spark)
    stored = store_mart(wh, "dm_sales_summary", _sales_summary(spark, source_dir), constraints.sales_summary_rules())
    return stored.orderBy(*marts.SALES_SUMMARY_ORDER)


def aftersales_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """dm_aftersales_activity, stored after its constraints pass and returned in report order."""
    wh = Warehouse.scratch(spark)
    stored = store_mart(wh, "dm_aftersales_activity", _activity(spark, source_dir),
                        constraints.aftersales_activity_rules())
    return stored.orderBy(F.col("periode").asc(), F.col("priority").desc(), F.col("count_service").desc())


def aftersales_activity_fallback_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return _activity(spark, source_dir, fallback=rules.NO_ADDRESS_LABEL)


def sales_summary_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_summary_preview(_sales_summary(spark, source_dir))


def aftersales_activity_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.aftersales_activity_preview(_activity(spark, source_dir))


def mart_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return constraints.mart_constraint_check(_sales_summary(spark, source_dir), _activity(spark, source_dir))


def raw_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses_raw")
    return constraints.raw_constraint_check({n: _raw(spark, source_dir, n) for n in names})


def table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the four clean tables and two marts as a refresh would build them."""
    after = clean.clean_after_sales(_raw(spark, source_dir, "after_sales_raw"), _raw(spark, source_dir, "sales_raw"))
    customers = clean.clean_customers(_raw(spark, source_dir, "customers_raw"))
    addresses = clean.clean_addresses(_raw(spark, source_dir, "customer_addresses_raw"))
    sales = clean.clean_sales(_raw(spark, source_dir, "sales_raw"))
    return count_tables([
        ("customers_clean", customers), ("sales_clean", sales), ("after_sales_clean", after),
        ("customer_addresses_clean", addresses),
        ("dm_sales_summary", marts.sales_summary(sales, RUN_CLOCK, ordered=False)),
        ("dm_aftersales_activity", marts.aftersales_activity(after, customers, addresses, RUN_CLOCK, ordered=False)),
    ])


# ---- reports ------------------------------------------------------------------------

def customer_type_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_type_breakdown(clean.clean_customers(_raw(spark, source_dir, "customers_raw")))


def duplicate_sales_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_sales_report(clean.clean_sales(_raw(spark, source_dir, "sales_raw")))


def orphan_service_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.orphan_service_report(clean.clean_after_sales(
        _raw(spark, source_dir, "after_sales_raw"), _raw(spark, source_dir, "sales_raw")))


def rejected_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.rejected_values(_raw(spark, source_dir, "customers_raw"), _raw(spark, source_dir, "sales_raw"))


def sold_vin_set(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sold_vin_set(_raw(spark, source_dir, "sales_raw"))


def city_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.city_value_counts(clean.clean_addresses(_raw(spark, source_dir, "customer_addresses_raw")))


def resold_vin_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.resold_vin_report(_raw(spark, source_dir, "sales_raw"))


def model_case_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.model_case_variants(_raw(spark, source_dir, "sales_raw"), _raw(spark, source_dir, "after_sales_raw"))


def customers_without_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customers_without_address(_raw(spark, source_dir, "customers_raw"),
                                             _raw(spark, source_dir, "customer_addresses_raw"))


def price_class_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_class_distribution(clean.clean_sales(_raw(spark, source_dir, "sales_raw")))


def priority_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.priority_distribution(clean.clean_after_sales(
        _raw(spark, source_dir, "after_sales_raw"), _raw(spark, source_dir, "sales_raw")))


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses_raw")
    return profile.raw_column_profile({n: _raw(spark, source_dir, n) for n in names})


def approx_vehicles_serviced_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.approx_vehicles_serviced_per_year(_raw(spark, source_dir, "after_sales_raw"))


def customer_multi_address(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_multi_address(clean.clean_addresses(_raw(spark, source_dir, "customer_addresses_raw")))


def duplicate_service_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_service_tickets(_raw(spark, source_dir, "after_sales_raw"))


def invalid_service_types(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.invalid_service_types(_raw(spark, source_dir, "after_sales_raw"))


def unknown_customer_references(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unknown_customer_references(
        _raw(spark, source_dir, "customers_raw"),
        {n: _raw(spark, source_dir, n) for n in ("sales_raw", "after_sales_raw", "customer_addresses_raw")})


def services_before_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.services_before_sale(_raw(spark, source_dir, "after_sales_raw"), _raw(spark, source_dir, "sales_raw"))


def malformed_vins(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.malformed_vins({n: _raw(spark, source_dir, n) for n in ("sales_raw", "after_sales_raw")})


# ---- address history ----------------------------------------------------------------

def repair_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired customer_addresses_raw, stored over a warehouse copy of the table and returned."""
    wh = _seeded_warehouse(spark, source_dir)
    return store_history(wh, history.repair_address_history(read_history(wh)))


def double_loaded_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.double_loaded_files(_raw(spark, source_dir, "customer_addresses_raw"))


def latest_address_per_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current address per record id, stored keyed by id and returned."""
    wh = Warehouse.scratch(spark)
    merged = history.latest_address_per_record(_raw(spark, source_dir, "customer_addresses_raw"))
    return wh.replace("customer_addresses_current", merged.repartition("id").sortWithinPartitions("id"))


# ---- landing address files ------------------------------------------------------------

def _seeded_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """A fresh warehouse whose customer_addresses_raw starts as the source folder's table."""
    wh = Warehouse.scratch(spark)
    store_history(wh, _raw(spark, source_dir, "customer_addresses_raw"))
    return wh


def latest_export_day(files: DataFrame) -> dt.date | None:
    """The most recent day with a non-empty daily export named ``customer_address_<yyyyMMdd>.csv``."""
    day = F.try_to_date(F.regexp_extract(base_name("file_path"), r"^customer_address_([0-9]{8})\.csv\z", 1),
                        "yyyyMMdd")
    has_rows = F.col("body").rlike(r"[\r\n]+[^\r\n]")
    return files.where(has_rows).select(F.max(day).alias("d")).first()["d"]


def ingest_address_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows a backfill of every landed daily export appends to customer_addresses_raw."""
    wh = _seeded_warehouse(spark, source_dir)
    return ingest_addresses(wh, _raw(spark, source_dir, "address_files"), now=RUN_CLOCK).appended


def ingest_address_day(spark: SparkSession, source_dir: str, day: dt.date | None = None) -> DataFrame:
    """Rows appended by landing one day's exports from every branch folder, by default those of the most recent day."""
    files = _raw(spark, source_dir, "address_files")
    wh = _seeded_warehouse(spark, source_dir)
    return ingest_day(wh, files, day or latest_export_day(files), now=RUN_CLOCK).appended


def ingest_address_plain_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every parsed row of every accepted export, appended without the skip rule."""
    wh = _seeded_warehouse(spark, source_dir)
    return ingest_addresses(wh, _raw(spark, source_dir, "address_files"), now=RUN_CLOCK, skip_loaded=False).appended


def address_header_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return header_check(_raw(spark, source_dir, "address_files"))


def ingest_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows read, inserted and skipped per accepted file by a backfill against the given table."""
    wh = _seeded_warehouse(spark, source_dir)
    return ingest_addresses(wh, _raw(spark, source_dir, "address_files"), now=RUN_CLOCK, write=False).report


# ---- whole refresh ------------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land new exports, rebuild the clean tables and both marts; stored row counts."""
    wh = _seeded_warehouse(spark, source_dir)
    return refresh.refresh_warehouse(wh, _raw(spark, source_dir, "address_files"), _raw(spark, source_dir, "customers_raw"),
               _raw(spark, source_dir, "sales_raw"), _raw(spark, source_dir, "after_sales_raw"), now=RUN_CLOCK)


def refresh_python_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the four clean tables under the alternative script rules; stored row counts."""
    wh = Warehouse.scratch(spark)
    return refresh.refresh_python_clean(wh, _raw(spark, source_dir, "customers_raw"), _raw(spark, source_dir, "sales_raw"),
               _raw(spark, source_dir, "after_sales_raw"), _raw(spark, source_dir, "customer_addresses_raw"))


def late_entry_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and visits entered more than 30 days after their business day, per month."""
    return reports.late_entry_report(_raw(spark, source_dir, "sales_raw"), _raw(spark, source_dir, "after_sales_raw"))


def owner_change_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles serviced under a customer other than their latest buyer."""
    return reports.owner_change_report(_raw(spark, source_dir, "sales_raw"), _raw(spark, source_dir, "after_sales_raw"))


def service_type_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per service year and known service type."""
    return reports.service_type_mix(_raw(spark, source_dir, "after_sales_raw"))


def address_canonical_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each landed export's rows whose city and province have a canonical spelling."""
    files = landing.select_address_files(_raw(spark, source_dir, "address_files"))
    parsed = Warehouse.scratch(spark).stage("landing_split", landing.with_records(files))
    return reports.address_canonical_coverage(landing.parse_address_rows(parsed, RUN_CLOCK), landing.rows_read(parsed))


# ---- checked loads --------------------------------------------------------------------

def load_raw_tables_checked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the sound rows of the four raw tables and keep the others with every rule they break; rows per table."""
    return load.load_raw_tables(Warehouse.scratch(spark), {name: _raw(spark, source_dir, name) for name in constraints.raw_rules()})


def clean_strict_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dates and prices that keep customers_clean and sales_clean from being replaced; none if they were."""
    return load.clean_strictly(Warehouse.scratch(spark), _raw(spark, source_dir, "customers_raw"), _raw(spark, source_dir, "sales_raw"))


# ---- customers and vehicles over time -------------------------------------------------

def customer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """From when to when each address of a customer was in force."""
    return customers.address_periods(clean.clean_addresses(_raw(spark, source_dir, "customer_addresses_raw")))


def customer_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer with type, current address, vehicles, revenue and service visits."""
    return customers.customer_overview(
        clean.clean_customers(_raw(spark, source_dir, "customers_raw")), clean.clean_sales(_raw(spark, source_dir, "sales_raw")),
        _raw(spark, source_dir, "after_sales_raw"), customer_address_history(spark, source_dir))


def service_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicles per sale year that came back for service in each later year."""
    return vehicles.service_retention(_raw(spark, source_dir, "sales_raw"), _raw(spark, source_dir, "after_sales_raw"))


def orphan_vin_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold vehicle numbers that serviced but seemingly unsold ones may stand for."""
    return vehicles.orphan_vin_matches(_raw(spark, source_dir, "after_sales_raw"), _raw(spark, source_dir, "sales_raw"))


def sales_month_revisions(spark: SparkSession, source_dir: str, since: dt.datetime = dt.datetime(2026, 6, 1)) -> DataFrame:
    """Lines of the stored sales summary that the sales entered from ``since`` on change, with old and new total."""
    wh, sales = Warehouse.scratch(spark), _raw(spark, source_dir, "sales_raw")
    earlier = sales.where(F.col("created_at").isNull() | (F.col("created_at") < F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")))
    months.store_months(wh, months.summarise(earlier, since), [])
    return months.revise_summary(wh, sales, since, RUN_CLOCK)


def vehicle_timeline(spark: SparkSession, source_dir: str, buckets: int = 64) -> DataFrame:
    """Sales and visits of each vehicle in order, stored so that looking up one vehicle reads one of ``buckets`` parts."""
    rows = vehicles.vehicle_timeline(_raw(spark, source_dir, "sales_raw"), _raw(spark, source_dir, "after_sales_raw"))
    return Warehouse.scratch(spark).replace_bucketed("vehicle_timeline", rows, "vin", buckets)


def regional_service_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Service tickets and vehicles per year and the place where the customer lived at the time."""
    return customers.regional_service_demand(_raw(spark, source_dir, "after_sales_raw"), customer_address_history(spark, source_dir))


def service_return_scores(spark: SparkSession, source_dir: str, day: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """How likely each vehicle sold before ``day`` is to come in for service in the year from then."""
    return vehicles.service_return_scores(_raw(spark, source_dir, "sales_raw"), _raw(spark, source_dir, "after_sales_raw"), day)


def customer_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The account of each customer record; records of one person or company share one."""
    return accounts.customer_accounts(_raw(spark, source_dir, "customers_raw"))


# ---- corrections ----------------------------------------------------------------------

def cleaning_rule_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values that the SQL rules and the script rules clean differently, with both results."""
    names = ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses_raw")
    return rule_differences.cleaning_rule_differences(*(_raw(spark, source_dir, name) for name in names))


def reload_address_month(spark: SparkSession, source_dir: str, month: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    """Replace what was landed from one month's exports by what the files hold now; rows before, after and new per file name."""
    return reload_month(_seeded_warehouse(spark, source_dir), _raw(spark, source_dir, "address_files"), month, now=RUN_CLOCK).report


def erase_customer_data(spark: SparkSession, source_dir: str, customer_ids: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Erase customers from every table, landed files included; rows removed and changed per raw table."""
    tables = (_raw(spark, source_dir, name) for name in ("customers_raw", "sales_raw", "after_sales_raw", "address_files"))
    return erase.erase_customers(_seeded_warehouse(spark, source_dir), customer_ids, *tables, now=RUN_CLOCK)
