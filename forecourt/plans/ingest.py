"""Landing daily address exports into customer_addresses_raw.

One run selects the landed files (all daily exports, or one day's), splits and validates
them, cleans the rows, and appends to the warehouse table ``customer_addresses_raw`` the
rows whose loaded-record key is new. The key is ``(id, source_file)``, or every column
but ``ingested_at`` for a null id, so rerunning over the same files appends nothing.

The table is partitioned by the month of the export. Since a record's key names its file, a run reads only the
history of the months that its own files belong to.

The run works in stages that are each written once to the warehouse's staging area: the
split files (so the CSV helper runs once per file), then the new rows and the per-file
report (so both are fixed before the append changes the target).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from forecourt import rules
from forecourt.operators.history import ADDRESS_COLUMNS, record_key
from forecourt.operators.quality import null_safe_on
from forecourt.sources import landing
from forecourt.sources.tables import Warehouse

TARGET = "customer_addresses_raw"
MONTH = "export_month"


@dataclass
class IngestResult:
    """What an ingest run appended, rejected and counted."""

    appended: DataFrame
    rejected: DataFrame
    report: DataFrame


class NoLandedFiles(FileNotFoundError):
    """Raised when a day has no landed address file."""


def _now(now: dt.datetime | None) -> dt.datetime:
    return (now or dt.datetime.now()).replace(microsecond=0)


def export_month(source_file: Column) -> Column:
    """``yyyyMM`` of a daily export's name; ``other`` if the name has no day."""
    month = F.regexp_extract(source_file, r"_([0-9]{6})[0-9]{2}", 1)
    return F.when(month != "", month).otherwise("other")


def _by_month(rows: DataFrame) -> DataFrame:
    # Rebalancing gives each month few files and still splits a large month.
    return rows.withColumn(MONTH, export_month(F.col("source_file"))).hint("rebalance", MONTH)


def _create(wh: Warehouse, target: str) -> None:
    wh.create_partitioned(target, StructType([*landing.ADDRESS_SCHEMA, StructField(MONTH, StringType())]), [MONTH])


def store_history(wh: Warehouse, rows: DataFrame, target: str = TARGET) -> DataFrame:
    """Store address rows in place of what ``wh`` holds for their months; returns the whole history."""
    _create(wh, target)
    wh.replace_partitions(target, _by_month(rows))
    return read_history(wh, target)


def read_history(wh: Warehouse, target: str = TARGET, months: list[str] | None = None) -> DataFrame:
    """The landed address rows, optionally only those of some months' exports; empty if nothing has landed."""
    if not wh.exists(target):
        return wh.spark.createDataFrame([], landing.ADDRESS_SCHEMA)
    rows = wh.read(target)
    return (rows if months is None else rows.where(F.col(MONTH).isin(months))).select(*ADDRESS_COLUMNS)


def replace_months(wh: Warehouse, months: list[str], rows: DataFrame, target: str = TARGET) -> None:
    """Store ``rows`` in place of what ``target`` holds for ``months``; other months stay untouched.

    The rows may come from the table itself: they are written elsewhere before it changes.
    """
    kept = wh.stage("address_months", rows)
    wh.replace_partitions(target, _by_month(kept))
    filled = {r[0] for r in kept.select(export_month(F.col("source_file"))).distinct().collect()}
    wh.drop_partitions(target, MONTH, sorted(set(months) - filled))


def new_rows(rows: DataFrame, target: DataFrame) -> DataFrame:
    """One row per loaded-record key of ``rows`` that ``target`` does not hold yet.

    Within the batch, the first row of a key by customer_id, address, city, province,
    created_at (ascending, nulls first) is kept; ``owner`` is the first ``file_path``
    holding the key. Both are ``min`` aggregates, so a key repeated many times is reduced
    map-side.
    """
    keyed = rows.select(*record_key(), F.struct("customer_id", "address", "city", "province", "created_at",
                                                "id", "source_file", "ingested_at").alias("__r"), "file_path")
    kcols = [c for c in keyed.columns if c.startswith("__k_")]
    per_key = keyed.groupBy(*kcols).agg(F.min("__r").alias("__r"), F.min("file_path").alias("owner"))
    known = target.select(*record_key()).distinct()
    fresh = per_key.join(known, null_safe_on(per_key, known, kcols), "left_anti")
    return fresh.select(*[F.col(f"__r.{c}").alias(c) for c in ADDRESS_COLUMNS], "owner")


def ingest_report(read: DataFrame, fresh: DataFrame) -> DataFrame:
    """``file_path, rows_read, rows_inserted, rows_skipped`` per accepted file."""
    inserted = fresh.groupBy(F.col("owner").alias("file_path")).agg(F.count(F.lit(1)).alias("rows_inserted"))
    return (read.join(inserted, "file_path", "left")
            .select("file_path", "rows_read", F.coalesce("rows_inserted", F.lit(0)).cast("bigint").alias("rows_inserted"))
            .withColumn("rows_skipped", F.col("rows_read") - F.col("rows_inserted"))
            .orderBy("file_path"))


def ingest_addresses(wh: Warehouse, files: DataFrame, now: dt.datetime | None = None, day: dt.date | None = None,
                     skip_loaded: bool = True, target: str = TARGET, write: bool = True) -> IngestResult:
    """Land address files into ``wh``'s ``target`` table.

    ``files`` holds landed files ``(file_path, modified_at, body)``. Without ``day`` every
    daily export is taken (a backfill); with ``day`` only that day's exports, and having none
    raises :class:`NoLandedFiles` before anything is written. Every header is checked before
    anything is written; files lacking a required column load nothing and are listed in
    ``rejected``. ``skip_loaded=False`` appends every parsed row (the plain loader).
    ``write=False`` plans the run without appending.
    """
    now = _now(now)
    selected = landing.select_address_files(files, day)
    if day is not None and selected.limit(1).count() == 0:
        raise NoLandedFiles(f"no landed address file for {day:%Y-%m-%d}")
    parsed = wh.stage("landing_split", landing.with_records(selected))
    rejected = wh.stage("landing_rejected", landing.rejected_files(parsed))
    rows = landing.parse_address_rows(parsed, now)
    read = landing.rows_read(parsed)
    if skip_loaded:
        months = [r[0] for r in parsed.select(export_month(F.col("source_file"))).distinct().collect()]
        fresh = wh.stage("address_batch", new_rows(rows, read_history(wh, target, months)))
        report = wh.stage("ingest_report", ingest_report(read, fresh))
    else:
        fresh = wh.stage("address_batch", rows.withColumn("owner", F.col("file_path")))
        report = wh.stage("ingest_report", read.select("file_path", "rows_read",
                                                       F.col("rows_read").alias("rows_inserted"),
                                                       F.lit(0).cast("bigint").alias("rows_skipped")))
    appended = fresh.select(*ADDRESS_COLUMNS)
    if write:
        _create(wh, target)
        wh.append(target, _by_month(appended))
    return IngestResult(appended=appended, rejected=rejected, report=report.orderBy("file_path"))


def reload_month(wh: Warehouse, files: DataFrame, month: dt.date, now: dt.datetime | None = None, target: str = TARGET) -> IngestResult:
    """Load one month's daily exports again, in place of the rows that earlier versions of them left in ``target``.

    Only files named ``customer_address_<yyyyMMdd>.csv`` with a day of ``month`` are taken. Stored rows know a file only by its name, so files of one name in several branch folders are
    loaded together, and only if none of them is rejected; otherwise what is stored of that name stays. Returns the rows stored instead, the rejected files, and
    as report, for each name loaded, ``source_file, rows_before, rows_after, new_rows``: a row is new if none before was equal but for its load time.
    """
    name = landing.base_name("file_path")
    day = F.try_to_date(F.regexp_extract(name, rf"^{rules.ADDRESS_FILE_PREFIX}([0-9]{{8}})\.csv\z", 1), "yyyyMMdd")
    parsed = wh.stage("landing_split", landing.with_records(files.where(F.trunc(day, "month") == F.lit(month.replace(day=1)))))
    rejected = wh.stage("landing_rejected", landing.rejected_files(parsed))
    barred = rejected.select(landing.base_name("file_path").alias("source_file")).distinct()
    loaded = parsed.join(barred, "source_file", "left_anti")
    names = wh.stage("reloaded_names", loaded.select("source_file").distinct())

    label = f"{month:%Y%m}"
    stored = read_history(wh, target, [label])
    before = wh.stage("address_before", stored.join(names, "source_file", "left_semi").select(*ADDRESS_COLUMNS))
    after = wh.stage("address_batch", new_rows(landing.parse_address_rows(loaded, _now(now)), before.limit(0)).select(*ADDRESS_COLUMNS))
    content = [c for c in ADDRESS_COLUMNS if c != "ingested_at"]
    known = before.select(*content).distinct()
    counts = [rows.groupBy("source_file").agg(F.count("*").alias(column)) for column, rows in (
        ("rows_before", before), ("rows_after", after), ("new_rows", after.join(known, null_safe_on(after, known, content), "left_anti")))]
    report = names
    for part in counts:
        report = report.join(part, "source_file", "left")
    report = wh.stage("reload_report", report.na.fill(0))

    _create(wh, target)
    replace_months(wh, [label], stored.join(names, "source_file", "left_anti").select(*ADDRESS_COLUMNS).unionByName(after), target)
    return IngestResult(appended=after, rejected=rejected, report=report)


def ingest_day(wh: Warehouse, files: DataFrame, day: dt.date | None = None, now: dt.datetime | None = None) -> IngestResult:
    """Land the exports of one day, by default today, see :func:`ingest_addresses`."""
    return ingest_addresses(wh, files, now=now, day=day or _now(now).date())
