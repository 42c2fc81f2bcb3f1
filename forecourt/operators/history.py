"""Address history in customer_addresses_raw: repeated loads, repairs and the current version.

A *loaded record* is identified by ``(id, source_file)`` when the id is known, and by all
columns except ``ingested_at`` when it is null. Selections of one row per record use
``min``/``max`` over a struct (lexicographic, nulls lowest) instead of a ranking window,
so a record repeated very many times is still reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADDRESS_COLUMNS = ("id", "customer_id", "address", "city", "province", "created_at", "ingested_at", "source_file")
_PAYLOAD = ("customer_id", "address", "city", "province", "created_at")


def record_key() -> list[Column]:
    """Columns that identify a loaded record: id and file, or every column but the load time."""
    null_id = F.col("id").isNull()
    return ([F.col("id").alias("__k_id"), F.col("source_file").alias("__k_file")]
            + [F.when(null_id, F.col(c)).alias(f"__k_{c}") for c in _PAYLOAD])


def repair_address_history(raw: DataFrame) -> DataFrame:
    """Keep each loaded record once, with its earliest load.

    Among rows of a record with the same earliest ``ingested_at`` the first by address,
    city, province, created_at, customer_id (ascending, nulls first) wins.
    """
    keyed = raw.select(*record_key(), F.struct("ingested_at", "address", "city", "province", "created_at",
                                               "customer_id", "id", "source_file").alias("__r"))
    best = keyed.groupBy([c for c in keyed.columns if c != "__r"]).agg(F.min("__r").alias("__r"))
    return best.select(*[F.col(f"__r.{c}").alias(c) for c in ADDRESS_COLUMNS])


def double_loaded_files(raw: DataFrame) -> DataFrame:
    """Source files whose rows carry two or more distinct load times."""
    per_load = raw.groupBy("source_file", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    return (per_load.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("loads"), F.sum("n").alias("rows"),
                 F.min("ingested_at").alias("first_ingested_at"), F.max("ingested_at").alias("last_ingested_at"))
            .where(F.col("loads") >= 2))


def latest_address_per_record(raw: DataFrame) -> DataFrame:
    """One current row per non-null address id, with the number of stored versions.

    The latest ``ingested_at`` wins; ties go to the greatest ``source_file``, then the latest
    ``created_at``, then the first by address, city, province, customer_id ascending (nulls
    lowest throughout). Two aggregations (the newest version, then the first row among the
    rows equal to it) replace a per-id ranking window.
    """
    rows = raw.where(F.col("id").isNotNull())
    newest = rows.groupBy(F.col("id").alias("__id")).agg(
        F.max(F.struct("ingested_at", "source_file", "created_at")).alias("__top"),
        F.count(F.lit(1)).alias("versions"))
    candidates = rows.join(newest, (rows["id"] == newest["__id"])
                           & F.struct(rows["ingested_at"], rows["source_file"], rows["created_at"])
                           .eqNullSafe(newest["__top"]), "inner")
    best = candidates.groupBy("id").agg(
        F.min(F.struct("address", "city", "province", "customer_id", "created_at", "source_file")).alias("__r"),
        F.first("versions").alias("versions"))
    return best.select("id", "__r.customer_id", "__r.address", "__r.city", "__r.province", "__r.created_at",
                       "__r.source_file", "versions")
