"""Landed customer-address CSV exports.

Landed files arrive as rows ``(file_path, modified_at, body)``: one row per file with the
whole CSV text. Each file is split into CSV records by a small Arrow-batched helper (the
standard library's CSV reader, which handles quoted commas, doubled quotes, line breaks
inside quotes and CRLF endings); everything after that (binding columns by header name,
null tokens, trimming, casing, typing and lineage) is built-in Spark expressions. A file is
one row, so splitting it needs no shuffle; files are spread over tasks like any rows. A task
holds one file's records at a time, and only some of them as Python strings.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt import rules
from forecourt.functions import parse_timestamp, strip_text, title_case

ADDRESS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("province", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType()),
])

LANDED_FILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


_CLOSING = "end of file"
#: Records that a task holds as Python strings at once. As such they take many times the size of their text, in Arrow arrays little more than it.
_SPLIT_AT_ONCE = 5000


def csv_splitter() -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function that splits the CSV texts of batches ``file_path, body`` into ``file_path, found``, their records (lists of fields).

    Each file is handed on alone. Blank lines are skipped. If a quote is still open at the end of a text, the record it is in comes out empty.
    """
    # Built as a closure so that it is shipped to Python workers by value and does not
    # need this package installed on the executors.
    record = pa.list_(pa.string())

    def split_records(body):
        # An open quote takes everything up to the end of the file, the closing line added here included.
        csv.field_size_limit(2**31 - 1)
        lines = io.TextIOWrapper(io.BytesIO(body.as_buffer()), "utf-8", newline="")
        records = filter(None, csv.reader(itertools.chain(lines, ["\n", _CLOSING])))
        parts = []
        while some := list(itertools.islice(records, _SPLIT_AT_ONCE)):
            last = some.pop()
            parts += [pa.array(some, record), pa.array([last], record)]
        parts[-1] = pa.array([] if last == [_CLOSING] else [[]], record)
        return pa.concat_arrays(parts)

    def split(batches):
        for batch in batches:
            for at, body in enumerate(batch["body"]):
                if body.is_valid:
                    records = split_records(body)
                    found = pa.ListArray.from_arrays([0, len(records)], records)
                else:
                    found = pa.nulls(1, pa.list_(record))
                yield pa.record_batch([batch["file_path"].slice(at, 1), found], names=["file_path", "found"])

    return split


def base_name(path: Column | str) -> Column:
    """The part of a path after the last ``/``."""
    path = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(path, r"([^/]*)\z", 1)


def select_address_files(files: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Landed files that are daily address exports, optionally only those of one day.

    The base name must match ``customer_address_*.csv`` (case-sensitive), or with ``day``
    be exactly ``customer_address_<yyyyMMdd>.csv``, in any folder.
    """
    name = base_name("file_path")
    if day is None:
        return files.where(name.rlike(rules.ADDRESS_FILE_PATTERN))
    return files.where(name == F.lit(f"{rules.ADDRESS_FILE_PREFIX}{day:%Y%m%d}.csv"))


def with_records(files: DataFrame) -> DataFrame:
    """``file_path, source_file, header, records, open_quote``: each file's header and data records.

    ``open_quote`` marks a file that ends inside a quoted field; such a file cannot be told apart into records reliably.
    """
    recs = F.col("found")
    return files.select("file_path", "body").mapInArrow(csv_splitter(), "file_path string, found array<array<string>>").select(
        "file_path", base_name("file_path").alias("source_file"),
        F.coalesce(F.try_element_at(recs, F.lit(1)), F.array().cast("array<string>")).alias("header"),
        F.coalesce(F.slice(recs, 2, F.greatest(F.size(recs) - 1, F.lit(0))),
                   F.array().cast("array<array<string>>")).alias("records"),
        F.coalesce(F.size(F.try_element_at(recs, F.lit(-1))) == 0, F.lit(False)).alias("open_quote"),
    )


def missing_columns(header: Column, required=rules.REQUIRED_ADDRESS_COLUMNS) -> Column:
    """The required column names absent from ``header`` (exact names), in required order."""
    return F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(header, c))


def header_check(files: DataFrame) -> DataFrame:
    """``file_path, missing_columns`` for each address file lacking a required column."""
    return rejected_files(with_records(select_address_files(files))).where(F.size("missing_columns") > 0).drop("open_quote")


def rejected_files(parsed: DataFrame) -> DataFrame:
    """``file_path, missing_columns, open_quote`` for each parsed file that lacks a required column or ends inside a quote."""
    return (parsed.select("file_path", missing_columns(F.col("header")).alias("missing_columns"), "open_quote")
            .where((F.size("missing_columns") > 0) | F.col("open_quote")))


def accepted_files(parsed: DataFrame) -> DataFrame:
    """The parsed files that :func:`rejected_files` does not list."""
    return parsed.where((F.size(missing_columns(F.col("header"))) == 0) & ~F.col("open_quote"))


def _field(header: Column, record: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name)).cast("int")
    value = F.when(pos > 0, F.try_element_at(record, pos))
    return F.when(~value.isin(list(rules.ADDRESS_NULL_TOKENS)), value)


def _integer(text: Column) -> Column:
    return F.when(text.rlike(r"^[+-]?[0-9]+\z"), text.try_cast("bigint"))


def parse_address_rows(parsed: DataFrame, now: dt.datetime) -> DataFrame:
    """Parsed and cleaned address rows of every accepted file, one per CSV data record.

    ``parsed`` is the output of :func:`with_records`. Adds ``file_path`` and ``record_no``
    (1-based) beside the eight table columns so that callers can attribute rows to files.
    Rejected files give no rows.
    """
    parsed = accepted_files(parsed)
    rows = parsed.select("file_path", "source_file", "header",
                         F.posexplode("records").alias("record_no", "record"))
    h, r = F.col("header"), F.col("record")
    clock = F.lit(now.replace(microsecond=0).isoformat(sep=" ")).cast("timestamp_ntz")
    return rows.select(
        _integer(_field(h, r, "id")).alias("id"),
        _integer(_field(h, r, "customer_id")).alias("customer_id"),
        strip_text(_field(h, r, "address")).alias("address"),
        title_case(strip_text(_field(h, r, "city"))).alias("city"),
        title_case(strip_text(_field(h, r, "province"))).alias("province"),
        parse_timestamp(_field(h, r, "created_at")).alias("created_at"),
        clock.alias("ingested_at"),
        F.col("source_file"),
        F.col("file_path"),
        (F.col("record_no") + 1).alias("record_no"),
    )


def rows_read(parsed: DataFrame) -> DataFrame:
    """``file_path, rows_read`` for every accepted parsed file (header-only files give 0)."""
    parsed = accepted_files(parsed)
    return parsed.select("file_path", F.size("records").cast("bigint").alias("rows_read"))


def _as_landed(df: DataFrame, root: str) -> DataFrame:
    root = root.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    rel = F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 30)).otherwise(path)
    return df.select(F.regexp_replace(rel, "^file:", "").alias("file_path"),
                     F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value").alias("body"))


def read_landing_folder(spark, folder: str) -> DataFrame:
    """Landed files from a folder tree (one subfolder per branch) as ``file_path, modified_at, body``.

    Each file is read whole (``wholetext``), so a CSV record with line breaks inside quotes
    stays intact; ``file_path`` is relative to ``folder``. Name filtering is left to
    :func:`select_address_files`, so the same rules apply as for landed-file tables.
    """
    df = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return _as_landed(df, _qualified(spark, folder))


def landing_folder_stream(spark, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of files landing anywhere under ``folder``, each read whole once."""
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _as_landed(reader.text(folder, wholetext=True), _qualified(spark, folder))


def _qualified(spark, folder: str) -> str:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(path))
