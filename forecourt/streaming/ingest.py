"""Load each newly landed address file exactly once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.plans.ingest import TARGET, ingest_addresses
from forecourt.sources.landing import LANDED_FILE_SCHEMA, landing_folder_stream
from forecourt.sources.tables import Warehouse
from forecourt.streaming.common import file_stream, run_to_completion


def ingest_new_files(wh: Warehouse, landing_dir: str, checkpoint_dir: str,
                     clock: Callable[[], dt.datetime] | dt.datetime | None = None,
                     max_files_per_trigger: int | None = None, csv_folder: bool = False):
    """Watch ``landing_dir`` for landed address files.

    By default the folder receives landed files as Parquet rows ``file_path, modified_at,
    body``; with ``csv_folder=True`` it is the branch folder tree the CSV exports land in.

    Each micro-batch of newly landed files goes through the backfill rules against the
    warehouse's customer_addresses_raw, which already holds the rows of earlier batches.
    Progress is kept in ``checkpoint_dir``: a restart skips processed files, and a replayed
    micro-batch appends nothing twice because its rows' keys are then already loaded.
    Runs until all landed files are processed and returns the finished query.
    """
    def batch_clock() -> dt.datetime:
        if callable(clock):
            return clock()
        return clock or dt.datetime.now()

    def load(batch: DataFrame, batch_id: int) -> None:
        ingest_addresses(wh, batch, now=batch_clock(), target=TARGET)

    if csv_folder:
        stream = landing_folder_stream(wh.spark, landing_dir, max_files_per_trigger)
    else:
        stream = file_stream(wh.spark, landing_dir, LANDED_FILE_SCHEMA, max_files_per_trigger)
    return run_to_completion(stream.writeStream.foreachBatch(load), checkpoint_dir)
