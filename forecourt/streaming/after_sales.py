"""Orphan flags for service visits as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators.quality import flag_orphans
from forecourt.streaming.common import AFTER_SALES_SCHEMA, file_stream, run_to_completion


def clean_after_sales_stream(spark: SparkSession, visits_dir: str, sales_raw: DataFrame, sink_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Flag arriving visits against the current sales table and append them to ``sink_dir``.

    The visit stream is left-joined to the sold-vin counts of the static sales table (a
    stream-static join, re-planned for each micro-batch), repeating a visit once per
    matching sale row. The file sink commits each micro-batch once, so stopping and
    restarting from ``checkpoint_dir`` neither loses nor repeats rows. Returns the sink.
    """
    visits = file_stream(spark, visits_dir, AFTER_SALES_SCHEMA, max_files_per_trigger)
    flagged = flag_orphans(visits, sales_raw, fan_out=True, before="created_at")
    writer = flagged.writeStream.format("parquet").option("path", sink_dir).outputMode("append")
    run_to_completion(writer, checkpoint_dir)
    return spark.read.parquet(sink_dir)
