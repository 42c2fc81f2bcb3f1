"""Shared pieces of the streaming jobs: schemas and file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_SCHEMA = T.StructType([
    T.StructField("vin", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("invoice_date", T.DateType()),
    T.StructField("price", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

AFTER_SALES_SCHEMA = T.StructType([
    T.StructField("service_ticket", T.StringType()),
    T.StructField("vin", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("service_date", T.DateType()),
    T.StructField("service_type", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``source_dir`` (a folder or a pattern), each file read once."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_to_completion(writer, checkpoint_dir: str):
    """Start a stream with an available-now trigger and wait until it has caught up."""
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
