"""Streaming reads of request files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, sent_at timestamp, caller string, body string"


def request_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of raw requests as a stream, oldest files first."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)
