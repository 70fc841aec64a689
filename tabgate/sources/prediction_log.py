"""The prediction log: one record per scored request, ``input`` and ``output`` structs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.functions.text import quote
from tabgate.sources.tables import path_exists

LOG_INPUT_TYPES = {c: ("bigint" if c in C.NUMERIC_FEATURES else "string") for c in C.FEATURES}
LOG_SCHEMA = (
    "log_id bigint, run_id string, input struct<"
    + ", ".join(f"`{C.LOG_FIELD_NAMES[c]}`: {LOG_INPUT_TYPES[c]}" for c in C.FEATURES)
    + ">, output struct<prediction: string, probability: double, timestamp_utc: string>")


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw log, whatever folders its writers made under ``path``.

    A missing or empty path gives an empty table with the log's schema.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(path)


def flatten_log(log: DataFrame) -> DataFrame:
    """log_id, run_id, the 14 inputs under training names, prediction, probability, scored_at."""
    inputs = [F.col("input").getField(C.LOG_FIELD_NAMES[c]).alias(c) for c in C.FEATURES]
    return log.select("log_id", "run_id", *inputs,
                      F.col("output.prediction").alias("prediction"),
                      F.col("output.probability").alias("probability"),
                      F.col("output.timestamp_utc").try_cast("timestamp").alias("scored_at"))


def append_log(scored: DataFrame, run_id: str | Column, path: str) -> None:
    """Append accepted, scored requests as ``{input, output}`` records under ``run_id``.

    ``scored`` holds ``log_id``, the 14 inputs under training names, the
    prediction, its probability and a ``scored_at`` timestamp.
    """
    record = scored.select(
        F.col("log_id"), F.lit(run_id).alias("run_id"),
        F.struct(*[F.col(quote(c)).alias(C.LOG_FIELD_NAMES[c]) for c in C.FEATURES]).alias("input"),
        F.struct(F.col("prediction"), F.col("probability"),
                 F.date_format("scored_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("timestamp_utc"))
        .alias("output"))
    record.write.mode("append").parquet(path)
