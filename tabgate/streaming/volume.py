"""Hourly request volume by event time, late arrivals included.

Event time is the client's send time, or the arrival time when it is
missing. A watermark of ``lateness`` bounds the state: an hour's counts are
kept until no row can arrive for it any more. Each micro-batch writes the
hours it updated under its batch id (rewriting the same folder on a replay,
so output is idempotent); the current counts of an hour are those of the
latest batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgate.operators.contract import parse_requests

DEFAULT_LATENESS = "4 days"


def hourly_counts(requests: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    checked = parse_requests(requests, keep=["request_id", "received_at", "sent_at"])
    event = checked.select(F.coalesce("sent_at", "received_at").alias("event_time"), "accepted")
    return (event.withWatermark("event_time", lateness)
            .groupBy(F.window("event_time", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if("accepted").alias("accepted"),
                 F.count_if(~F.col("accepted")).alias("rejected"))
            .select(F.col("w.start").alias("window_start"), "requests", "accepted", "rejected"))


def start_volume(requests: DataFrame, out: str, checkpoint: str, lateness: str = DEFAULT_LATENESS,
                 available_now: bool = True):
    counts = hourly_counts(requests, lateness)

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_volume(spark: SparkSession, out: str) -> DataFrame:
    """Latest counts per hour across all committed batches."""
    updates = spark.read.parquet(out)
    latest = Window.partitionBy("window_start").orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
            .select("window_start", "requests", "accepted", "rejected"))
