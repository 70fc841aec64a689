"""Continuous KS drift of accepted request inputs against the training baseline.

The stream keeps one running count per (column, value) of accepted inputs
-- state bounded by the number of distinct values, not rows. After each
micro-batch the updated counts are written under the batch id, and the
drift verdicts are recomputed in batch from the latest counts against the
baseline's value counts (counted once, when the query starts) and written
as the latest output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.operators import drift as D
from tabgate.operators.contract import parse_requests
from tabgate.operators.ordered import saved_counts
from tabgate.operators.profiling import long_values

OUTPUT_COLUMNS = ["column_name", "n_production", "ks_statistic", "p_value", "drift"]


def value_counts_stream(requests: DataFrame) -> DataFrame:
    # Rejected rows count under a null value (dropped when read) rather than
    # being filtered: a filter would be pushed into the JSON parsing and
    # repeat it for every field.
    checked = parse_requests(requests, keep=["request_id"])
    cols = list(C.NUMERIC_FEATURES)
    kept = checked.select(*[F.when(F.col("accepted"), F.col(c)).alias(c) for c in cols])
    return (long_values(kept, cols)
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_np")))


def latest_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    updates = spark.read.parquet(counts_dir)
    last = Window.partitionBy("column_name", "value").orderBy(F.col("batch_id").desc())
    return (updates.where(F.col("value").isNotNull())
            .withColumn("_r", F.row_number().over(last)).where(F.col("_r") == 1)
            .select("column_name", "value", "_np"))


def start_drift_check(requests: DataFrame, baseline_long: DataFrame, out: str, checkpoint: str,
                      available_now: bool = True):
    counts = value_counts_stream(requests)
    spark = requests.sparkSession
    expected = D.per_column(spark.range(1).select(), list(C.NUMERIC_FEATURES))
    base_counts = saved_counts(baseline_long, ["column_name"], "value", "_nb")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{out}/counts/batch_id={batch_id}")
        current = latest_counts(spark, f"{out}/counts")
        verdicts = D.with_pvalues(D.ks_distance(None, None, production_counts=current,
                                                baseline_counts=base_counts, expected=expected))
        verdicts.select(*OUTPUT_COLUMNS, F.lit(batch_id).alias("batch_id")).write.mode("overwrite").parquet(
            f"{out}/latest")

    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_latest(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/latest").select(*OUTPUT_COLUMNS)
