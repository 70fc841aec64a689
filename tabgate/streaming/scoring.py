"""Scoring requests as they arrive.

Each micro-batch is parsed and scored once; its accepted rows go to the
prediction log and its rejected rows, with their reasons, to a table of their own.
Scoring is a stateless projection over the fitted state loaded once when the
query starts, so a row's output depends on that row alone. A batch that is
repeated after a stop rewrites its own folders, which gives exactly-once output.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabgate import config as C
from tabgate.operators.contract import parse_requests
from tabgate.operators.features import Preprocessor
from tabgate.operators.model import LogisticModel
from tabgate.operators.scoring import RESULT_COLUMNS, score_checked


@dataclass(frozen=True)
class ScoringSinks:
    log: str
    rejects: str
    checkpoints: str


def scored_stream(requests: DataFrame, pre: Preprocessor, model: LogisticModel, run_id: str) -> DataFrame:
    """Per-request results plus the log's ``input``/``output`` records, bound to ``run_id``."""
    checked = parse_requests(requests)
    scored = score_checked(pre, model, checked)
    return scored.select(
        *RESULT_COLUMNS, F.lit(run_id).alias("run_id"), "log_id",
        F.struct(*[F.col(c).alias(C.LOG_FIELD_NAMES[c]) for c in C.FEATURES]).alias("input"),
        F.struct(F.col("prediction"), F.col("probability"),
                 F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("timestamp_utc"))
        .alias("output"))


def start_scoring(requests: DataFrame, pre: Preprocessor, model: LogisticModel, run_id: str,
                  sinks: ScoringSinks, available_now: bool = True) -> StreamingQuery:
    """Start scoring ``requests`` into both sinks.

    Each micro-batch is persisted, then split on ``accepted`` (splitting the
    stream itself would push the split into the JSON parsing). Each batch is
    written to folders named by the checkpoint and the batch id, so a query
    with a new checkpoint adds to the log.
    """
    writer_id = hashlib.sha256(sinks.checkpoints.encode()).hexdigest()[:16]

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        folder = f"writer={writer_id}/batch_id={batch_id}"
        df.where("accepted").write.mode("overwrite").parquet(f"{sinks.log}/{folder}")
        df.where("not accepted").drop("log_id", "input", "output").write.mode("overwrite").parquet(f"{sinks.rejects}/{folder}")
        df.unpersist()

    writer = (scored_stream(requests, pre, model, run_id).writeStream.outputMode("append")
              .option("checkpointLocation", sinks.checkpoints).foreachBatch(write_batch))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def read_results(spark: SparkSession, sinks: ScoringSinks) -> DataFrame:
    """Everything the scorer has committed: the log's rows and the rejects."""
    log = spark.read.parquet(sinks.log).select(*RESULT_COLUMNS, "run_id")
    rejects = spark.read.parquet(sinks.rejects).select(*RESULT_COLUMNS, "run_id")
    return log.unionByName(rejects)
