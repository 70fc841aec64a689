"""Session settings and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tabgate",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs assume.

    UTC session time, adaptive query execution with skew-join handling and
    partition coalescing, and no web UI. On a cluster pass ``master=None``
    and let the launcher decide; size ``shuffle_partitions`` to the data
    (about 128-256 MB of shuffle data per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    for value in (spark.conf.get("spark.checkpoint.dir", None),
                  sc.getConf().get("spark.checkpoint.dir", None)):
        if value:
            return value
    return None


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs: the cluster's ``spark.checkpoint.dir``.

    When it is unset and Spark runs in local mode (tests, a laptop), a fresh
    temporary folder is made and set as the checkpoint folder. On a cluster
    an unset checkpoint folder is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    root = _configured_checkpoint_dir(spark)
    if root is None:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="tabgate-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the work root for one run of one job."""
    path = os.path.join(work_root(spark), "tabgate", f"{purpose}-{uuid.uuid4().hex[:12]}")
    return path


def saved_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later passes read files of a known size, and a lost executor costs a read
    instead of the computation behind the table.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
