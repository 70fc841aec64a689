"""What several jobs write about the same thing agrees."""

import datetime as dt

from pyspark.sql import functions as F

from tabgate import config as C
from tabgate.operators.profiling import iqr_outliers
from tabgate.sources.prediction_log import append_log, read_log


def test_a_log_that_batches_and_streams_wrote_is_read_whole(spark, tmp_path):
    values = [F.lit(1 if c in C.NUMERIC_FEATURES else "x").alias(c) for c in C.FEATURES]
    rows = spark.range(3).select(F.col("id").alias("log_id"), *values, F.lit(">50K").alias("prediction"),
                                 F.lit(0.5).alias("probability"), F.current_timestamp().alias("scored_at"))
    for folder in ("", "/writer=a/batch_id=0", "/call-000000"):
        append_log(rows, "run_a", f"{tmp_path}{folder}")
    assert read_log(spark, str(tmp_path)).count() == 9


def test_outliers_never_broadcast_the_table_of_values(spark):
    found = iqr_outliers(spark.range(20_000).selectExpr("id AS a", "if(id = 0, 90000, id) AS b"), ["a", "b"])
    assert {r["column_name"]: r["outliers"] for r in found.collect()} == {"a": 0, "b": 1}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "[column_name" in plan and "Inner, BuildLeft" not in plan
